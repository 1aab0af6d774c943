"""fleetpay: courier payouts and fleet performance on Spark.

From raw monthly delivery sheets, the payout rule sheet, the hub list and the
payroll system's payments, fleetpay types and validates the sheets, computes
each partner's pay in exact decimals, itemises and explains it, reconciles
reported payments, and answers lookups, averages, rankings, comparisons and
trends. Every operator is a lazy ``DataFrame -> DataFrame`` function built on
Spark's own functions, so one plan covers a whole job from scan to result.
"""

__version__ = "0.1.0"
