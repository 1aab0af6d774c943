"""How partner-months change after the fact: waiting for pay, moving zones, corrections after payday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = ["partner_id", "period"]


def first_payments(payments: DataFrame) -> DataFrame:
    """The earliest payment line of every partner-month; repeated lines don't matter."""
    return payments.groupBy(*MONTH).agg(F.min("paid_at").alias("first_paid_at"), F.lit(True).alias("has_payment"))


def hub_payment_lag(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per hub and month: days from a month's first submission to its first payment.

    ``versions`` holds every distinct sheet with ``is_current``. Current sheets without a payment,
    without a known time and with a payment before arrival are counted apart from the averages.
    """
    arrivals = versions.groupBy(*MONTH).agg(
        F.min("submitted_at").alias("arrived_at"),
        F.max_by(F.struct("hub_code"), F.struct("is_current", "sheet_id"))["hub_code"].alias("hub_code"),
    )
    waits = arrivals.join(first_payments(payments), MONTH, "left").select(
        "hub_code",
        "period",
        F.col("has_payment").isNull().alias("unpaid"),
        F.datediff(F.to_date("first_paid_at"), F.to_date("arrived_at")).alias("days"),
    )
    waited = F.when(F.col("days") >= 0, F.col("days"))
    return waits.groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count_if("unpaid").alias("unpaid"),
        F.count_if(~F.col("unpaid") & F.col("days").isNull()).alias("untimed"),
        F.count_if(F.col("days") < 0).alias("paid_before_arrival"),
        F.avg(waited).alias("avg_wait_days"),
        F.max(waited).cast(T.LongType()).alias("max_wait_days"),
    )


def partner_zone_moves(current_ledger: DataFrame) -> DataFrame:
    """Months whose typed zone differs from the partner's month before, and what the new rate changes.

    Months without a zone are passed over. Zones compare as typed, since spelling decides the rate.
    """
    earlier = Window.partitionBy("partner_id").orderBy("period")
    before = F.lag(F.struct("period", "zone", "zone_rate")).over(earlier)
    moved = current_ledger.where(F.col("zone").isNotNull()).withColumn("before", before)
    paid = F.when(F.col("deliveries") > 0, F.col("deliveries")).otherwise(0)
    effect = F.when(F.col("status") != "error", paid * (F.col("zone_rate") - F.col("before.zone_rate")))
    return moved.where(F.col("zone") != F.col("before.zone")).select(
        *MONTH,
        "sheet_id",
        F.col("before.period").alias("from_period"),
        F.col("before.zone").alias("from_zone"),
        F.col("zone").alias("to_zone"),
        F.col("before.zone_rate").cast(T.LongType()).alias("from_rate"),
        F.col("zone_rate").cast(T.LongType()).alias("to_rate"),
        effect.cast(T.LongType()).alias("pay_effect"),
    )


def correction_adjustments(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Months corrected after their first payment, and the difference in pay.

    ``ledger`` prices every submission. The sheet in force on payday is the latest that had arrived by
    then (one without an arrival time ranks lowest); months without one, or without a payment, are left out.
    """
    rank = F.struct(F.col("submitted_at").isNotNull(), F.col("submitted_at"), F.col("sheet_id"))
    row = F.struct("sheet_id", "total_payout")
    in_force = F.col("submitted_at").isNull() | (F.col("submitted_at") <= F.col("first_paid_at"))
    months = (
        ledger.join(first_payments(payments).where(F.col("first_paid_at").isNotNull()), MONTH)
        .groupBy(*MONTH, "first_paid_at")
        .agg(F.max_by(row, F.when(in_force, rank)).alias("paid"), F.max_by(row, rank).alias("current"))
    )
    return months.where(F.col("paid.sheet_id") != F.col("current.sheet_id")).select(
        *MONTH,
        "first_paid_at",
        F.col("paid.sheet_id").alias("paid_sheet_id"),
        F.col("current.sheet_id").alias("current_sheet_id"),
        F.col("paid.total_payout").alias("paid_total"),
        F.col("current.total_payout").alias("current_total"),
        (F.col("current.total_payout") - F.col("paid.total_payout")).cast("decimal(19,2)").alias("adjustment"),
    )


def label_totals(totals: DataFrame, key: str, amount: str) -> DataFrame:
    """Grouped totals and their overall sum as labelled rupee amounts; net deductions are flagged."""
    money = T.DecimalType(28, 2)
    series = totals.select(F.lit("series").alias("result"), F.col(key).cast("string").alias("key"), F.col(amount).cast(money).alias("amount"))
    overall = totals.agg(F.coalesce(F.sum(amount), F.lit(0)).cast(money).alias("amount"))
    both = series.unionByName(overall.select(F.lit("scalar").alias("result"), F.lit("Result").alias("key"), "amount"))
    flag = F.when(F.col("amount") >= 0, "").when(
        F.col("result") == "series", " (Negative indicates net deduction)"
    ).otherwise(" (Negative value indicates net deduction)")
    return both.withColumn("label", F.concat("key", F.lit(": ₹"), F.col("amount").cast("string"), flag))
