"""The rupee rate written in a payout rule's amount text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The digits right after the first rupee sign that is followed by a digit.
RATE_PATTERN = "₹([0-9]+)"


def rule_rate(amount_text: Column) -> Column:
    """Whole rupees after the first '₹' followed by a digit, as BIGINT.

    The rule sheet's own reading of an amount: signs, decimals and thousands
    separators are dropped, so '-₹100' is 100, '₹4.50 per km' is 4 and
    '₹1,200 per delivery' is 1. 'tbd' and '(Amount) deducted' give NULL. The
    component that uses a rate supplies its sign.
    """
    return F.regexp_extract(amount_text, RATE_PATTERN, 1).try_cast(T.LongType())
