"""Rupee amounts as text, for statements, formulas and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUPEE = "₹"  # the rupee sign


def plain(amount: Column) -> Column:
    """A DECIMAL(18,2) as plain text with two places and a leading minus: '-500.00'."""
    return amount.cast(T.DecimalType(18, 2)).cast(T.StringType())


def rupees(amount: Column) -> Column:
    """'₹' then the amount with two places, sign after the symbol: '₹-500.00'."""
    return F.concat(F.lit(RUPEE), plain(amount))


def rupees_abs(amount: Column) -> Column:
    """'₹' then the absolute amount with two places: '₹500.00'."""
    return F.concat(F.lit(RUPEE), plain(F.abs(amount)))


def rate_text(rate: Column) -> Column:
    """A per-unit rate: whole rupees as digits ('20'), otherwise with two places ('4.50')."""
    r = rate.cast(T.DecimalType(18, 2))
    return F.when(r == F.floor(r), F.floor(r).cast(T.StringType())).otherwise(plain(r))
