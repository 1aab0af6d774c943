"""Suggesting known names for a mistyped one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpay.operators.checks import name_key


def known_names(current_sheets: DataFrame) -> DataFrame:
    """Each name on the sheets, ignoring case and extra spaces, with the number of partners who have it."""
    named = current_sheets.where("name IS NOT NULL").select(name_key(F.col("name")).alias("name"), "partner_id")
    return named.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("partners"))


def _shortened(text: Column) -> Column:
    """A text itself and all texts with one of its characters removed."""
    without = F.transform(
        F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), without))


def suggest_names(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Known names that equal a request or are one inserted, removed or replaced character away.

    ``requests`` has a column ``request``, ``names`` comes from ``known_names``. Two texts within one edit share a
    text with at most one character removed, so both sides are joined on those and only such pairs are
    measured. NULL requests have no suggestion; repeated ones count once.
    """
    asked = requests.select("request").distinct().withColumn("_short", F.explode(_shortened(F.col("request"))))
    known = names.withColumn("_short", F.explode(_shortened(F.col("name"))))
    pairs = asked.join(known, "_short").select("request", F.col("name").alias("suggestion"), "partners").distinct()
    edits = F.levenshtein("request", "suggestion")
    return pairs.select("request", "suggestion", edits.alias("edits"), "partners").where("edits <= 1")
