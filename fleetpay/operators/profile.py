"""Profiling a table: preview, column types, distinct samples and summary statistics.

These build the data context a person reads before asking questions of the
sheets. All of them aggregate on the executors; only the small profile rows
reach the caller.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def preview(df: DataFrame, n: int = 3, order: str = "sheet_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a top-n, not a sort)."""
    return df.orderBy(F.col(order).asc_nulls_last()).limit(n)


def column_class(data_type: T.DataType) -> str:
    """'numeric' for integer, decimal and floating types, 'categorical' for strings, else 'other'."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "categorical"
    return "other"


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, class, row and column counts.

    The schema part is known when the plan is built; the row count is one
    global count. The two meet in a projection of literals over that count.
    """
    fields = df.schema.fields
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast(T.IntegerType()).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(column_class(f.dataType)).alias("class"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(rows), "row_count", F.lit(len(fields)).cast(T.IntegerType()).alias("column_count"))


def as_text(column: str, data_type: T.DataType) -> Column:
    """A value rendered as text: dates 'YYYY-MM-DD', timestamps 'YYYY-MM-DD HH:MM:SS'."""
    c = F.col(column)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast(T.StringType())
    return F.coalesce(text, F.lit("nan"))


_SAMPLE_SCHEMA = "column string, value string, first_seen long"


def _first_distinct(columns: list[str], n: int):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for c in columns:
                firsts = batch.groupby(c, sort=False)["_order"].min().nsmallest(n)
                out.append(pd.DataFrame({"column": c, "value": firsts.index.astype(str), "first_seen": firsts.values}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return per_batch


def distinct_samples(df: DataFrame, n: int = 10, order: str = "sheet_id") -> DataFrame:
    """Per column, the first ``n`` distinct values in order of appearance, as text.

    Appearance order is ``order``. NULL is the text 'nan' and is one value.
    Each Arrow batch keeps only its own first ``n`` distinct values per column
    (a value that is globally among the first ``n`` is always among the first
    ``n`` of the batch holding its first appearance), so only
    batches × columns × n rows are shuffled, however large the table.
    """
    columns = [f.name for f in df.schema.fields]
    rendered = df.select(F.col(order).alias("_order"), *[as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    candidates = rendered.mapInPandas(_first_distinct(columns, n), _SAMPLE_SCHEMA)
    firsts = candidates.groupBy("column", "value").agg(F.min("first_seen").alias("first_seen"))
    w = Window.partitionBy("column").orderBy("first_seen", "value")
    return (
        firsts.withColumn("position", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("position") <= n)
        .select("column", "position", "value")
    )


def summary_stats(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column, as doubles.

    One global aggregate computes every statistic of every column (partial
    aggregation on each partition, one small merge). Exact quartiles
    interpolate linearly between order statistics and spread each column over
    many tasks (:mod:`fleetpay.operators.quantiles`); ``exact=False`` uses
    Spark's quantile sketch instead, whose rank error is at most
    count / ``accuracy``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast(T.DoubleType())
        if exact:
            q = F.array(F.lit(None), F.lit(None), F.lit(None)).cast("array<double>")
        else:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                q.alias("_q"),
                F.max(x).alias("max"),
            )
        )
    one_row = df.agg(F.array(*aggs).alias("_stats"))
    stats = one_row.select(F.inline("_stats"))
    if exact:
        from fleetpay.operators.joins import join_null_safe
        from fleetpay.operators.quantiles import exact_percentiles

        cells = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(T.DoubleType()).alias("value")) for c in columns])
            ).alias("_cell")
        ).select("_cell.column", "_cell.value")
        quartiles = exact_percentiles(cells, ["column"], "value", [0.25, 0.5, 0.75]).select(
            "column", F.array("p_0", "p_1", "p_2").alias("_exact")
        )
        stats = join_null_safe(stats, quartiles, ["column"], "left").withColumn("_q", F.col("_exact"))
    return stats.select(
        "column",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast(T.DoubleType()).alias("q25"),
        F.col("_q")[1].cast(T.DoubleType()).alias("q50"),
        F.col("_q")[2].cast(T.DoubleType()).alias("q75"),
        "max",
    )


def text_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, unique, top and freq per text column, for tables without numeric columns.

    Values are counted per (column, value) with partial aggregation; the most
    frequent value per column (ties to the smaller text) comes from a
    row-number filter that Spark limits per column before the shuffle.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c"))
    per_value = cells.select("_c.column", "_c.value").where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("freq")
    )
    w = Window.partitionBy("column").orderBy(F.col("freq").desc(), F.col("value"))
    top = per_value.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(
        "column", F.col("value").alias("top"), "freq"
    )
    totals = per_value.groupBy("column").agg(
        F.sum("freq").cast(T.LongType()).alias("count"), F.count(F.lit(1)).alias("unique")
    )
    return totals.join(top, "column").select("column", "count", "unique", "top", "freq")


def rule_catalog(rules: DataFrame) -> DataFrame:
    """Rule categories in order of first appearance, each with its rules in rule order."""
    rule = F.struct("rule_id", "condition_text", "amount_text", "notes")
    grouped = rules.groupBy("category").agg(
        F.min("rule_id").alias("first_rule_id"),
        F.array_sort(F.collect_list(rule)).alias("rules"),
    )
    w = Window.orderBy("first_rule_id")
    return grouped.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("position"), "category", "first_rule_id", "rules"
    )


def fleet_overview(current: DataFrame) -> DataFrame:
    """Per period: partners on the books, zones present in order of appearance, NULL-zone rows.

    Zones are first reduced to one row per (period, zone) with their smallest
    sheet id, so the per-period list is built from distinct zone texts only.
    """
    per_zone = current.groupBy("period", "zone").agg(
        F.count(F.lit(1)).alias("rows"), F.min("sheet_id").alias("first_sheet")
    )
    listed = F.array_sort(
        F.collect_list(F.when(F.col("zone").isNotNull(), F.struct("first_sheet", "zone")))
    )
    return per_zone.groupBy("period").agg(
        F.sum("rows").cast(T.LongType()).alias("partners"),
        F.transform(listed, lambda s: s["zone"]).alias("zones"),
        F.coalesce(F.sum(F.when(F.col("zone").isNull(), F.col("rows"))), F.lit(0)).cast(T.LongType()).alias("null_zone_rows"),
    )
