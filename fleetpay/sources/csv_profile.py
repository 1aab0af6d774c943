"""CSV files without a declared schema: what each column holds, and records numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpay.functions.cells import NUMBER_PATTERN, present_text_sql, text_value_sql
from fleetpay.operators.profile import summary_stats, text_summary
from fleetpay.sources.csv_sheets import CSV_OPTIONS, sheet_columns

STATISTICS = "mean double, std double, min double, q25 double, q50 double, q75 double, max double"


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of the CSV files at ``path``: position, name, type, count and statistics.

    A column is ``integer`` if every cell of every file is a number without a point, ``float`` if every cell that
    isn't missing is a number, else ``text``. Types are judged by one aggregate over all cells, so a single
    word in the last file makes its column text. Numeric columns get mean, deviation and exact
    quartiles. Only if there are none, every column gets ``distinct``, ``top`` and ``freq`` instead.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    cells = raw.toDF(*[f"c{i}" for i in range(1, len(raw.columns) + 1)])  # any header is a valid name
    counts = []
    for c in cells.columns:
        text = f"({present_text_sql(c)})"
        counts += [
            F.expr(f"count({text})").alias(f"{c}_present"),
            F.expr(f"count_if({text} RLIKE '{NUMBER_PATTERN.replace(chr(92), chr(92) * 2)}')").alias(f"{c}_numbers"),
            F.expr(f"count_if({text} RLIKE '^-?[0-9]+$')").alias(f"{c}_whole"),
        ]
    seen = cells.agg(F.count(F.lit(1)).alias("rows"), *counts).first()  # three numbers a column
    kinds = {
        c: "integer" if seen[f"{c}_whole"] == seen["rows"] else "float" if seen[f"{c}_numbers"] == seen[f"{c}_present"] else "text"
        for c in cells.columns
    }
    described = spark.createDataFrame(
        [(c, i, name, kinds[c], seen[f"{c}_present"]) for i, (c, name) in enumerate(zip(cells.columns, raw.columns, strict=True), 1)],
        "key string, position int, column string, type string, count long",
    )
    numeric = [c for c, kind in kinds.items() if kind != "text"]
    if numeric:
        values = cells.select(*[F.expr(f"try_cast({present_text_sql(c)} AS DOUBLE)").alias(c) for c in numeric])
        found = summary_stats(values, numeric).drop("count")
        found = found.selectExpr("column AS key", "* EXCEPT (column)", "NULL AS distinct", "NULL AS top", "NULL AS freq")
    else:
        texts = cells.select(*[F.expr(text_value_sql(c)).alias(c) for c in cells.columns])
        found = text_summary(texts, texts.columns).selectExpr(
            "column AS key", *[f"NULL AS {s.split()[0]}" for s in STATISTICS.split(", ")], "unique AS distinct", "top", "freq"
        )
    columns = [f"CAST({s.split()[0]} AS {s.split()[1]}) AS {s.split()[0]}" for s in (STATISTICS + ", distinct bigint, top string, freq bigint").split(", ")]
    return described.join(found, "key", "left").selectExpr("position", "column", "type", "count", *columns)


def number_sheet_records(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Raw sheets from CSV files with ``row_id``: their place in the files, by path and then by line, from 0.

    A record may hold line breaks, so one task reads a file from end to end and Spark's increasing ids follow its
    order; the records of all files before it are added. Records are stored under ``store`` first, so that
    ids are given once. A further file that sorts last changes no row.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    rows = raw.select(*sheet_columns(raw), F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_place"))
    rows.write.mode("overwrite").parquet(store)
    stored = spark.read.parquet(store)
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = stored.groupBy("_file").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = files.select("_file", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return stored.join(offsets, "_file").withColumn("row_id", F.col("_place") + F.col("_offset")).drop("_file", "_place", "_offset")


def mark_first_of_name(numbered: DataFrame) -> DataFrame:
    """Add ``first_for_name``: whether no earlier record has exactly this name. Records without a name are never first."""
    firsts = numbered.where("name IS NOT NULL").groupBy("name").agg(F.min("row_id").alias("row_id"))
    marked = numbered.join(firsts.select("row_id", F.lit(True).alias("_first")), "row_id", "left")
    return marked.withColumn("first_for_name", F.coalesce("_first", F.lit(False))).drop("_first")
