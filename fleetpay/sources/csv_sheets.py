"""Delivery sheets delivered as CSV files under the sheet's own headers.

Every activity cell is read as text, exactly as typed: no type inference, no
trimming. Quoted fields may hold commas, doubled quotes and line breaks.
NULL and empty cells both read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.schema import COLUMN_DEFAULTS, NO_ZONE_COLUMN, RAW_SHEET_SCHEMA, SOURCE_HEADERS

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _activity_cell(raw: DataFrame, name: str) -> Column:
    """The cell as typed, or the default of a column that the file lacks."""
    header = SOURCE_HEADERS[name]
    cell = F.col(f"`{header}`") if header in raw.columns else F.lit(COLUMN_DEFAULTS.get(name, "0"))
    return cell.cast("string").alias(name)


def _zone_flag(raw: DataFrame) -> list[Column]:
    return [] if SOURCE_HEADERS["zone"] in raw.columns else [F.lit(True).alias(NO_ZONE_COLUMN)]


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheets from CSV files at ``path``, named and typed like the sheet table.

    Source headers ('Number of Deliveries', ...) map to column names; the
    other columns keep their names. Ids, the period and the arrival time are
    typed; the activity cells stay text. Files may lack activity columns, the same ones in all files
    at ``path``; those take their defaults.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    return raw.select(*sheet_columns(raw))


def sheet_columns(raw: DataFrame) -> list[Column]:
    """The columns of a raw sheet from a CSV file's own; see :func:`read_sheet_csv`."""
    missing = [c for c in RAW_SHEET_SCHEMA.fieldNames() if c not in SOURCE_HEADERS and c not in raw.columns]
    if missing:
        raise ValueError(f"sheet CSV lacks columns: {missing}")
    return [
        *[
            _activity_cell(raw, f.name) if f.name in SOURCE_HEADERS else F.col(f.name).cast(f.dataType)
            for f in RAW_SHEET_SCHEMA.fields
        ],
        *_zone_flag(raw),
    ]


# Headers of a rule sheet kept as CSV, mapped to column names.
RULE_HEADERS = {"Category": "category", "Condition": "condition_text", "Amount (₹)": "amount_text", "Notes": "notes"}


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """A rule sheet kept as one small CSV file, numbered in file order as ``rule_id``.

    A rule sheet is a short, hand-kept file: it is read as one partition, so
    Spark's row ids follow the file's line order.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path).coalesce(1)
    named = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in RULE_HEADERS.items() if h in raw.columns])
    if "notes" not in named.columns:
        named = named.withColumn("notes", F.lit(None).cast("string"))
    return named.select(
        F.monotonically_increasing_id().alias("rule_id"), "category", "condition_text", "amount_text", "notes"
    )


def read_deliveries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivery facts kept as a CSV of the thirteen sheet headers only, shaped as raw sheets.

    Files without ids or months get ``sheet_id`` and ``partner_id`` from Spark's
    increasing row id (each row is its own partner and sheet; ids follow line
    order within a file), NULL ``period`` and ``submitted_at``. Every cell
    stays text, so :func:`fleetpay.operators.sheets.type_sheets` and the
    ledger apply unchanged. Columns that the files lack take their defaults.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    row_id = F.monotonically_increasing_id()
    exprs = []
    for f in RAW_SHEET_SCHEMA.fields:
        if f.name in SOURCE_HEADERS:
            exprs.append(_activity_cell(raw, f.name))
        elif f.name in ("sheet_id", "partner_id"):
            exprs.append(row_id.alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*exprs, *_zone_flag(raw))
