"""Streaming jobs run over a folder of tables, to the end of the available input.

Each job streams the table files under ``base_dir`` and keeps its checkpoint
and output tables in a new run folder under the shared ``spark.checkpoint.dir``
(or under ``root`` when given, to resume an earlier run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpay.session import run_folder
from fleetpay.sources.tables import read_rules_table, table_path
from fleetpay.streaming import jobs as stream


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Stream folder and file filter for table ``name`` (a folder of files, or one file)."""
    path = table_path(base_dir, name)
    if _is_folder(spark, path):
        return path, None
    return base_dir, f"{name}.parquet"


def _sheets(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    folder, glob = _source(spark, base_dir, "delivery_sheets")
    return stream.sheet_stream(spark, folder, glob, max_files)


def streaming_ledger(spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the sheets into a ledger of current sheets keyed by partner and month."""
    root = root or run_folder(spark, "streaming_ledger")
    rules = read_rules_table(spark, base_dir)
    return stream.streaming_ledger(spark, _sheets(spark, base_dir, max_files), rules, root)


def streaming_sheet_dedup(spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the sheets and keep each distinct sheet once."""
    root = root or run_folder(spark, "streaming_sheet_dedup")
    return stream.streaming_sheet_dedup(spark, _sheets(spark, base_dir, max_files), root)


def streaming_validation_alerts(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the sheets and raise data-quality alerts per distinct submission."""
    root = root or run_folder(spark, "streaming_validation_alerts")
    rules = read_rules_table(spark, base_dir)
    return stream.streaming_validation_alerts(spark, _sheets(spark, base_dir, max_files), rules, root)


def streaming_period_totals(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the sheets into monthly hub totals with a 35-day lateness allowance."""
    root = root or run_folder(spark, "streaming_period_totals")
    rules = read_rules_table(spark, base_dir)
    return stream.streaming_period_totals(spark, _sheets(spark, base_dir, max_files), rules, root)


def streaming_payment_match(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream payments and sheets and flag payments without a filed sheet."""
    root = root or run_folder(spark, "streaming_payment_match")
    folder, glob = _source(spark, base_dir, "payroll_payments")
    payments = stream.payment_stream(spark, folder, glob, max_files)
    return stream.streaming_payment_match(spark, payments, _sheets(spark, base_dir, max_files), root)
