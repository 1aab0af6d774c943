"""Structured Streaming jobs over the incoming sheet and payment streams.

Each job reads a stream of files, keeps its progress in a checkpoint folder
and writes to tables under a root folder, so a stopped job resumes where it
left off. Jobs that keep the newest submission merge each batch into a stored table as
a version of its own, so a batch replayed after a failure changes nothing. Their final tables
are the same for any split of the stream into batches.

A job runs to the end of the input there is and returns its result, which is empty if nothing
has arrived yet. With ``available_now=False`` it goes on, and returns the running query (or
queries) for the caller to watch and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpay.operators.checks import exact_zone_flag, sheet_findings
from fleetpay.operators.joins import join_null_safe
from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.reports import lateness_days
from fleetpay.operators.sheets import sheet_versions, type_sheets
from fleetpay.schema import LEDGER_COLUMNS, PAYMENTS_SCHEMA, RAW_SHEET_SCHEMA
from fleetpay.sources.files import table_exists
from fleetpay.sources.monthly import MonthlyTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def sheet_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """The raw sheet stream."""
    return read_stream(spark, folder, RAW_SHEET_SCHEMA, file_glob, max_files_per_trigger)


def payment_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """The payroll payment stream."""
    return read_stream(spark, folder, PAYMENTS_SCHEMA, file_glob, max_files_per_trigger)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB on local disk, checkpointed to shared storage."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def newest_per_month(df: DataFrame) -> DataFrame:
    """One row per (partner_id, period): the newest submission (time known, later, larger id)."""
    payload = [c for c in df.columns if c not in ("partner_id", "period")]
    newest = F.struct(F.col("submitted_at").isNotNull(), F.col("submitted_at"), F.col("sheet_id"))
    return df.groupBy("partner_id", "period").agg(F.max_by(F.struct(*payload), newest).alias("_row")).select(
        "partner_id", "period", *[F.col("_row")[c].alias(c) for c in payload]
    )


def _written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table that a stream appends to; empty before its first batch."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


STREAM_LEDGER_COLUMNS = ["partner_id", "period", "sheet_id"] + [
    c for c in LEDGER_COLUMNS if c not in ("partner_id", "period", "sheet_id", "is_current")
]


def streaming_ledger(
    spark: SparkSession, sheets: DataFrame, rules: DataFrame, root: str, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Keep a ledger of the current sheet of every partner-month as sheets stream in.

    Each micro-batch is typed, reduced to its newest submission per month, priced against
    the static rule sheet and merged into ``<root>/ledger``, which holds one row per partner and
    month. Late sheets are still applied; an older submission or a repeat changes nothing.
    """

    def priced(batch: DataFrame) -> DataFrame:
        current = sheet_versions(batch).where("is_current").drop("versions")
        return ledger_with_inputs(current, rules).select(*STREAM_LEDGER_COLUMNS, "submitted_at")

    table = MonthlyTable(spark, f"{root}/ledger", priced(spark.createDataFrame([], RAW_SHEET_SCHEMA)).schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(priced(batch), lambda stored, new: newest_per_month(stored.unionByName(new)), batch_id)

    writer = sheets.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    query = _run(writer, available_now)
    return table.read().select(*STREAM_LEDGER_COLUMNS) if available_now else query


def streaming_sheet_dedup(
    spark: SparkSession, sheets: DataFrame, root: str, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Append every distinct sheet once to ``<root>/sheets``, whatever the delay of a repeat.

    Spark's streaming de-duplication keeps the seen sheet ids in its state
    store (RocksDB, partitioned by sheet id across executors); the file sink
    and checkpoint make each batch's output exactly-once.
    """
    _use_rocksdb(spark)
    distinct = sheets.dropDuplicates(["sheet_id"])
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", f"{root}/sheets")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    query = _run(writer, available_now)
    return _written(spark, f"{root}/sheets", RAW_SHEET_SCHEMA) if available_now else query


ALERT_COLUMNS = ["sheet_id", "partner_id", "period", "submitted_at", "column", "problem"]


def streaming_validation_alerts(
    spark: SparkSession, sheets: DataFrame, rules: DataFrame, root: str, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Append data-quality alerts for every distinct submission as it arrives.

    Repeats are dropped by the streaming de-duplication, so a repeated row
    raises no new alert. The rule check is a stream-static join against the
    broadcast rule conditions.
    """
    _use_rocksdb(spark)
    distinct = type_sheets(sheets.dropDuplicates(["sheet_id"]))
    alerts = sheet_findings(exact_zone_flag(distinct, rules), with_duplicate_names=False).select(*ALERT_COLUMNS)
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    query = _run(writer, available_now)
    return _written(spark, f"{root}/alerts", alerts.schema) if available_now else query


def streaming_period_totals(
    spark: SparkSession,
    sheets: DataFrame,
    rules: DataFrame,
    root: str,
    allowance_days: int = 35,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Monthly payout totals per hub from the sheet stream, closing months after an allowance.

    A submission is accepted when it arrives at most ``allowance_days`` after
    its month ends (and its arrival time is known); others are dropped and
    counted. Every batch merges its priced submissions into ``<root>/submissions``, a row
    a sheet; the totals are read from there. Once all submissions within a month's allowance
    are in, later ones change only the count of dropped sheets.
    """

    def priced(batch: DataFrame) -> DataFrame:
        return ledger_with_inputs(sheet_versions(batch), rules).select(
            "sheet_id", "partner_id", "period", "hub_code", "submitted_at", "total_payout", "status",
            F.coalesce(lateness_days() <= allowance_days, F.lit(False)).alias("accepted"),
        )

    table = MonthlyTable(spark, f"{root}/submissions", priced(spark.createDataFrame([], RAW_SHEET_SCHEMA)).schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(priced(batch), lambda stored, new: stored.unionByName(new).dropDuplicates(["sheet_id"]), batch_id)

    writer = sheets.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    query = _run(writer, available_now)
    return period_totals(table.read()) if available_now else query


def period_totals(submissions: DataFrame) -> DataFrame:
    """Per hub and month: current accepted sheets, their pay, and the distinct sheets dropped as late."""
    dropped = submissions.where("NOT accepted").groupBy("hub_code", "period").agg(
        F.count_distinct("sheet_id").alias("dropped_late")
    )
    paid = newest_per_month(submissions.where("accepted")).groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.sum(F.when(F.col("status") != "error", F.col("total_payout"))).alias("total_payout"),
    )
    # A hub whose accepted sheets were all replaced through another hub still has its row.
    hubs = submissions.select("hub_code", "period").distinct()
    joined = join_null_safe(join_null_safe(hubs, paid, ["hub_code", "period"]), dropped, ["hub_code", "period"])
    return joined.select(
        "hub_code",
        "period",
        F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
        F.coalesce("total_payout", F.lit(0)).cast("decimal(28,2)").alias("total_payout"),
        F.coalesce("dropped_late", F.lit(0)).cast("bigint").alias("dropped_late"),
    )


def streaming_payment_match(
    spark: SparkSession,
    payments: DataFrame,
    sheets: DataFrame,
    root: str,
    window_days: int = 400,
    available_now: bool = True,
) -> DataFrame | list[StreamingQuery]:
    """Match payment lines to filed sheets as both streams arrive.

    Each stream is appended once to a table under ``root``, without repeats: payment lines by id,
    sheets by id and arrival. Nothing expires, so neither the order of arrival nor a pause loses
    a line. The result joins the two tables: a line is matched by its sheet if that arrived before the
    payment and at most ``window_days`` earlier.
    """
    _use_rocksdb(spark)
    lines = payments.select("payment_id", "sheet_id", "partner_id", "paid_at").dropDuplicates(["payment_id"])
    filed = sheets.where("submitted_at IS NOT NULL").select("sheet_id", "submitted_at").dropDuplicates()
    streams, queries = {"payments": lines, "filed": filed}, []
    for name, rows in streams.items():
        writer = rows.writeStream.format("parquet").option("path", f"{root}/{name}").outputMode("append")
        queries.append(_run(writer.option("checkpointLocation", f"{root}/checkpoint_{name}"), available_now))
    if not available_now:
        return queries
    return payment_matches(*[_written(spark, f"{root}/{name}", rows.schema) for name, rows in streams.items()], window_days)


def payment_matches(lines: DataFrame, filed: DataFrame, window_days: int = 400) -> DataFrame:
    """Distinct payment lines with the first arrival of their sheet in the window before the payment."""
    arrivals = filed.withColumnRenamed("sheet_id", "filed_sheet_id")
    in_time = f"""filed_sheet_id = sheet_id AND submitted_at <= paid_at
        AND submitted_at >= paid_at - INTERVAL {int(window_days)} DAYS"""
    return (
        lines.join(arrivals, F.expr(in_time), "left")
        .groupBy("payment_id")
        .agg(*[F.first(c).alias(c) for c in ("sheet_id", "partner_id", "paid_at")], F.min("submitted_at").alias("sheet_submitted_at"))
        .select(
            "payment_id", "sheet_id", "partner_id", "paid_at",
            F.col("sheet_submitted_at").isNotNull().alias("matched"), "sheet_submitted_at",
        )
    )
