"""Checks on the data: sheet validation, payment reconciliation and change tracking.

Findings are rows, never exceptions: a job records what is wrong and carries on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.operators.rules import DELIVERY_CATEGORY, attach_zone_rate
from fleetpay.schema import ERROR_COLUMNS, MONEY_SUM, NUMERIC_COLUMNS, SOURCE_COLUMNS

_FINDING = T.StructType([T.StructField("column", T.StringType()), T.StructField("problem", T.StringType())])


def _finding(column: str, problem: str, when: Column) -> Column:
    return F.when(when, F.struct(F.lit(column).alias("column"), F.lit(problem).alias("problem")))


def exact_zone_flag(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``_exact_rule``: true when a delivery rule's condition equals the zone text exactly."""
    conditions = (
        rules.where(F.col("category") == DELIVERY_CATEGORY)
        .select(F.col("condition_text").alias("zone"))
        .distinct()
        .withColumn("_exact_rule", F.lit(True))
    )
    return sheets.join(conditions, "zone", "left")


def sheet_findings(sheets: DataFrame, with_duplicate_names: bool = True) -> DataFrame:
    """One row per (sheet_id, column, problem) found on typed sheets.

    ``sheets`` carries typed columns, ``bad_fields`` and ``_exact_rule`` (see
    :func:`exact_zone_flag`) and, with ``with_duplicate_names``, ``_name_partners``
    (partners sharing the sheet's name that period).
    """
    found = []
    for c in SOURCE_COLUMNS:
        in_bad = F.array_contains(F.col("bad_fields"), c) if c in NUMERIC_COLUMNS else F.lit(False)
        found.append(_finding(c, "missing", F.col(c).isNull() & ~in_bad))
        if c in NUMERIC_COLUMNS:
            found.append(_finding(c, "unparseable", in_bad))
            found.append(_finding(c, "negative", F.col(c) < 0))
        if c == "rating":
            found.append(_finding(c, "rating_out_of_range", (F.col(c) < 1) | (F.col(c) > 5)))
        if c == "zone":
            found.append(_finding(c, "no_exact_zone_rule", F.col("zone").isNotNull() & F.col("_exact_rule").isNull()))
        if c == "name" and with_duplicate_names:
            found.append(_finding(c, "duplicate_name", F.col("name").isNotNull() & (F.col("_name_partners") > 1)))
    return sheets.select("sheet_id", "partner_id", "period", "submitted_at", F.inline(F.array(*found))).where(
        F.col("problem").isNotNull()
    )


def validate_sheets(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Problems of current sheets before pay is computed; a clean sheet yields no rows.

    Shared names are counted per (period, name) by an aggregate with map-side
    partial counts (a partner has one current sheet per month, so the count is
    the number of partners); only shared names are joined back, so a very
    common name never gathers its rows in one task.
    """
    shared = (
        current.where(F.col("name").isNotNull())
        .groupBy("period", "name")
        .agg(F.count(F.lit(1)).alias("_name_partners"))
        .where("_name_partners > 1")
    )
    flagged = exact_zone_flag(current, rules).join(shared, ["period", "name"], "left")
    return sheet_findings(flagged).select("sheet_id", "partner_id", "period", "column", "problem")


def error_sheet_report(current: DataFrame) -> DataFrame:
    """Per (hub_code, period, column): current sheets that cannot be paid because of that column."""
    failing = []
    for c in ERROR_COLUMNS:
        cond = F.col("zone").isNull() if c == "zone" else F.array_contains(F.col("bad_fields"), c)
        failing.append(F.when(cond, F.lit(c)))
    return (
        current.select("hub_code", "period", F.explode(F.array(*failing)).alias("column"))
        .where(F.col("column").isNotNull())
        .groupBy("hub_code", "period", "column")
        .agg(F.count(F.lit(1)).alias("sheets"))
    )


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payment lines with exact repeats collapsed (repeats share ``payment_id``).

    A window over ``payment_id`` keeps the first copy: the rows are shuffled
    once and sorted after the shuffle, with no map-side sort of every row.
    """
    first = Window.partitionBy("payment_id").orderBy(F.lit(1))
    return payments.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")


def audit_payouts(payments: DataFrame, ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconcile reported payments with the ledger, sheet by sheet.

    ``ledger`` holds every distinct sheet with ``is_current``. Lines are summed
    per cited sheet (and per partner-month when no sheet is cited), then one
    full outer join on ``sheet_id`` meets the ledger. Status, first match wins:
    uncited, unexpected, missing, not_computable, stale, match, mismatch.
    """
    lines = distinct_payments(payments)
    reported = F.when(F.count_if(F.col("amount").isNull()) == 0, F.sum("amount")).cast(MONEY_SUM)
    cited = lines.where(F.col("sheet_id").isNotNull()).groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("lines"),
        reported.alias("reported"),
        F.min("partner_id").alias("_line_partner"),
        F.min("period").alias("_line_period"),
    )
    uncited = lines.where(F.col("sheet_id").isNull()).groupBy("partner_id", "period").agg(
        F.count(F.lit(1)).alias("lines"), reported.alias("reported")
    )
    sheets = ledger.select(
        "sheet_id",
        F.col("partner_id").alias("_sheet_partner"),
        F.col("period").alias("_sheet_period"),
        "is_current",
        F.col("total_payout").alias("computed"),
    )
    joined = cited.join(sheets, "sheet_id", "full_outer").where(
        F.col("lines").isNotNull() | F.col("is_current")
    )
    difference = (F.col("reported") - F.col("computed")).cast(MONEY_SUM)
    status = (
        F.when(F.col("is_current").isNull(), "unexpected")
        .when(F.col("lines").isNull(), "missing")
        .when(F.col("reported").isNull() | F.col("computed").isNull(), "not_computable")
        .when(~F.col("is_current"), "stale")
        .when(F.abs(difference) <= tolerance, "match")
        .otherwise("mismatch")
    )
    by_sheet = joined.select(
        "sheet_id",
        F.coalesce("_sheet_partner", "_line_partner").alias("partner_id"),
        F.coalesce("_sheet_period", "_line_period").alias("period"),
        F.coalesce("lines", F.lit(0)).cast(T.LongType()).alias("lines"),
        "reported",
        "computed",
        difference.alias("difference"),
        status.alias("status"),
    )
    no_sheet = uncited.select(
        F.lit(None).cast(T.LongType()).alias("sheet_id"),
        "partner_id",
        "period",
        "lines",
        "reported",
        F.lit(None).cast("decimal(18,2)").alias("computed"),
        F.lit(None).cast(MONEY_SUM).alias("difference"),
        F.lit("uncited").alias("status"),
    )
    return by_sheet.unionByName(no_sheet)


def unpaid_sheets(current_ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Current sheets with pay due and no payment line at all for that partner and month."""
    due = current_ledger.where((F.col("status") == "ok") & (F.col("total_payout") > 0))
    paid = payments.select("partner_id", "period")
    return due.join(paid, ["partner_id", "period"], "left_anti").select(
        "sheet_id", "partner_id", "period", "hub_code", "total_payout"
    )


def hub_zone_mismatch(current: DataFrame, hubs: DataFrame, rules: DataFrame) -> DataFrame:
    """Current sheets whose typed zone differs from their hub's zone, and the delivery pay it moves."""
    hub_zone = hubs.select("hub_code", F.col("zone").alias("official_zone"))
    with_hub = current.join(hub_zone, "hub_code", "inner")
    mismatched = with_hub.where(F.col("zone").isNull() | (F.col("zone") != F.col("official_zone")))
    zones = mismatched.select("zone").unionByName(mismatched.select(F.col("official_zone").alias("zone")))
    typed = attach_zone_rate(mismatched, rules, "_typed_rate", zones=zones)
    official = attach_zone_rate(
        typed.withColumnRenamed("zone", "_typed_zone").withColumnRenamed("official_zone", "zone"),
        rules,
        "official_rate",
        zones=zones,
    ).withColumnRenamed("zone", "official_zone").withColumnRenamed("_typed_zone", "zone")
    typed_rate = F.when(F.col("zone").isNotNull(), F.col("_typed_rate"))
    gap = F.when(
        F.col("deliveries") > 0,
        F.col("deliveries") * (F.col("official_rate") - F.coalesce(typed_rate, F.lit(0))),
    ).when(F.col("deliveries").isNotNull(), F.lit(0))
    return official.select(
        "sheet_id",
        "partner_id",
        "period",
        "hub_code",
        "zone",
        "official_zone",
        typed_rate.cast(T.LongType()).alias("typed_rate"),
        F.col("official_rate").cast(T.LongType()),
        gap.cast(T.LongType()).alias("pay_gap"),
    )


def name_key(name: Column) -> Column:
    """A name trimmed, inner white space runs made one space, lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(F.trim(F.regexp_replace(name, r"\s+", " ")), r"\s+", " "))


def duplicate_names(raw_sheets: DataFrame) -> DataFrame:
    """Names shared by two or more partners, compared ignoring case and extra spaces."""
    named = raw_sheets.where(F.col("name").isNotNull()).select(name_key(F.col("name")).alias("name_key"), "partner_id", "name")
    ids = named.select("name_key", "partner_id").distinct().groupBy("name_key").agg(
        F.count(F.lit(1)).alias("partners"), F.array_sort(F.collect_list("partner_id")).alias("partner_ids")
    )
    spellings = named.select("name_key", "name").distinct().groupBy("name_key").agg(F.count(F.lit(1)).alias("spellings"))
    return ids.where(F.col("partners") >= 2).join(spellings, "name_key").select(
        "name_key", "partners", "partner_ids", "spellings"
    )


def payment_batch_totals(payments: DataFrame) -> DataFrame:
    """Per payroll batch: distinct lines, repeated rows, missing amounts, total, partners, time span."""
    per_line = payments.groupBy("batch_ref", "payment_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("amount").alias("amount"),
        F.first("partner_id").alias("partner_id"),
        F.min("paid_at").alias("paid_at"),
    )
    return per_line.groupBy("batch_ref").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_copies") - 1).cast(T.LongType()).alias("repeated_rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount_total"),
        F.count_distinct("partner_id").alias("partners"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    )


# Columns a revision can change: who filed it and the eleven activity cells.
REVISION_COLUMNS = [
    "name",
    "hub_code",
    "zone",
    "deliveries",
    "distance_km",
    "shift_hours",
    "rating",
    "peak_deliveries",
    "undelivered",
    "package_type",
    "damaged_items",
    "late_minutes",
    "advance",
    "fixed_salary",
]


def sheet_revision_diff(raw_sheets: DataFrame) -> DataFrame:
    """Cells changed between consecutive submissions of a partner's month, as stored text.

    Submissions are ordered by submitted_at (NULL first), then sheet_id. Both
    windows share one exchange on (partner_id, period) and one sort.
    """
    month = Window.partitionBy("partner_id", "period").orderBy(
        F.col("submitted_at").asc_nulls_first(), F.col("sheet_id")
    )
    distinct = raw_sheets.withColumn("_prev_id", F.lag("sheet_id").over(month)).where(
        F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("sheet_id"))
    )
    with_prev = distinct.select(
        "partner_id",
        "period",
        F.lag("sheet_id").over(month).alias("from_sheet_id"),
        F.col("sheet_id").alias("to_sheet_id"),
        *[F.lag(c).over(month).alias(f"_old_{c}") for c in REVISION_COLUMNS],
        *REVISION_COLUMNS,
    ).where(F.col("from_sheet_id").isNotNull())
    changes = (
        F.array(
            *[
                F.when(
                    ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
                    F.struct(F.lit(c).alias("column"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value")),
                )
                for c in REVISION_COLUMNS
            ]
        )
    )
    return with_prev.select("partner_id", "period", "from_sheet_id", "to_sheet_id", F.inline(changes)).where(
        F.col("column").isNotNull()
    )


def partner_activity_gaps(current: DataFrame) -> DataFrame:
    """Months strictly between a partner's first and last month with no current sheet.

    A window by partner pairs each month with the next one filed; the months
    in between are generated from that pair, so no calendar table is joined.
    """
    by_partner = Window.partitionBy("partner_id")
    ordered = by_partner.orderBy("period")
    nxt = current.select(
        "partner_id",
        "period",
        F.lead("period").over(ordered).alias("_next"),
        F.min("period").over(by_partner).alias("first_period"),
        F.max("period").over(by_partner).alias("last_period"),
    )
    gap = nxt.where(F.col("_next") > F.add_months(F.col("period"), 1))
    months = F.sequence(F.add_months(F.col("period"), 1), F.add_months(F.col("_next"), -1), F.expr("INTERVAL 1 MONTH"))
    return gap.select("partner_id", F.explode(months).alias("missing_period"), "first_period", "last_period")
