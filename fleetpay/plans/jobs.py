"""Jobs: each reads the tables under ``base_dir`` and returns (or writes) one result.

Every job takes ``(spark, base_dir)`` plus optional parameters and returns a
lazy DataFrame. Jobs whose result is a table write it under ``out`` (by
default a new folder for this run under the shared ``spark.checkpoint.dir``)
and return the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.operators import checks, corrections, explain, profile, questions, reports
from fleetpay.operators.ledger import ledger_with_inputs, rule_driven_ledger
from fleetpay.operators.rules import parse_rule_amounts, zone_rate_table
from fleetpay.operators.sheets import current_sheets as current_of
from fleetpay.operators.sheets import merge_current, sheet_versions, with_seen_ids
from fleetpay.plans.inputs import Inputs
from fleetpay.plans.writers import write_and_read, write_table
from fleetpay.schema import LEDGER_COLUMNS, NUMERIC_COLUMNS, TYPED_SHEET_COLUMNS
from fleetpay.session import run_folder
from fleetpay.sources.monthly import MonthlyTable


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or run_folder(spark, job)


# ---------------------------------------------------------------- loading


def ingest_delivery_sheets(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Type raw sheets, drop exact repeats, and write typed sheets plus a quarantine.

    Typed sheets go to ``<out>/sheets`` and rows with unparseable cells also to
    ``<out>/quarantine``, both partitioned by period. A rerun into the same
    ``out`` replaces exactly the periods it writes; the quarantine is then
    taken anew from the whole typed table. Returns the typed table.
    """
    out = _out(spark, out, "ingest_delivery_sheets")
    typed = Inputs(spark, base_dir).distinct_sheets.select(*TYPED_SHEET_COLUMNS)
    stored = write_and_read(typed, f"{out}/sheets", ["period"])
    write_table(stored.where(F.size("bad_fields") > 0), f"{out}/quarantine", ["period"], whole=True)
    return stored


def load_payout_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule sheet in file order with each rule's parsed rupee rate."""
    return parse_rule_amounts(Inputs(spark, base_dir).rules).select(
        "rule_id", "category", "condition_text", "amount_text", "notes", "rate"
    )


def current_sheets(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the newest submission of every partner-month into a current-sheets table.

    The table at ``<out>`` keeps one row per (partner_id, period) and the
    distinct sheet ids seen for it. A later submission replaces the stored
    row; an earlier one or a rerun changes nothing. Only the periods present
    in the input are rewritten, as a new version of the table
    (:class:`fleetpay.sources.monthly.MonthlyTable`).
    """
    out = _out(spark, out, "current_sheets")
    inputs = Inputs(spark, base_dir)
    incoming = with_seen_ids(inputs.current, inputs.versions)
    stored = upsert_current(spark, incoming, out)
    return stored.drop("seen_ids")


def upsert_current(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge current-sheet rows (with ``seen_ids``) into the table at ``path`` and return it."""
    table = MonthlyTable(spark, path, incoming.schema)
    table.merge(incoming, merge_current)
    return table.read()


# ---------------------------------------------------------------- pay


def payout_ledger(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the payout ledger of every distinct sheet, partitioned by period."""
    out = _out(spark, out, "payout_ledger")
    ledger = Inputs(spark, base_dir).ledger_all.select(*LEDGER_COLUMNS)
    return write_and_read(ledger, out, ["period"])


def rule_driven(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with all five formula constants read from the rule sheet."""
    inputs = Inputs(spark, base_dir)
    return rule_driven_ledger(inputs.versions, inputs.rules, zones=inputs.zones)


def zone_rate_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct zone text typed on any sheet: the delivery rule it gets and the sheets with it."""
    inputs = Inputs(spark, base_dir)
    sheets = inputs.distinct_sheets.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.count(F.lit(1)).alias("sheets")
    )
    table = zone_rate_table(inputs.zones, inputs.rules)
    return table.join(sheets, "zone").select("zone", "rule_id", "zone_rate", "sheets")


def payout_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Itemised pay lines of every 'ok' sheet."""
    return explain.payout_line_items(Inputs(spark, base_dir).ledger_all)


def payout_formula(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-line formula of every ledger row."""
    return explain.payout_formula(Inputs(spark, base_dir).ledger_all)


def payout_statements(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the statement of every current sheet, partitioned by period."""
    out = _out(spark, out, "payout_statements")
    statements = explain.payout_statements(Inputs(spark, base_dir).current_ledger)
    return write_and_read(statements, out, ["period"])


def payout_report(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the payout report per month and zone with month subtotals and a grand total."""
    out = _out(spark, out, "payout_report")
    return write_and_read(reports.payout_report(Inputs(spark, base_dir).current_ledger), out)


def export_ledger_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Export the current ledger as JSON lines, one object per sheet, NULLs kept as null."""
    out = _out(spark, out, "export_ledger_records")
    ledger = Inputs(spark, base_dir).current_ledger.select(*LEDGER_COLUMNS)
    records = ledger.select(
        "sheet_id",
        F.to_json(F.struct(*LEDGER_COLUMNS), {"ignoreNullFields": "false"}).alias("record"),
    )
    records.select("record").write.mode("overwrite").text(out)
    stored = spark.read.text(out).select(F.col("value").alias("record"))
    return stored.select(F.get_json_object("record", "$.sheet_id").cast(T.LongType()).alias("sheet_id"), "record")


def label_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current sheet's final amount as a label, negatives flagged as net deductions."""
    return explain.label_amounts(Inputs(spark, base_dir).current_ledger)


def result_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the current ledger: records, columns, grand total, notes."""
    return explain.result_summary(Inputs(spark, base_dir).current_ledger.select(*LEDGER_COLUMNS))


def partner_payout(spark: SparkSession, base_dir: str, who: str | None = None) -> DataFrame:
    """Each month's payout and statement for an exact name; the smallest sheet wins a shared name.

    Without ``who`` the name on the current sheet with the smallest sheet id is used.
    """
    ledger = Inputs(spark, base_dir).current_ledger
    target = F.lit(who) if who is not None else ledger.where(F.col("name").isNotNull()).agg(
        F.min_by("name", "sheet_id")
    ).scalar()
    matched = ledger.where(F.col("name") == target).select(
        "period", "sheet_id", "partner_id", "total_payout", "status", explain.statement_column().alias("statement")
    )
    return matched.groupBy("period").agg(
        F.min_by(F.struct("sheet_id", "partner_id", "total_payout", "status", "statement"), "sheet_id").alias("_m"),
        F.count(F.lit(1)).alias("matches"),
    ).select("period", "_m.sheet_id", "_m.partner_id", "_m.total_payout", "_m.status", "_m.statement", "matches")


def explain_result(spark: SparkSession, base_dir: str, period=None, n: int = 3) -> DataFrame:
    """The top ``n`` 'ok' sheets of a month by pay, each with the statement found by its name.

    Without ``period`` the latest month is used.
    """
    ledger = Inputs(spark, base_dir).current_ledger
    month = F.lit(period).cast("date") if period is not None else ledger.agg(F.max("period")).scalar()
    of_month = ledger.where(F.col("period") == month)
    ranked = explain.positions(
        of_month.where(F.col("status") == "ok").select("sheet_id", "name", "total_payout"),
        [F.col("total_payout").desc(), F.col("sheet_id")],
        n,
    )
    statements = of_month.select("sheet_id", "name", explain.statement_column().alias("statement"))
    return explain.explain_result(ranked, statements, n).select(
        "position", "sheet_id", "name", "total_payout", "explained_sheet_id", "statement"
    )


# ---------------------------------------------------------------- profile


def preview_rows(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` raw sheets by sheet_id, as stored."""
    return profile.preview(Inputs(spark, base_dir).raw_sheets, n)


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and class of each typed sheet column, with the table's size."""
    typed = Inputs(spark, base_dir).distinct_sheets.drop("bad_fields")
    return profile.schema_profile(typed)


def distinct_samples(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per raw column, the first ``n`` distinct values by sheet order, as text."""
    return profile.distinct_samples(Inputs(spark, base_dir).raw_sheets, n)


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact column summary of the typed sheets' numeric measures."""
    return profile.summary_stats(Inputs(spark, base_dir).distinct_sheets, NUMERIC_COLUMNS, exact=True)


def summary_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column summary with sketch quartiles, for tables too large for exact ones."""
    return profile.summary_stats(Inputs(spark, base_dir).distinct_sheets, NUMERIC_COLUMNS, exact=False)


def rule_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule categories in order of first appearance with their rules."""
    return profile.rule_catalog(Inputs(spark, base_dir).rules)


def fleet_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partners on the books and zones present, per month."""
    return profile.fleet_overview(Inputs(spark, base_dir).current)


def data_context_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data context of a load as one table of (section, key, value) rows.

    Sections: preview (raw rows as JSON), schema, samples, statistics, rules,
    overview. Each section is its own small aggregate; the union is what a
    person (or a prompt) reads before asking questions.
    """
    inputs = Inputs(spark, base_dir)
    typed = inputs.distinct_sheets
    parts = [
        profile.preview(inputs.raw_sheets, 3).select(
            F.lit("preview").alias("section"),
            F.col("sheet_id").cast("string").alias("key"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"),
        ),
        profile.schema_profile(typed.drop("bad_fields")).select(
            F.lit("schema").alias("section"),
            F.col("column").alias("key"),
            F.to_json(F.struct("position", "data_type", "class", "row_count", "column_count")).alias("value"),
        ),
        profile.distinct_samples(inputs.raw_sheets, 10).groupBy("column").agg(
            F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"])).alias("value")
        ).select(F.lit("samples").alias("section"), F.col("column").alias("key"), "value"),
        profile.summary_stats(typed, NUMERIC_COLUMNS, exact=False).select(
            F.lit("statistics").alias("section"),
            F.col("column").alias("key"),
            F.to_json(F.struct("count", "mean", "std", "min", "q25", "q50", "q75", "max")).alias("value"),
        ),
        profile.rule_catalog(inputs.rules).select(
            F.lit("rules").alias("section"), F.coalesce("category", F.lit("")).alias("key"), F.to_json("rules").alias("value")
        ),
        profile.fleet_overview(inputs.current).select(
            F.lit("overview").alias("section"),
            F.date_format("period", "yyyy-MM-dd").alias("key"),
            F.to_json(F.struct("partners", "zones", "null_zone_rows")).alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- questions


def _current_with_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).current_ledger


def find_partners(spark: SparkSession, base_dir: str, text: str = "ka", exact: bool = False) -> DataFrame:
    """Current sheets whose name contains ``text``, ignoring case."""
    return questions.find_partners(Inputs(spark, base_dir).current, text, exact)


FILTER_EXAMPLE = [("rating", "<", "3.0"), ("late_minutes", ">", "120")]


def filter_sheets(spark: SparkSession, base_dir: str, conditions=None) -> DataFrame:
    """Current sheets meeting every condition; by default low ratings with long lateness."""
    current = Inputs(spark, base_dir).current
    cols = [c for c in current.columns if c not in ("bad_fields", "versions")]
    conds = FILTER_EXAMPLE if conditions is None else conditions
    return questions.filter_partners(current, conds, cols)


def fleet_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet-wide statistics of every activity measure and of total pay."""
    return questions.fleet_metrics(_current_with_pay(spark, base_dir))


def group_metrics(spark: SparkSession, base_dir: str, by: str = "zone") -> DataFrame:
    """The same statistics per typed zone."""
    return questions.group_metrics(_current_with_pay(spark, base_dir), by)


def top_performers(
    spark: SparkSession, base_dir: str, metric: str = "total_payout", k: int = 10, ascending: bool = False
) -> DataFrame:
    """The best (or worst) ``k`` partner-months by a measure."""
    return questions.top_performers(_current_with_pay(spark, base_dir), metric, k, ascending)


def rank_partners(spark: SparkSession, base_dir: str, metric: str = "total_payout", top: int | None = None) -> DataFrame:
    """Rank within each (period, zone) by a measure, ties sharing a rank."""
    return questions.rank_partners(_current_with_pay(spark, base_dir), metric, ("period", "zone"), top)


def compare_partners(spark: SparkSession, base_dir: str, metric: str = "total_payout", names=None) -> DataFrame:
    """Each partner's value beside the zone and fleet averages of that month."""
    return questions.compare_partners(_current_with_pay(spark, base_dir), metric, "zone", names)


def metric_trend(spark: SparkSession, base_dir: str, metric: str = "total_payout") -> DataFrame:
    """Average of a measure per official zone and month, with the change from the previous month."""
    inputs = Inputs(spark, base_dir)
    with_zone = inputs.with_official_zone(inputs.current_ledger)
    return questions.metric_trend(with_zone.withColumn("zone", F.col("official_zone")), metric, "zone", "period")


def run_query(spark: SparkSession, base_dir: str, query=None) -> DataFrame:
    """Any caller-written question over ``sheets`` (current ledger with inputs) and ``rules``.

    By default: pay and deliveries per hub and package type.
    """
    inputs = Inputs(spark, base_dir)
    statement = query or (
        "SELECT hub_code, lower(trim(package_type)) AS package, count(*) AS sheets, "
        "sum(total_payout) AS total_payout, sum(deliveries) AS deliveries "
        "FROM {sheets} WHERE status <> 'error' GROUP BY hub_code, lower(trim(package_type))"
    )
    return questions.run_query(spark, statement, sheets=inputs.current_ledger, rules=inputs.rules)


# ---------------------------------------------------------------- reports


def partner_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earnings per partner over all months."""
    return reports.partner_earnings(_current_with_pay(spark, base_dir))


def hub_period_payout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly payout totals per hub."""
    inputs = Inputs(spark, base_dir)
    return reports.hub_period_payout(inputs.current_ledger, inputs.hubs)


def _ok_with_zone(inputs: Inputs) -> DataFrame:
    return inputs.with_official_zone(inputs.current_ledger.where(F.col("status") == "ok"))


def top_earners_per_zone_period(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-paid partners in every official zone and month."""
    ok = _ok_with_zone(Inputs(spark, base_dir)).withColumn("zone", F.col("official_zone"))
    return reports.top_earners(ok, k, ("zone", "period"))


def payout_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact pay percentiles per official zone."""
    ok = _ok_with_zone(Inputs(spark, base_dir)).withColumn("zone", F.col("official_zone"))
    return reports.payout_percentiles(ok, "zone", exact=True)


def payout_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch pay percentiles per official zone."""
    ok = _ok_with_zone(Inputs(spark, base_dir)).withColumn("zone", F.col("official_zone"))
    return reports.payout_percentiles(ok, "zone", exact=False)


def distinct_partners_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct partners per hub over all rows."""
    return reports.distinct_partners_approx(Inputs(spark, base_dir).raw_sheets)


def payout_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pay in bands of 5,000 rupees."""
    ledger = _current_with_pay(spark, base_dir).where(F.col("status").isin("ok", "no_components"))
    return reports.payout_histogram(ledger)


def fleet_kpi_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay and delivery totals by official zone and package type with all subtotals."""
    return reports.fleet_kpi_cube(_ok_with_zone(Inputs(spark, base_dir)))


def partner_cumulative_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date and lifetime pay per partner, month by month."""
    return reports.partner_cumulative_pay(_current_with_pay(spark, base_dir))


def rules_what_if(spark: SparkSession, base_dir: str, rates: dict | None = None) -> DataFrame:
    """Cost of new formula constants per month and official zone.

    ``rates`` names the constants that change; without any, nothing does.
    """
    inputs = Inputs(spark, base_dir)
    with_zone = inputs.with_official_zone(inputs.current_ledger)
    out = reports.rules_what_if(with_zone, rates, ("period", "official_zone"))
    return out.select("period", F.col("official_zone").alias("zone"), "sheets", "base_total", "new_total", "delta")


def penalty_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deductions per hub and month."""
    return reports.penalty_summary(_current_with_pay(spark, base_dir))


def advance_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advances recovered against earnings per partner."""
    return reports.advance_exposure(_current_with_pay(spark, base_dir))


def rating_pay_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average pay, deliveries and lateness per rating band."""
    return reports.rating_pay_bands(_current_with_pay(spark, base_dir).where(F.col("status") == "ok"))


def package_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package types handled per official zone."""
    inputs = Inputs(spark, base_dir)
    return reports.package_mix(inputs.with_official_zone(inputs.current))


def undelivered_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undelivered items per typed zone and their share of attempts."""
    return reports.undelivered_summary(Inputs(spark, base_dir).current)


def late_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each hub files its monthly sheets."""
    return reports.late_submissions(Inputs(spark, base_dir).distinct_sheets)


def partner_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each partner's pay change from the previous calendar month."""
    return reports.month_over_month(_current_with_pay(spark, base_dir))


def net_deduction_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner-months whose deductions exceed their earnings."""
    return reports.net_deduction_sheets(_current_with_pay(spark, base_dir))


# ---------------------------------------------------------------- checks


def validate_sheets(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the data problems of current sheets as a findings table."""
    out = _out(spark, out, "validate_sheets")
    inputs = Inputs(spark, base_dir)
    return write_and_read(checks.validate_sheets(inputs.current, inputs.rules), out)


def audit_payouts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the reconciliation of payroll's payments with the ledger."""
    out = _out(spark, out, "audit_payouts")
    inputs = Inputs(spark, base_dir)
    return write_and_read(checks.audit_payouts(inputs.payments, inputs.ledger_all), out)


def error_sheet_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpayable current sheets per hub, month and failing column."""
    return checks.error_sheet_report(Inputs(spark, base_dir).current)


def unpaid_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sheets with pay due and no payment for that partner-month."""
    inputs = Inputs(spark, base_dir)
    return checks.unpaid_sheets(inputs.current_ledger, inputs.payments)


def hub_zone_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets whose typed zone differs from their hub's zone, with the delivery pay moved."""
    inputs = Inputs(spark, base_dir)
    return checks.hub_zone_mismatch(inputs.current, inputs.hubs, inputs.rules)


def duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names shared by different partners."""
    return checks.duplicate_names(Inputs(spark, base_dir).raw_sheets)


def payment_batch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per payroll batch."""
    return checks.payment_batch_totals(Inputs(spark, base_dir).payments)


def sheet_revision_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change log of resubmitted sheets."""
    return checks.sheet_revision_diff(Inputs(spark, base_dir).raw_sheets)


def partner_activity_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months without a sheet between a partner's first and last month."""
    return checks.partner_activity_gaps(Inputs(spark, base_dir).current)


def ask_question(spark: SparkSession, base_dir: str, question: str | None = None) -> DataFrame:
    """Answer a free-text question, with payout statements for the first listed sheets.

    By default: 'Who are the top 5 partners by total payout?'.
    """
    from fleetpay.operators.ask import ask_question as answer

    q = question or "Who are the top 5 partners by total payout?"
    return answer(Inputs(spark, base_dir).current_ledger, q)


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheets from CSV files under the sheet's own headers, every activity cell as text."""
    from fleetpay.sources.csv_sheets import read_sheet_csv as read_csv

    return read_csv(spark, path)


def price_sheet_files(spark: SparkSession, paths: list[str], rules: DataFrame) -> DataFrame:
    """Pay the sheets of CSV files whose columns differ from path to path; lacking columns take defaults.

    One row per distinct sheet. A file without a zone column is paid at the first delivery rule's rate.
    """
    from fleetpay.sources.csv_sheets import read_sheet_csv as read_csv

    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [read_csv(spark, p) for p in paths])
    return ledger_with_inputs(sheet_versions(raw), rules).select(
        "sheet_id", "partner_id", "period", "name", "zone", "zone_rate", "total_payout", "status"
    )


# ---------------------------------------------------------------- months that change afterwards


def hub_payment_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each hub's partners wait for their first payment."""
    inputs = Inputs(spark, base_dir)
    return corrections.hub_payment_lag(inputs.versions, inputs.payments)


def partner_zone_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partners who changed zone between months, and what the move does to their pay."""
    return corrections.partner_zone_moves(Inputs(spark, base_dir).current_ledger)


def correction_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay differences of months that were corrected after payday."""
    inputs = Inputs(spark, base_dir)
    return corrections.correction_adjustments(inputs.ledger_all, inputs.payments)


def label_grouped_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every partner's earnings and the fleet's, as labelled rupee amounts."""
    return corrections.label_totals(partner_earnings(spark, base_dir), "partner_id", "total_earned")
