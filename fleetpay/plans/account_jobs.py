"""Jobs on partner accounts, rule coverage, and reports that are refreshed rather than recomputed.

Like the other jobs, each takes ``(spark, base_dir)`` and writes its tables under ``out``, by default a new
folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.operators import accounts, checks, report_refresh
from fleetpay.operators.coverage import rule_coverage
from fleetpay.operators.dashboard import rolling_dashboard, summarise_months
from fleetpay.operators.explain import payout_statements
from fleetpay.operators.ledger import rule_driven_with_inputs
from fleetpay.operators.pay_models import forecast_credit, paid_rates
from fleetpay.operators.reports import payout_report
from fleetpay.plans.inputs import Inputs
from fleetpay.plans.writers import write_and_read, write_table
from fleetpay.schema import MONEY_SUM
from fleetpay.session import run_folder
from fleetpay.sources.files import table_exists


def settle_partner_accounts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write every partner's account: pay due less payments, month by month, with the balance carried forward."""
    inputs = Inputs(spark, base_dir)
    settled = accounts.settle_accounts(inputs.current_ledger, inputs.payments)
    stored = write_and_read(settled, out or run_folder(spark, "settle_partner_accounts"), ["period"])
    return stored.drop("sheet_id", "lines")


def payroll_run(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the payment lines that bring every account to zero, and a hold list of months that can't be settled."""
    out = out or run_folder(spark, "payroll_run")
    inputs = Inputs(spark, base_dir)
    settled = write_and_read(accounts.settle_accounts(inputs.current_ledger, inputs.payments), f"{out}/accounts", ["period"])
    write_table(accounts.held_months(settled), f"{out}/held")
    return write_and_read(accounts.payment_lines(settled, inputs.payments), f"{out}/lines")


def recover_net_deductions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What partners are really paid when later months pay off a net deduction."""
    return accounts.recover_debts(Inputs(spark, base_dir).current_ledger)


def explain_pay_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pay components moved since a partner's previous month, largest first."""
    return accounts.explain_pay_change(Inputs(spark, base_dir).current_ledger)


def explain_cost_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each hub's payout cost changed since the month before."""
    return accounts.explain_cost_change(Inputs(spark, base_dir).current_ledger)


def payout_rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current sheets each rule prices, and the pay it accounts for."""
    inputs = Inputs(spark, base_dir)
    ledger = rule_driven_with_inputs(inputs.versions, inputs.rules).where("is_current")
    return rule_coverage(ledger, inputs.rules)


def refresh_payout_report(spark: SparkSession, base_dir: str, closed_at: str = "2026-07-01 00:00:00", out: str | None = None) -> DataFrame:
    """Store the payout report as of ``closed_at``, bring it up to date with later submissions, and list what changed.

    ``<out>/stored`` and ``<out>/updated`` each hold the report; ``<out>/sheets`` holds the priced current sheets by
    month, of which only months with new submissions are rewritten, to ``<out>/refreshed``.
    """
    out = out or run_folder(spark, "refresh_payout_report")
    inputs = Inputs(spark, base_dir)
    late = F.coalesce(F.col("submitted_at") >= F.lit(closed_at).cast("timestamp_ntz"), F.lit(False))
    sheets = write_and_read(report_refresh.price_current(inputs.raw_sheets.where(~late), inputs.rules), f"{out}/sheets", ["period"])
    report = write_and_read(payout_report(sheets), f"{out}/stored")

    arrived = report_refresh.price_current(inputs.raw_sheets.where(late), inputs.rules)
    months = inputs.raw_sheets.where(late).select("period").distinct()
    affected = sheets.join(months, "period", "left_semi").select(*sheets.columns)
    touched = write_and_read(report_refresh.newest_of(affected, arrived), f"{out}/refreshed", ["period"])
    untouched = sheets.join(months, "period", "left_anti")
    updated = write_and_read(report_refresh.refresh_report(report, untouched, touched), f"{out}/updated")
    return report_refresh.report_changes(report, updated)


def rolling_pay_dashboard(spark: SparkSession, base_dir: str, out: str | None = None, since: str | None = None) -> DataFrame:
    """Active partners and typical pay per hub over twelve months, answered from stored monthly summaries.

    The summaries lie in ``out``. With ``since``, only months with submissions from that time on, or without a
    known time, are summarised again; the stored summaries of all other months stay as they are.
    """
    path = out or run_folder(spark, "rolling_pay_dashboard")
    inputs = Inputs(spark, base_dir)
    ledger = inputs.current_ledger
    if since and table_exists(spark, path):
        fresh = F.coalesce(F.col("submitted_at") >= F.lit(since).cast("timestamp_ntz"), F.lit(True))
        ledger = ledger.join(inputs.raw_sheets.where(fresh).select("period").distinct(), "period", "left_semi")
    return rolling_dashboard(write_and_read(summarise_months(ledger), path, ["period"]))


def estimate_payroll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rates that payroll really pays in each official zone, beside those of the rules."""
    inputs = Inputs(spark, base_dir)
    ledger = inputs.with_official_zone(inputs.current_ledger).withColumn("zone", F.col("official_zone"))
    return paid_rates(ledger, inputs.payments, inputs.rules)


def forecast_partner_pay(spark: SparkSession, base_dir: str, since: str = "2026-07-01") -> DataFrame:
    """What each partner will earn in the coming month, to cap an advance before it exceeds their pay."""
    return forecast_credit(Inputs(spark, base_dir).current_ledger, since)


def close_months(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Close all months: write ledger, quarantine, statements, findings and reconciliation, and sum up what is open.

    Sheets are typed and priced once, into ``<out>/ledger``; everything else is derived from that table. Each
    table replaces what an earlier run wrote for the same months, so a second run changes nothing.
    """
    out = out or run_folder(spark, "close_months")
    inputs = Inputs(spark, base_dir)
    ledger = write_and_read(inputs.ledger_all, f"{out}/ledger", ["period"])
    current, bad = ledger.where("is_current"), F.size("bad_fields") > 0
    write_table(ledger.where(bad), f"{out}/quarantine", ["period"], whole=True)
    write_table(payout_statements(current), f"{out}/statements", ["period"])
    findings = write_and_read(checks.validate_sheets(current, inputs.rules), f"{out}/findings")
    audit = write_and_read(checks.audit_payouts(inputs.payments, ledger), f"{out}/reconciliation")
    unpaid = checks.unpaid_sheets(current, inputs.payments)

    of_sheets = ledger.groupBy("period").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(bad).alias("quarantined"),
        F.count_if("is_current").alias("sheets"),
        F.count_if(F.col("is_current") & (F.col("status") == "error")).alias("error_sheets"),
        F.sum(F.when(F.col("is_current"), F.col("total_payout"))).alias("total_payout"),
    )
    counted = [
        of_sheets,
        findings.groupBy("period").agg(F.count(F.lit(1)).alias("findings")),
        unpaid.groupBy("period").agg(F.count(F.lit(1)).alias("unpaid_sheets")),
        audit.groupBy("period").agg(
            F.count_if(F.col("status") == "match").alias("matched"), F.count_if(F.col("status") != "match").alias("unmatched")
        ),
        inputs.payments.select("period").distinct(),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    figures = [c for c in together.columns if c != "period"]
    kinds = {c: MONEY_SUM if c == "total_payout" else "bigint" for c in figures}
    summary = together.groupBy("period").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kinds[c]).alias(c) for c in figures])
    return write_and_read(summary, f"{out}/summary")
