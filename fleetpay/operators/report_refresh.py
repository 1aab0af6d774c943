"""Keeping a stored payout report current as late and corrected sheets arrive.

Beside the report, the priced current sheet of every partner-month is stored. New submissions meet only
the stored sheets of their own months; the figures of all other months are taken over as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.reports import payout_report
from fleetpay.operators.sheets import sheet_versions
from fleetpay.schema import LEDGER_COMPONENT_COLUMNS, MONEY_SUM

MONEY_COLUMNS = [*LEDGER_COMPONENT_COLUMNS, "total_payout"]
PRICED_COLUMNS = ["partner_id", "period", "sheet_id", "submitted_at", "zone", "status", *MONEY_COLUMNS]


def price_current(raw_sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """The current sheet of every partner-month, priced, with what decides which submission is current."""
    return ledger_with_inputs(sheet_versions(raw_sheets), rules).where("is_current").select(*PRICED_COLUMNS)


def newest_of(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One priced sheet per partner-month out of both: the latest submission, the larger sheet id on a tie."""
    newest = F.struct(F.col("submitted_at").isNotNull(), "submitted_at", "sheet_id")
    both = stored.unionByName(arrived).groupBy("partner_id", "period")
    return both.agg(F.max_by(F.struct(*PRICED_COLUMNS[2:]), newest).alias("_row")).select("partner_id", "period", "_row.*")


def refresh_report(report: DataFrame, untouched: DataFrame, touched: DataFrame) -> DataFrame:
    """The report after new submissions, at all its levels.

    ``touched`` holds the priced current sheets of the months with new submissions, ``untouched`` those of all
    other months, whose rows of the stored ``report`` stay. The grand total adds up the months; only its number of
    partners is counted anew, as a partner may appear in many months.
    """
    months = touched.select("period").distinct()
    kept = report.where("level <> 'all'").join(months, "period", "left_anti").select(*report.columns)
    lower = kept.unionByName(payout_report(touched).where("level <> 'all'"))
    partners = untouched.select("partner_id").unionByName(touched.select("partner_id")).agg(F.count_distinct("partner_id")).scalar()
    total = lower.where("level = 'period'").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("sheets", "error_rows")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in MONEY_COLUMNS],
    )
    head = {"level": F.lit("all"), "period": F.lit(None).cast("date"), "zone": F.lit(None).cast("string"), "partners": partners.cast("bigint")}
    return lower.unionByName(total.withColumns(head))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Zone groups whose sheets, error rows or total differ between two reports; a lacking group counts as 0."""
    figures = ["sheets", "error_rows", "total_payout"]
    rows = before.where("level = 'zone'").withColumn("_new", F.lit(False)).unionByName(
        after.where("level = 'zone'").withColumn("_new", F.lit(True))
    )
    sums = [
        F.coalesce(F.sum(F.when(F.col("_new") == new, F.col(c))), F.lit(0)).cast(before.schema[c].dataType).alias(f"{age}_{c}")
        for c in figures
        for new, age in ((False, "old"), (True, "new"))
    ]
    compared = rows.groupBy("period", "zone").agg(*sums).withColumnsRenamed(
        {"old_total_payout": "old_total", "new_total_payout": "new_total"}
    )
    changed = compared.where("old_sheets <> new_sheets OR old_error_rows <> new_error_rows OR old_total <> new_total")
    return changed.withColumn("change", (F.col("new_total") - F.col("old_total")).cast(MONEY_SUM))
