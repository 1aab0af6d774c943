"""Spark jobs against independent reference SQL run in DuckDB, at sf0.01."""

from __future__ import annotations

import os

import pytest

from fleetpay.plans import jobs
from fleetpay.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck

CASES = [
    ("ingest_delivery_sheets", jobs.ingest_delivery_sheets, ref.INGESTED_SHEETS_SQL),
    ("load_payout_rules", jobs.load_payout_rules, ref.RULE_RATES_SQL),
    ("current_sheets", jobs.current_sheets, ref.CURRENT_SHEETS_SQL),
    ("payout_ledger", jobs.payout_ledger, ref.PAYOUT_LEDGER_SQL),
    ("zone_rate_lookup", jobs.zone_rate_lookup, ref.ZONE_RATES_SQL),
    ("label_amounts", jobs.label_amounts, ref.AMOUNT_LABELS_SQL),
    ("undelivered_summary", jobs.undelivered_summary, ref.UNDELIVERED_BY_ZONE_SQL),
    ("hub_period_payout", jobs.hub_period_payout, ref.HUB_PERIOD_PAYOUT_SQL),
    ("partner_earnings", jobs.partner_earnings, ref.PARTNER_EARNINGS_SQL),
    ("penalty_summary", jobs.penalty_summary, ref.PENALTIES_BY_HUB_SQL),
    ("advance_exposure", jobs.advance_exposure, ref.ADVANCE_EXPOSURE_SQL),
    ("rating_pay_bands", jobs.rating_pay_bands, ref.RATING_BANDS_SQL),
    ("package_mix", jobs.package_mix, ref.PACKAGE_MIX_SQL),
    ("late_submissions", jobs.late_submissions, ref.LATE_SUBMISSIONS_SQL),
    ("partner_month_over_month", jobs.partner_month_over_month, ref.MONTH_OVER_MONTH_SQL),
    ("net_deduction_sheets", jobs.net_deduction_sheets, ref.NET_DEDUCTIONS_SQL),
    ("error_sheet_report", jobs.error_sheet_report, ref.ERROR_SHEETS_SQL),
    ("unpaid_sheets", jobs.unpaid_sheets, ref.UNPAID_SHEETS_SQL),
    ("payment_batch_totals", jobs.payment_batch_totals, ref.BATCH_TOTALS_SQL),
    ("fleet_metrics", jobs.fleet_metrics, ref.FLEET_METRICS_SQL),
    ("top_performers", jobs.top_performers, ref.TOP_PAY_SQL),
    ("top_earners_per_zone_period", jobs.top_earners_per_zone_period, ref.TOP_EARNERS_SQL),
    ("payout_distribution", jobs.payout_distribution, ref.PAY_PERCENTILES_SQL),
    ("payout_histogram", jobs.payout_histogram, ref.PAY_HISTOGRAM_SQL),
    ("partner_cumulative_pay", jobs.partner_cumulative_pay, ref.CUMULATIVE_PAY_SQL),
    ("fleet_kpi_cube", jobs.fleet_kpi_cube, ref.KPI_CUBE_SQL),
    ("rank_partners", jobs.rank_partners, ref.PAY_RANKS_SQL),
    ("compare_partners", jobs.compare_partners, ref.PAY_COMPARISON_SQL),
    ("metric_trend", jobs.metric_trend, ref.PAY_TREND_SQL),
    ("hub_zone_mismatch", jobs.hub_zone_mismatch, ref.HUB_ZONE_MISMATCH_SQL),
    ("partner_activity_gaps", jobs.partner_activity_gaps, ref.ACTIVITY_GAPS_SQL),
    ("duplicate_names", jobs.duplicate_names, ref.SHARED_NAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    base = sf("0.01")
    got = job(spark, base).collect()
    assert_same_rows(got, duck(base, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, data_dir, name, job, sql):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    base = os.path.join(data_dir, "odd")
    assert_same_rows(job(spark, base).collect(), duck(base, sql))


def test_distinct_partner_estimate_within_five_percent(spark, sf):
    base = sf("0.01")
    exact = {r[0]: r for r in duck(base, ref.HUB_PARTNER_COUNTS_SQL)}
    got = jobs.distinct_partners_approx(spark, base).collect()
    assert len(got) == len(exact)
    for hub, rows, estimate in got:
        assert rows == exact[hub][1]
        assert abs(estimate - exact[hub][2]) <= 0.05 * exact[hub][2]
