"""The month-end close, estimated rates and forecasts, and checks on rows with known answers."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpay.operators import checks, pay_models
from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.reports import payout_report, rules_what_if
from fleetpay.operators.sheets import current_sheets, sheet_versions
from fleetpay.plans import account_jobs, jobs
from fleetpay.plans.inputs import Inputs
from fleetpay.schema import PAYMENTS_SCHEMA
from tests.compare import assert_same_rows
from tests.rows import rules_df, sheet, sheets_df

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def _payment(payment_id, sheet_id, partner_id, amount, period=JAN, kind="regular"):
    """Made up: a payment line as the payroll system reports it."""
    return (payment_id, sheet_id, partner_id, period, kind, amount, "INR", dt.datetime(2025, 3, 1), "PB-TEST")


@pytest.fixture(scope="module")
def sheets(spark):
    later = dt.datetime(2025, 2, 9)
    return sheets_df(
        spark,
        [
            sheet(1, partner_id=1, name="Ann", deliveries="10"),  # 250
            sheet(2, partner_id=2, name="Ann", zone="Zone B", deliveries="10", rating="6"),  # 200
            sheet(3, partner_id=3, name="Cy", zone=None, deliveries="10"),  # can't be paid
            sheet(4, partner_id=4, name="Dee", zone="zone b", distance_km="-1", fixed_salary="100"),  # 100
            sheet(5, partner_id=5, name="Eve", deliveries="1"),  # replaced by the next
            sheet(6, partner_id=5, name="Eve", deliveries="2", submitted_at=later),  # 50
            sheet(7, partner_id=6, name="Flo", advance="x"),  # can't be paid
        ],
    )


def test_payments_are_reconciled_sheet_by_sheet(spark, sheets):
    from decimal import Decimal as D

    lines = [
        _payment(1, 1, 1, D("250.00")), _payment(1, 1, 1, D("250.00")),  # sent twice
        _payment(2, 2, 2, D("150.00")), _payment(3, 3, 3, D("9.00")), _payment(4, 5, 5, D("25.00")),
        _payment(5, 99, 9, D("1.00")), _payment(6, None, 4, D("7.00")), _payment(7, None, 4, None),
    ]
    ledger = ledger_with_inputs(sheet_versions(sheets), rules_df(spark))
    got = checks.audit_payouts(spark.createDataFrame(lines, PAYMENTS_SCHEMA), ledger).collect()
    assert {(r.sheet_id, r.partner_id, r.lines, r.status) for r in got} == {
        (1, 1, 1, "match"), (2, 2, 1, "mismatch"), (3, 3, 1, "not_computable"), (4, 4, 0, "missing"), (5, 5, 1, "stale"),
        (6, 5, 0, "missing"), (7, 6, 0, "missing"), (99, 9, 1, "unexpected"), (None, 4, 2, "uncited"),
    }


def test_findings_of_current_sheets(spark, sheets):
    got = checks.validate_sheets(current_sheets(sheets), rules_df(spark)).collect()
    assert Counter((r.sheet_id, r.column, r.problem) for r in got) == Counter(
        [
            (1, "name", "duplicate_name"), (2, "name", "duplicate_name"), (2, "rating", "rating_out_of_range"), (3, "zone", "missing"),
            (4, "zone", "no_exact_zone_rule"), (4, "distance_km", "negative"), (7, "advance", "unparseable"),
        ]
    )


def test_report_levels_and_changed_rates(spark, sheets):
    ledger = ledger_with_inputs(sheet_versions(sheets), rules_df(spark)).where("is_current")
    report = {(r.level, r.zone): (r.sheets, r.error_rows, float(r.total_payout)) for r in payout_report(ledger).collect()}
    assert report == {
        ("zone", "Zone A"): (3, 1, 300.0), ("zone", "Zone B"): (1, 0, 200.0), ("zone", None): (1, 1, 0.0), ("zone", "zone b"): (1, 0, 100.0),
        ("period", None): (6, 2, 600.0), ("all", None): (6, 2, 600.0),
    }
    shifts = sheets_df(spark, [sheet(1, shift_hours="8"), sheet(2, partner_id=2, distance_km="10", shift_hours="1")])
    priced = ledger_with_inputs(sheet_versions(shifts), rules_df(spark))
    [r] = rules_what_if(priced, {"km_rate": 5, "shift_bonus": 50}, ("period",)).collect()
    assert (float(r.base_total), float(r.new_total), float(r.delta)) == (230.0, 150.0, -80.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_close_agrees_with_each_job(spark, data_dir, scratch, scale):
    base = os.path.join(data_dir, scale)
    first = account_jobs.close_months(spark, base, out=scratch).collect()
    again = account_jobs.close_months(spark, base, out=scratch).collect()
    assert_same_rows(again, [tuple(r) for r in first])
    counts = lambda df: {r.period: r["count"] for r in df.groupBy("period").count().collect()}
    typed, audit = Inputs(spark, base).distinct_sheets, jobs.audit_payouts(spark, base)
    expected = {
        "submissions": counts(typed),
        "quarantined": counts(typed.where(F.size("bad_fields") > 0)),
        "findings": counts(jobs.validate_sheets(spark, base)),
        "unpaid_sheets": counts(jobs.unpaid_sheets(spark, base)),
        "matched": counts(audit.where("status = 'match'")),
        "unmatched": counts(audit.where("status <> 'match'")),
    }
    report = {r.period: r for r in jobs.payout_report(spark, base).where("level = 'period'").collect()}
    for r in first:
        assert {name: r[name] for name in expected} == {name: found.get(r.period, 0) for name, found in expected.items()}
        assert (r.sheets, r.error_sheets, r.total_payout) == (report[r.period].sheets, report[r.period].error_rows, report[r.period].total_payout)


def test_paid_rates_equal_least_squares(spark, sf):
    base = sf("0.001")
    inputs = Inputs(spark, base)
    got = {(r.zone, r.component): r for r in account_jobs.estimate_payroll_rates(spark, base).collect()}
    lines = checks.distinct_payments(inputs.payments).where("kind = 'regular'").toPandas()
    once = lines.groupby(["partner_id", "period"]).filter(lambda g: len(g) == 1).dropna(subset=["amount"])
    ledger = inputs.with_official_zone(inputs.current_ledger).where("status <> 'error'").toPandas()
    rows = ledger.merge(once[["partner_id", "period", "amount"]], on=["partner_id", "period"])
    for zone, part in rows.groupby("official_zone"):
        x = np.array([np.maximum(part[c].fillna(0).astype(float), 0) for c, _ in pay_models.QUANTITIES.values()]).T
        for k, name in enumerate(pay_models.QUANTITIES):
            if name in pay_models.FLAT:
                x[:, k] = x[:, k] > 0
        y = (part["amount"] - part["fixed_salary_pay"] - part["advance_deduction"]).astype(float)
        rates, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        for k, name in enumerate(pay_models.QUANTITIES):
            r = got[zone, name]
            assert r.sheets == len(part)
            assert r.paid_rate == pytest.approx(rates[k], rel=1e-6, abs=1e-6) if rank == 6 else r.paid_rate is None


def test_forecasts_beat_the_last_month_and_ignore_later_ones(spark, sf):
    ledger = Inputs(spark, sf("0.01")).current_ledger
    error = lambda months: pay_models.forecast_credit(ledger, "2026-07-01", months).agg(
        F.avg(F.abs(F.col("credit").cast("double") - F.col("predicted_credit")))
    ).first()[0]
    assert error(12) <= 0.85 * error(1)
    whole = pay_models.forecast_credit(ledger, "2026-07-01").where("period <= '2026-09-01'").drop("credit")
    early = ledger.withColumn("fixed_salary_pay", F.expr("if(period >= '2026-09-01', 0, fixed_salary_pay)"))
    changed = pay_models.forecast_credit(early, "2026-07-01").where("period <= '2026-09-01'").drop("credit")
    assert_same_rows(changed.collect(), [tuple(r) for r in whole.collect()])
