"""Payment waits, zone moves, corrections after payday and labelled totals, on rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetpay.operators import corrections
from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.sheets import sheet_versions
from tests.rows import rules_df, sheet, sheets_df

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))
PAYMENTS = "partner_id bigint, period date, paid_at timestamp_ntz"


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, 23, 30)


def test_waits_count_from_the_first_submission_to_the_first_payment(spark):
    rows = [
        sheet(1, submitted_at=at(2, 1), hub_code="HB-009"),
        sheet(2, submitted_at=at(2, 20)),  # corrects sheet 1 from another hub
        sheet(3, partner_id=2, submitted_at=at(2, 5)),
        sheet(4, partner_id=3, submitted_at=None),
        sheet(5, partner_id=4, submitted_at=at(3, 1)),
        sheet(5, partner_id=4, submitted_at=at(3, 1)),
    ]
    paid = [(1, JAN, at(2, 11)), (1, JAN, at(2, 11)), (1, JAN, at(3, 1)), (3, JAN, at(2, 9)), (4, JAN, at(2, 27))]
    got = corrections.hub_payment_lag(sheet_versions(sheets_df(spark, rows)), spark.createDataFrame(paid, PAYMENTS))
    assert [tuple(r) for r in got.collect()] == [("HB-001", JAN, 4, 1, 1, 1, 10.0, 10)]


def test_zone_moves_bridge_months_without_a_zone(spark):
    rows = [
        sheet(1, zone="Zone A", deliveries="5"),
        sheet(2, zone=None, period=FEB),
        sheet(3, zone="Zone B", period=MAR, deliveries="10"),
        sheet(4, partner_id=2, zone="Zone A"),
        sheet(5, partner_id=2, zone="Zone A", period=FEB),
        sheet(6, partner_id=2, zone="Zone C", period=MAR, deliveries="abc"),
    ]
    got = corrections.partner_zone_moves(ledger_with_inputs(sheet_versions(sheets_df(spark, rows)), rules_df(spark)))
    assert {tuple(r) for r in got.collect()} == {
        (1, MAR, 3, JAN, "Zone A", "Zone B", 25, 20, -50),
        (2, MAR, 6, FEB, "Zone A", "Zone C", 25, 15, None),
    }


def test_only_corrections_after_payday_count(spark):
    rows = [
        sheet(1, submitted_at=at(2, 1), fixed_salary="100"),
        sheet(2, submitted_at=at(2, 5), fixed_salary="200"),
        sheet(3, submitted_at=at(3, 1), fixed_salary="350"),
        sheet(4, partner_id=2, submitted_at=at(2, 1), fixed_salary="100"),
        sheet(5, partner_id=2, submitted_at=at(2, 2), fixed_salary="500"),
        sheet(6, partner_id=3, submitted_at=at(4, 1)),
    ]
    paid = spark.createDataFrame([(p, JAN, at(2, 10)) for p in (1, 1, 2, 3)], PAYMENTS)
    ledger = ledger_with_inputs(sheet_versions(sheets_df(spark, rows)), rules_df(spark))
    got = corrections.correction_adjustments(ledger, paid).collect()
    assert [tuple(r)[3:] for r in got] == [(2, 3, Decimal(200), Decimal(350), Decimal(150))]


def test_totals_are_labelled_and_net_deductions_flagged(spark):
    totals = spark.createDataFrame([(7, Decimal("1200.50")), (8, Decimal("-2000.00")), (9, Decimal(0))], "p bigint, t decimal(18,2)")
    assert {r.label for r in corrections.label_totals(totals, "p", "t").collect()} == {
        "7: ₹1200.50",
        "8: ₹-2000.00 (Negative indicates net deduction)",
        "9: ₹0.00",
        "Result: ₹-799.50 (Negative value indicates net deduction)",
    }
