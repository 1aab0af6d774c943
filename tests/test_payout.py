"""Typing, pay components, rule quirks and explanations on small hand-built sheets."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from fleetpay.operators.ledger import ledger_with_inputs, payout_ledger, rule_driven_ledger
from fleetpay.operators.reports import top_earners
from fleetpay.operators.rules import parse_rule_amounts
from fleetpay.operators.sheets import sheet_versions, type_sheets
from tests.rows import STOCK_RULES, rules_df, sheet, sheets_df


def ledger_of(spark, rows, rules=None):
    versions = sheet_versions(sheets_df(spark, rows))
    return {r.sheet_id: r for r in ledger_with_inputs(versions, rules_df(spark, rules)).collect()}


def test_cell_typing(spark):
    rows = [
        sheet(1, deliveries="612.0", distance_km=" 12.345 ", shift_hours="NA", rating="  ", advance="2,200"),
        sheet(2, deliveries="12.5", distance_km="-5", shift_hours="#REF!", rating="nan", fixed_salary="1.005"),
        sheet(3, deliveries=" 7 ", distance_km=None, zone="  ", name="N/A", package_type=" Large "),
    ]
    typed = {r.sheet_id: r for r in type_sheets(sheets_df(spark, rows)).collect()}
    assert typed[1].deliveries == 612
    assert typed[1].distance_km == Decimal("12.35")
    assert typed[1].shift_hours is None and typed[1].rating is None
    assert typed[1].advance is None
    assert typed[1].bad_fields == ["advance"]
    assert typed[2].deliveries is None
    assert typed[2].distance_km == Decimal("-5.00")
    assert typed[2].fixed_salary == Decimal("1.01")
    assert typed[2].bad_fields == ["deliveries", "shift_hours"]
    assert typed[3].deliveries == 7
    assert typed[3].zone is None and typed[3].name is None
    assert typed[3].package_type == " Large "
    assert typed[3].bad_fields == []


def test_worked_payouts(spark):
    rows = [
        sheet(2, fixed_salary="25000", deliveries="28", zone="Zone B", distance_km="85.3", shift_hours="8",
              peak_deliveries="15", late_minutes="10", advance="1500"),
        sheet(6, fixed_salary="26000", deliveries="30", zone="Zone B", distance_km="92.8", shift_hours="9",
              peak_deliveries="18", damaged_items="1", late_minutes="5", advance="1200"),
    ]
    ledger = ledger_of(spark, rows)
    assert ledger[2].total_payout == Decimal("24390.90")
    assert ledger[2].distance_pay == Decimal("255.90")
    assert ledger[6].total_payout == Decimal("25668.40")
    assert ledger[6].status == "ok"


def test_edge_cases(spark):
    rows = [
        sheet(1),
        sheet(2, deliveries="10", zone="B"),
        sheet(3, deliveries="10", zone="zone b"),
        sheet(4, deliveries="10", distance_km="2", zone="Zone E"),
        sheet(5, shift_hours="0.5"),
        sheet(6, shift_hours="16"),
        sheet(7, late_minutes="1"),
        sheet(8, late_minutes="90"),
        sheet(9, deliveries="10", undelivered="3"),
        sheet(10, distance_km="-5", fixed_salary="1000"),
        sheet(11, distance_km=None, fixed_salary="1000"),
        sheet(12, zone=None, deliveries="10"),
        sheet(13, distance_km="abc", deliveries="10"),
        sheet(14, advance="500"),
        sheet(15, rating="abc", deliveries="1"),
    ]
    ledger = ledger_of(spark, rows)
    assert ledger[1].total_payout == 0 and ledger[1].status == "no_components"
    assert ledger[2].total_payout == 200
    assert ledger[3].total_payout == 0 and ledger[3].status == "no_components"
    assert ledger[4].total_payout == 6
    assert ledger[5].total_payout == 100 and ledger[6].total_payout == 100
    assert ledger[7].total_payout == -100 and ledger[8].total_payout == -100
    assert ledger[9].total_payout == 250
    assert ledger[10].total_payout == 1000 and ledger[11].total_payout == 1000
    assert ledger[12].total_payout is None and ledger[12].status == "error" and ledger[12].zone_rate is None
    assert ledger[13].status == "error" and ledger[13].delivery_pay is None
    assert ledger[14].total_payout == -500
    assert ledger[15].status == "ok" and ledger[15].total_payout == 25


def test_rule_order_and_amount_parsing(spark):
    tbd_first = [
        (0, "Delivery Payout", "Zone A", "tbd", None),
        (1, "Delivery Payout", "Zone A", "₹7 per delivery", None),
        (2, "Delivery Payout", "Zone A", "₹9 per delivery", None),
    ]
    zero_first = [
        (0, "Delivery Payout", "Zone A", "₹0", None),
        (1, "Delivery Payout", "Zone A", "₹9 per delivery", None),
    ]
    row = [sheet(1, deliveries="10")]
    assert ledger_of(spark, row, tbd_first)[1].total_payout == 70
    assert ledger_of(spark, row, zero_first)[1].total_payout == 0
    amounts = [
        (0, "x", "y", "-₹100", None),
        (1, "x", "y", "₹12.50", None),
        (2, "x", "y", "₹1,000", None),
        (3, "x", "y", "(Amount) deducted", None),
    ]
    rates = [r.rate for r in parse_rule_amounts(rules_df(spark, amounts)).orderBy("rule_id").collect()]
    assert rates == [100, 12, 1, None]


def test_rule_driven_constants(spark):
    edited = [r if r[0] != 4 else (4, "Kilometer Payout", "Per Kilometer", "₹4 per km", "-") for r in STOCK_RULES]
    versions = sheet_versions(sheets_df(spark, [sheet(1, distance_km="10")]))
    fixed = payout_ledger(versions, rules_df(spark, edited)).collect()[0]
    driven = rule_driven_ledger(versions, rules_df(spark, edited)).collect()[0]
    assert fixed.total_payout == 30
    assert driven.total_payout == 40


def test_zone_rates_match_a_scan_of_the_rules(spark, sf):
    import re

    from fleetpay.operators import rules as rule_ops
    from fleetpay.plans.inputs import Inputs

    inputs = Inputs(spark, sf("0.01"))
    got = {r.zone: (r.rule_id, r.zone_rate) for r in rule_ops.zone_rate_table(inputs.zones, inputs.rules).collect()}
    rules = sorted(inputs.rules.collect(), key=lambda r: r.rule_id)
    for zone, (rule_id, rate) in got.items():
        expected = (None, 0)
        for r in rules:
            m = re.search("₹([0-9]+)", r.amount_text or "")
            if r.category == "Delivery Payout" and m and zone in r.condition_text:
                expected = (r.rule_id, int(m.group(1)))
                break
        assert (rule_id, rate) == expected, zone
    assert len(got) == inputs.zones.where("zone IS NOT NULL").distinct().count()
