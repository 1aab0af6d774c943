"""Small hand-built tables for unit tests.

Names, ids and sheet cells here are made up for the tests; the rules are the stock rule sheet.
"""

from __future__ import annotations

import datetime as dt

from fleetpay.schema import RAW_SHEET_SCHEMA, RULES_SCHEMA

# The stock rule sheet used by the worked examples: zone rates 25/20/15/15.
STOCK_RULES = [
    (0, "Delivery Payout", "Zone A", "₹25 per delivery", "-"),
    (1, "Delivery Payout", "Zone B", "₹20 per delivery", "-"),
    (2, "Delivery Payout", "Zone C", "₹15 per delivery", "-"),
    (3, "Delivery Payout", "Zone D", "₹15 per delivery", "-"),
    (4, "Kilometer Payout", "Per Kilometer", "₹3 per km", "-"),
    (5, "Daily Bonus", "Full Shift Present", "₹100 per shift", "-"),
    (6, "Peak Hour Bonus", "Delivery during Peak Hours", "₹5 per delivery", "-"),
    (7, "Undelivered Item", "If item undelivered", "₹0", "-"),
    (8, "Damage or Loss", "Per Damaged/Lost Item", "-₹100", "-"),
    (9, "Late Reporting", "If reported late", "-₹100", "-"),
    (10, "Salary Advance", "If salary advance taken", "(Amount) deducted", "-"),
]

_DEFAULTS = {
    "partner_id": 1,
    "name": "Test Partner",
    "hub_code": "HB-001",
    "zone": "Zone A",
    "period": dt.date(2025, 1, 1),
    "submitted_at": dt.datetime(2025, 2, 2, 9, 0, 0),
    "deliveries": "0",
    "distance_km": "0",
    "shift_hours": "0",
    "rating": "4.0",
    "peak_deliveries": "0",
    "undelivered": "0",
    "package_type": "Standard",
    "damaged_items": "0",
    "late_minutes": "0",
    "advance": "0",
    "fixed_salary": "0",
    "remarks": None,
}


def sheet(sheet_id: int, **cells):
    """One raw sheet row; unspecified cells are zero, zone 'Zone A'."""
    row = {"sheet_id": sheet_id, **_DEFAULTS, **cells}
    return tuple(row[f.name] for f in RAW_SHEET_SCHEMA.fields)


def sheets_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SHEET_SCHEMA)


def rules_df(spark, rules=None):
    return spark.createDataFrame(rules or STOCK_RULES, RULES_SCHEMA)
