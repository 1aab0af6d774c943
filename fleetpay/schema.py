"""Column names, types and orders shared by every job.

A delivery sheet is one submission of a partner's monthly activity sheet. Its
activity and money cells arrive as the text that was typed; typing them is the
first thing every job does (see :mod:`fleetpay.operators.sheets`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sheet table, as stored: ids and dates typed, the eleven cells as text.
RAW_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("partner_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("hub_code", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("deliveries", T.StringType()),
        T.StructField("distance_km", T.StringType()),
        T.StructField("shift_hours", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("peak_deliveries", T.StringType()),
        T.StructField("undelivered", T.StringType()),
        T.StructField("package_type", T.StringType()),
        T.StructField("damaged_items", T.StringType()),
        T.StructField("late_minutes", T.StringType()),
        T.StructField("advance", T.StringType()),
        T.StructField("fixed_salary", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)
RAW_SHEET_COLUMNS = [f.name for f in RAW_SHEET_SCHEMA.fields]

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("condition_text", T.StringType()),
        T.StructField("amount_text", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

HUBS_SCHEMA = T.StructType(
    [
        T.StructField("hub_code", T.StringType()),
        T.StructField("hub_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("sheet_id", T.LongType()),
        T.StructField("partner_id", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("batch_ref", T.StringType()),
    ]
)

# Text cells: missing markers become NULL, anything else is kept as typed.
TEXT_COLUMNS = ["name", "hub_code", "zone", "package_type", "remarks"]
# Whole counts: "612.0" is 612, "12.5" is unparseable.
COUNT_COLUMNS = ["deliveries", "peak_deliveries", "undelivered", "damaged_items"]
# Measures kept as DECIMAL(12,2) and money as DECIMAL(18,2), rounded half up.
MEASURE_COLUMNS = ["distance_km", "shift_hours", "rating", "late_minutes"]
MONEY_COLUMNS = ["advance", "fixed_salary"]

# The ten numeric cells in sheet (source) order; bad_fields follows this order.
NUMERIC_COLUMNS = [
    "deliveries",
    "distance_km",
    "shift_hours",
    "rating",
    "peak_deliveries",
    "undelivered",
    "damaged_items",
    "late_minutes",
    "advance",
    "fixed_salary",
]

# The thirteen columns of the source sheet, in the sheet's own column order.
SOURCE_COLUMNS = [
    "name",
    "deliveries",
    "distance_km",
    "zone",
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

# Source headers of the thirteen columns, as a partner's sheet spells them.
SOURCE_HEADERS = {
    "name": "Name",
    "deliveries": "Number of Deliveries",
    "distance_km": "Distance travelled (km)",
    "zone": "Delivery Zone",
    "shift_hours": "Full Shift (hours)",
    "rating": "Customer Feedback (Rating 1-5)",
    "peak_deliveries": "Peak Hours Deliveries",
    "undelivered": "Undelivered/Returns",
    "package_type": "Special Package Type",
    "damaged_items": "Damage/Loss Items",
    "late_minutes": "Late Reporting (mins)",
    "advance": "Advance/Salary Reimbursement (INR)",
    "fixed_salary": "Fixed Salary (INR)",
}

# What a column holds in every row of a file that lacks it; the special package type is then unknown.
COLUMN_DEFAULTS = {"name": "Unknown", "zone": "", "package_type": None}  # the others: 0
NO_ZONE_COLUMN = "no_zone_column"

# Inputs of the pay formula; a bad cell in any of them makes the sheet unpayable.
PAYOUT_INPUTS = [
    "deliveries",
    "distance_km",
    "shift_hours",
    "peak_deliveries",
    "damaged_items",
    "late_minutes",
    "advance",
    "fixed_salary",
]

# Problem columns of an unpayable sheet, in source order (zone sits after distance).
ERROR_COLUMNS = [c for c in SOURCE_COLUMNS if c in PAYOUT_INPUTS or c == "zone"]

TYPED_SHEET_COLUMNS = RAW_SHEET_COLUMNS + ["bad_fields"]

LEDGER_COMPONENT_COLUMNS = [
    "fixed_salary_pay",
    "delivery_pay",
    "distance_pay",
    "shift_bonus",
    "peak_bonus",
    "damage_penalty",
    "late_penalty",
    "advance_deduction",
]

LEDGER_COLUMNS = [
    "sheet_id",
    "partner_id",
    "period",
    "name",
    "hub_code",
    "zone",
    "is_current",
    "zone_rate",
] + LEDGER_COMPONENT_COLUMNS + ["total_payout", "status"]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MEASURE = T.DecimalType(12, 2)
