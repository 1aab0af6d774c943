"""What payroll really pays per unit of work, and what partners will earn next month."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.operators.checks import distinct_payments
from fleetpay.operators.rules import DEFAULT_RATES, attach_zone_rate

# Each component's quantity on a sheet, and its rate by the rules; None: the delivery rate of the zone.
QUANTITIES = {
    "delivery": ("deliveries", None),
    "distance": ("distance_km", DEFAULT_RATES["km_rate"]),
    "shift_bonus": ("shift_hours", DEFAULT_RATES["shift_bonus"]),
    "peak_bonus": ("peak_deliveries", DEFAULT_RATES["peak_rate"]),
    "damage": ("damaged_items", -DEFAULT_RATES["damage_rate"]),
    "late": ("late_minutes", -DEFAULT_RATES["late_charge"]),
}
FLAT = {"shift_bonus", "late"}  # paid once, whatever the quantity
CREDITS = ["fixed_salary_pay", "delivery_pay", "distance_pay", "shift_bonus", "peak_bonus"]


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least squares from sums of products, a row for each zone."""
    size = len(QUANTITIES)
    for zones in batches:
        for row in zones.itertuples(index=False):
            products, targets = np.array(row.products, float).reshape(size, size), np.array(row.targets, float)
            scale = np.sqrt(np.diag(products))
            rates = [None] * size
            if (scale > 0).all() and np.linalg.matrix_rank(products / np.outer(scale, scale), tol=1e-10) == size:
                rates = np.linalg.solve(products / np.outer(scale, scale), targets / scale) / scale
            yield pd.DataFrame({"zone": row.zone, "component": list(QUANTITIES), "sheets": row.sheets, "paid_rate": rates})


def paid_rates(current_ledger: DataFrame, payments: DataFrame, rules: DataFrame) -> DataFrame:
    """Per zone and component: the rate that explains payroll's regular payments best, beside the rule's.

    ``zone`` of the ledger is the zone to report by. Counted are sheets whose month has exactly one regular payment, of a
    known amount. What it pays beyond salary and advance is explained by six quantities without a constant term.
    Only sums of products leave the sheets: 36 numbers for each zone. Rates that aren't determined are NULL.
    """
    once = distinct_payments(payments).where("kind = 'regular'").groupBy("partner_id", "period").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
    )
    sheets = current_ledger.where("status <> 'error'").join(once.where("lines = 1 AND amount IS NOT NULL"), ["partner_id", "period"])
    amounts = []
    for name, (column, _) in QUANTITIES.items():
        value = F.lit(1.0) if name in FLAT else F.col(column).cast("double")
        amounts.append(F.when(F.col(column) > 0, value).otherwise(0.0).alias(name))
    variable = (F.col("amount") - F.col("fixed_salary_pay") - F.col("advance_deduction")).cast("double")
    rows = sheets.select("zone", variable.alias("paid"), *amounts)
    sums = rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a in QUANTITIES for b in QUANTITIES]).alias("products"),
        F.array(*[F.sum(F.col(a) * F.col("paid")) for a in QUANTITIES]).alias("targets"),
    )
    solved = sums.mapInPandas(_solve, "zone string, component string, sheets long, paid_rate double")
    fixed = F.create_map(*[F.lit(x) for name, (_, rate) in QUANTITIES.items() if rate for x in (name, rate)])
    by_rule = F.when(F.col("component") == "delivery", F.col("zone_rate")).otherwise(fixed[F.col("component")])
    return attach_zone_rate(solved, rules).select(
        "zone", "component", "sheets", "paid_rate", by_rule.cast("bigint").alias("rule_rate")
    )


def forecast_credit(current_ledger: DataFrame, since: str, months: int = 12) -> DataFrame:
    """Forecast what each partner earns before deductions in every month from ``since`` on.

    The forecast is the mean of the partner's last ``months`` months with a payable sheet, all before the month at
    hand, so later figures never change it. Months of partners without an earlier one have no row.
    """
    credit = sum((F.col(c) for c in CREDITS[1:]), F.col(CREDITS[0])).cast("decimal(18,2)")
    earned = current_ledger.where("status <> 'error'").select("partner_id", "period", credit.alias("credit"))
    before = Window.partitionBy("partner_id").orderBy("period").rowsBetween(-months, -1)
    forecast = earned.withColumn("predicted_credit", F.avg(F.col("credit").cast("double")).over(before))
    return forecast.where((F.col("period") >= F.lit(since).cast("date")) & F.col("predicted_credit").isNotNull())
