"""The payout ledger: eight pay components, the total and a status per sheet.

The eight components are declared once, as data (:data:`COMPONENTS`). The
ledger columns, the itemised lines, the one-line formula and the statement are
all derived from that list, so they always agree.

    total = fixed_salary + deliveries × zone_rate + distance_km × km_rate
            + shift_bonus·[shift_hours > 0] + peak_deliveries × peak_rate
            − damaged_items × damage_rate − late_charge·[late_minutes > 0] − advance

A component applies only when its input is strictly positive; zero, negative
and missing inputs contribute nothing, and the total has no floor. A sheet
whose zone is NULL or whose pay inputs did not parse is an ``error`` row with
NULL components; the job carries on.

The ledger is a projection over the typed sheets plus one broadcast lookup of
the zone rate, so it adds no shuffle of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpay.operators.rules import DEFAULT_RATES, attach_zone_rate, rule_constants
from fleetpay.schema import LEDGER_COLUMNS, MONEY, PAYOUT_INPUTS


@dataclass(frozen=True)
class Component:
    """One pay component.

    ``kind`` is ``value`` (the input itself is the amount), ``per_unit`` (input ×
    rate) or ``flat`` (the rate is paid once when the input is positive).
    ``rate`` names a formula constant, or ``zone_rate`` for the delivery rate.
    """

    step: int
    column: str
    key: str
    source: str
    kind: str
    sign: int
    rate: str | None
    label: str
    unit: str | None = None


# The eight components in statement order, with the wording of each line.
COMPONENTS = [
    Component(1, "fixed_salary_pay", "fixed_salary", "fixed_salary", "value", 1, None, "Fixed Salary"),
    Component(2, "delivery_pay", "delivery", "deliveries", "per_unit", 1, "zone_rate", "Delivery Payout", "deliveries"),
    Component(3, "distance_pay", "distance", "distance_km", "per_unit", 1, "km_rate", "Distance Payout", "km"),
    Component(4, "shift_bonus", "shift_bonus", "shift_hours", "flat", 1, "shift_bonus", "Full Shift Bonus"),
    Component(5, "peak_bonus", "peak_bonus", "peak_deliveries", "per_unit", 1, "peak_rate", "Peak Hour Bonus", "deliveries"),
    Component(6, "damage_penalty", "damage", "damaged_items", "per_unit", -1, "damage_rate", "Damage/Loss Penalty", "items"),
    Component(7, "late_penalty", "late", "late_minutes", "flat", -1, "late_charge", "Late Reporting Penalty"),
    Component(8, "advance_deduction", "advance", "advance", "value", -1, None, "Salary Advance Deduction"),
]


def _rate_sql(value) -> str:
    """A constant rate as an exact decimal literal."""
    return f"CAST('{value}' AS DECIMAL(18,4))" if not isinstance(value, int) else str(value)


def rate_sql(component: Component, rates: dict) -> str | None:
    """SQL for a component's rate: the zone rate column, a constant, or a ``_rate_`` column."""
    if component.rate is None:
        return None
    if component.rate == "zone_rate":
        return "zone_rate"
    value = rates[component.rate]
    return f"`_rate_{component.rate}`" if isinstance(value, Column) else _rate_sql(value)


def component_sql(component: Component, rates: dict, rounded: bool = True) -> str:
    """SQL for a component's signed amount; 0 unless its input is strictly positive."""
    source = f"`{component.source}`"
    rate = rate_sql(component, rates)
    if component.kind == "value":
        raw = source
    elif component.kind == "per_unit":
        raw = f"{source} * {rate}"
    else:
        raw = rate
    signed = raw if component.sign > 0 else f"-({raw})"
    applies = f"{source} > 0"
    if component.rate == "zone_rate":
        applies += " AND zone_rate > 0"
    amount = f"CASE WHEN {applies} THEN {signed} ELSE 0 END"
    return f"try_cast({amount} AS DECIMAL(18,2))" if rounded else amount


def component_amount(component: Component, rates: dict, rounded: bool = True) -> Column:
    """Signed amount of a component as a Column; 0 unless its input is positive.

    Rounded half up to DECIMAL(18,2) by default; ``rounded=False`` keeps every
    decimal place, for totals that are rounded once at the end. Rates given as
    Columns must be present as ``_rate_<name>`` columns.
    """
    return F.expr(component_sql(component, rates, rounded))


ERROR_SQL = (
    "(zone IS NULL OR coalesce(arrays_overlap(bad_fields, array("
    + ", ".join(f"'{c}'" for c in PAYOUT_INPUTS)
    + ")), false))"
)


def _ledger_projection(sheets: DataFrame, rates: dict, keep: list[str]) -> DataFrame:
    kept = [f"`{c}`" for c in keep]
    rate_columns = [f"`{c}`" for c in sheets.columns if c.startswith("_rate_")]
    amounts = [f"CASE WHEN NOT _error THEN {component_sql(c, rates)} END AS `{c.column}`" for c in COMPONENTS]
    with_amounts = sheets.selectExpr(
        *kept, *rate_columns, "CASE WHEN zone IS NOT NULL THEN zone_rate END AS zone_rate", f"{ERROR_SQL} AS _error"
    ).selectExpr("*", *amounts)
    total = " + ".join(f"`{c.column}`" for c in COMPONENTS)
    all_zero = " AND ".join(f"`{c.column}` = 0" for c in COMPONENTS)
    return with_amounts.selectExpr(
        *kept,
        "zone_rate",
        *[f"`{c.column}`" for c in COMPONENTS],
        f"CASE WHEN NOT _error THEN try_cast({total} AS DECIMAL(18,2)) END AS total_payout",
        f"CASE WHEN _error THEN 'error' WHEN {all_zero} THEN 'no_components' ELSE 'ok' END AS status",
    )


def payout_ledger(
    versions: DataFrame, rules: DataFrame, rates: dict | None = None, zones: DataFrame | None = None
) -> DataFrame:
    """One ledger row per distinct sheet: components, ``total_payout`` and ``status``.

    ``versions`` is the output of :func:`fleetpay.operators.sheets.sheet_versions`
    (typed sheets with ``is_current``). ``rates`` overrides the five formula
    constants (``km_rate``, ``shift_bonus``, ``peak_rate``, ``damage_rate``,
    ``late_charge``); the zone rate always comes from the rule sheet.
    """
    return ledger_with_inputs(versions, rules, rates, zones).select(*LEDGER_COLUMNS)


def ledger_with_inputs(
    versions: DataFrame, rules: DataFrame, rates: dict | None = None, zones: DataFrame | None = None
) -> DataFrame:
    """The ledger with every typed sheet column kept beside the pay columns.

    ``zones`` optionally supplies the zone texts for the rate lookup (see
    :func:`fleetpay.operators.rules.attach_zone_rate`).
    """
    rates = {**DEFAULT_RATES, **(rates or {})}
    with_rate = attach_zone_rate(versions, rules, zones=zones)
    keep = [c for c in with_rate.columns if c != "zone_rate"]
    return _ledger_projection(with_rate, rates, keep)


def rule_driven_ledger(versions: DataFrame, rules: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """The ledger with the five formula constants read from the rule sheet."""
    return rule_driven_with_inputs(versions, rules, zones).select(*LEDGER_COLUMNS)


def rule_driven_with_inputs(versions: DataFrame, rules: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """The rule-driven ledger with every typed sheet column kept beside the pay columns.

    The five constants are one struct-valued scalar subquery over the rule
    sheet, evaluated once per query and inlined into the ledger projection:
    no join, no shuffle.
    """
    constants = rule_constants(rules).select(F.struct(*DEFAULT_RATES).alias("c")).scalar()
    rates = {k: constants[k] for k in DEFAULT_RATES}
    with_rate = attach_zone_rate(versions, rules, zones=zones)
    keep = [c for c in with_rate.columns if c != "zone_rate"]
    with_constants = with_rate.withColumns({f"_rate_{k}": v for k, v in rates.items()})
    return _ledger_projection(with_constants, rates, keep)


def payout_totals(facts: DataFrame, rules: DataFrame, rates: dict | None = None) -> DataFrame:
    """Pay of facts that are already typed (no text cells), one row per input row.

    ``facts`` carries the pay inputs and ``zone``; any other columns pass
    through. Rows with a NULL zone get a NULL total.
    """
    prepared = facts
    if "bad_fields" not in facts.columns:
        prepared = prepared.withColumn("bad_fields", F.array().cast("array<string>"))
    if "is_current" not in facts.columns:
        prepared = prepared.withColumn("is_current", F.lit(True))
    return ledger_with_inputs(prepared, rules, rates)
