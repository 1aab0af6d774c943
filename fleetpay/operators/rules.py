"""The payout rule sheet: parsed rates, the zone-rate lookup and rule-driven constants.

The rule sheet is ordered: the first matching rule (lowest ``rule_id``) wins.
It is a short, hand-kept sheet that Spark can broadcast by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.functions.rates import rule_rate

DELIVERY_CATEGORY = "Delivery Payout"


def parse_rule_amounts(rules: DataFrame) -> DataFrame:
    """All rule columns as stored plus ``rate``, the rupee rate read from the amount text."""
    return rules.withColumn("rate", rule_rate(F.col("amount_text")))


def delivery_rules(rules: DataFrame) -> DataFrame:
    """Delivery rules whose amount parses, with rule_id, condition and rate."""
    return (
        parse_rule_amounts(rules)
        .where(f"category = '{DELIVERY_CATEGORY}' AND rate IS NOT NULL")
        .select("rule_id", "condition_text", "rate")
    )


def condition_substrings(candidates: DataFrame) -> DataFrame:
    """Every substring of each rule condition, the empty one included, as ``zone`` beside the rule.

    A condition of n characters yields about n(n+1)/2 rows; rule conditions are
    short phrases, so the table stays small and its size depends only on the
    rule sheet, never on the sheets being priced.
    """
    return (
        candidates.where("condition_text IS NOT NULL")
        .selectExpr("rule_id", "rate", "condition_text", "explode(sequence(1, greatest(length(condition_text), 1))) AS _start")
        .selectExpr("*", "explode(sequence(0, length(condition_text) - _start + 1)) AS _length")
        .selectExpr("rule_id", "rate", "substring(condition_text, _start, _length) AS zone")
        .dropDuplicates(["rule_id", "zone"])
    )


def zone_rules(rules: DataFrame) -> DataFrame:
    """Every zone text that some delivery rule pays for, with the rule that wins it.

    A zone text gets a rate only when it is a substring of a delivery rule's
    condition, so the lookup is keyed by those substrings: one row per
    substring with the lowest-id parseable rule containing it. Texts not in
    the table get rate 0. Built from the rule sheet alone.
    """
    return (
        condition_substrings(delivery_rules(rules))
        .groupBy("zone")
        .agg(F.expr("min_by(named_struct('rule_id', rule_id, 'rate', rate), rule_id)").alias("_best"))
        .selectExpr("zone", "_best.rule_id AS rule_id", "CAST(_best.rate AS BIGINT) AS zone_rate")
    )


def zone_rate_table(zones: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct non-NULL zone text in ``zones``: the delivery rule it gets and its rate.

    A zone gets the lowest-id delivery rule whose condition contains the zone
    text (case-sensitive substring) and whose amount parses; no such rule gives
    ``rule_id`` NULL and ``zone_rate`` 0.
    """
    distinct_zones = zones.select("zone").where(F.col("zone").isNotNull()).distinct()
    return distinct_zones.join(zone_rules(rules), "zone", "left").select(
        "zone", "rule_id", F.coalesce("zone_rate", F.lit(0)).cast("bigint").alias("zone_rate")
    )


def attach_zone_rate(
    sheets: DataFrame,
    rules: DataFrame,
    column: str = "zone_rate",
    zones: DataFrame | None = None,
) -> DataFrame:
    """Add ``column``: the zone rate of each row's zone (NULL when the zone is NULL, else 0 if unpaid).

    The lookup table comes from the rule sheet alone (:func:`zone_rules`).
    ``zones`` is accepted for callers that name the zone texts; the lookup does
    not need it.
    """
    table = zone_rules(rules).selectExpr("zone", f"zone_rate AS `_{column}`")
    joined = sheets.join(table, "zone", "left")
    keep = [f"`{c}`" for c in joined.columns if c != f"_{column}"]
    return joined.selectExpr(
        *keep, f"CASE WHEN zone IS NOT NULL THEN CAST(coalesce(`_{column}`, 0) AS BIGINT) END AS `{column}`"
    )


# Constants of the pay formula and the rule category each may be read from.
DEFAULT_RATES = {
    "km_rate": 3,
    "shift_bonus": 100,
    "peak_rate": 5,
    "damage_rate": 100,
    "late_charge": 100,
}
RATE_CATEGORIES = {
    "km_rate": "Kilometer Payout",
    "shift_bonus": "Daily Bonus",
    "peak_rate": "Peak Hour Bonus",
    "damage_rate": "Damage or Loss",
    "late_charge": "Late Reporting",
}


def rule_constants(rules: DataFrame) -> DataFrame:
    """One row holding the five formula constants as the rule sheet states them.

    Each is the rate of the lowest-id rule of its category whose amount parses,
    or the default when there is none.
    """
    parsed = parse_rule_amounts(rules).where(F.col("rate").isNotNull())
    aggs = []
    for name, category in RATE_CATEGORIES.items():
        pick = F.min_by(F.when(F.col("category") == category, F.col("rate")),
                        F.when(F.col("category") == category, F.col("rule_id")))
        aggs.append(F.coalesce(pick, F.lit(DEFAULT_RATES[name])).cast("bigint").alias(name))
    return parsed.agg(*aggs)
