"""Which rules of the rule sheet price the sheets, and how much pay each accounts for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.operators.ledger import COMPONENTS
from fleetpay.operators.rules import RATE_CATEGORIES, parse_rule_amounts, zone_rules
from fleetpay.schema import MONEY_SUM


def rule_of_constant(rules: DataFrame) -> DataFrame:
    """``rule_id`` and the formula constant (``rate_name``) that it sets: the first rule of a category whose amount parses."""
    names = F.create_map(*[F.lit(x) for name, category in RATE_CATEGORIES.items() for x in (category, name)])
    known = parse_rule_amounts(rules).where("rate IS NOT NULL").withColumn("rate_name", names[F.col("category")])
    return known.where("rate_name IS NOT NULL").groupBy("rate_name").agg(F.min("rule_id").alias("rule_id"))


def rule_coverage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule: the sheets that it prices and the pay of that component over them.

    ``ledger`` holds current sheets priced by the rule sheet, with their typed inputs. A rule prices a sheet
    when a component takes its rate from the rule and the component's input is positive. Sheets are first
    summed by zone text, so only a few rows meet the rules.
    """
    priced = [c for c in COMPONENTS if c.rate]
    sums = F.array(
        *[
            F.struct(
                F.lit(c.rate).alias("rate_name"),
                F.count_if(F.col(c.source) > 0).alias("sheets"),
                F.sum(F.when(F.col(c.source) > 0, F.col(c.column))).alias("pay"),
            )
            for c in priced
        ]
    )
    by_zone = ledger.where("status <> 'error'").groupBy("zone").agg(sums.alias("_sums")).select("zone", F.inline("_sums"))
    of_zone = by_zone.where("rate_name = 'zone_rate'").join(zone_rules(rules).select("zone", "rule_id"), "zone")
    of_constant = by_zone.where("rate_name <> 'zone_rate'").join(rule_of_constant(rules), "rate_name")
    used = of_zone.select("rule_id", "sheets", "pay").unionByName(of_constant.select("rule_id", "sheets", "pay"))
    totals = used.groupBy("rule_id").agg(F.sum("sheets").alias("sheets"), F.sum("pay").alias("pay"))
    return rules.join(totals, "rule_id", "left").select(
        "rule_id",
        "category",
        "condition_text",
        "amount_text",
        F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
        F.coalesce("pay", F.lit(0)).cast(MONEY_SUM).alias("pay"),
    )
