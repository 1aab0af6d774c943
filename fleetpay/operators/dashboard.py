"""Active partners and typical pay of the last twelve months, from one small summary per hub and month.

A summary holds mergeable sketches: distinct partners and quantiles of pay. Old sheets are never read
again; a window of twelve months merges twelve summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.schema import MONEY_SUM

WINDOW_MONTHS = 12
PARTNER_PRECISION = 14  # 2**14 registers: a standard error of 0.8 %
PAY_PRECISION = 2000  # rank error of about 0.25 %


def summarise_months(current_ledger: DataFrame) -> DataFrame:
    """One summary per hub and month over sheets that can be paid: counts, total pay and two sketches."""
    return current_ledger.where("status <> 'error'").groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.sum("total_payout").cast(MONEY_SUM).alias("total_payout"),
        F.hll_sketch_agg("partner_id", F.lit(PARTNER_PRECISION)).alias("partners"),
        F.kll_sketch_agg_double(F.col("total_payout").cast("double"), F.lit(PAY_PRECISION)).alias("pay"),
    )


def rolling_dashboard(summaries: DataFrame) -> DataFrame:
    """Per hub and month with sheets: counts, total pay, estimated partners and pay percentiles of the twelve months up to it."""
    shifted = summaries.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_MONTHS - 1))))
    windows = shifted.groupBy("hub_code", F.add_months("period", F.col("_ahead")).alias("period")).agg(
        F.sum("sheets").alias("sheets"),
        F.sum("total_payout").cast(MONEY_SUM).alias("total_payout"),
        F.hll_sketch_estimate(F.hll_union_agg("partners")).alias("partners_estimate"),
        F.kll_merge_agg_double("pay").alias("_pay"),
        F.min("_ahead").alias("_latest"),
    )
    return windows.where("_latest = 0").select(
        "hub_code",
        "period",
        "sheets",
        "total_payout",
        "partners_estimate",
        F.kll_sketch_get_quantile_double("_pay", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_pay", F.lit(0.9)).alias("p90"),
    )
