"""Payout reports over the ledger: per month, zone, hub, partner, band and package.

Every report is a grouped aggregate with partial aggregation on each
partition, so a hub filing a tenth of all sheets or a zone holding a third of
them adds rows to a task's input, never a group to one task's memory. Lookups
of hub data join the 48-row hub list.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.functions.cells import trimmed
from fleetpay.operators.ledger import COMPONENTS, component_amount
from fleetpay.operators.rules import DEFAULT_RATES
from fleetpay.schema import LEDGER_COMPONENT_COLUMNS, MONEY, MONEY_SUM


def _money_sum(column: str | Column, where: Column | None = None) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    if where is not None:
        c = F.when(where, c)
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _not_error() -> Column:
    return F.col("status") != "error"


def payout_report(current_ledger: DataFrame, by: str = "zone") -> DataFrame:
    """Per (period, zone), per period and overall: sheets, partners, errors, component sums.

    One grouped aggregate per (period, zone) over the ledger; the period and
    overall levels are summed from those few rows. ``partners`` at the
    (period, zone) and period levels equals the row count, as a partner has one
    current sheet per month; the overall level counts distinct partners with
    its own aggregate.
    """
    ok = _not_error()
    sums = [_money_sum(c, ok).alias(c) for c in LEDGER_COMPONENT_COLUMNS + ["total_payout"]]
    base = current_ledger.groupBy("period", by).agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count(F.lit(1)).alias("partners"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error_rows"),
        *sums,
    )
    money = LEDGER_COMPONENT_COLUMNS + ["total_payout"]
    zone_level = base.select(F.lit("zone").alias("level"), "period", by, "sheets", "partners", "error_rows", *money)
    period_level = base.groupBy("period").agg(
        F.sum("sheets").cast("bigint").alias("sheets"),
        F.sum("partners").cast("bigint").alias("partners"),
        F.sum("error_rows").cast("bigint").alias("error_rows"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in money],
    ).select(F.lit("period").alias("level"), "period", F.lit(None).cast("string").alias(by), "sheets", "partners", "error_rows", *money)
    overall = base.agg(
        F.sum("sheets").cast("bigint").alias("sheets"),
        F.sum("error_rows").cast("bigint").alias("error_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in money],
    )
    partners = current_ledger.agg(F.count_distinct("partner_id").alias("partners")).select("partners").scalar()
    all_level = overall.select(
        F.lit("all").alias("level"),
        F.lit(None).cast("date").alias("period"),
        F.lit(None).cast("string").alias(by),
        F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
        partners.cast("bigint").alias("partners"),
        F.coalesce("error_rows", F.lit(0)).cast("bigint").alias("error_rows"),
        *money,
    )
    return zone_level.unionByName(period_level).unionByName(all_level)


def hub_period_payout(current_ledger: DataFrame, hubs: DataFrame) -> DataFrame:
    """Per (hub_code, period): sheets, partners, error rows, total and mean pay, with hub data."""
    ok = _not_error()
    per = current_ledger.groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count(F.lit(1)).alias("partners"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error_rows"),
        _money_sum("total_payout", ok).alias("total_payout"),
        F.avg(F.when(ok, F.col("total_payout")).cast(T.DoubleType())).alias("avg_payout"),
    )
    hub_info = hubs.select("hub_code", "hub_name", F.col("zone").alias("official_zone"))
    return per.join(hub_info, "hub_code", "left").select(
        "hub_code", "period", "hub_name", "official_zone", "sheets", "partners", "error_rows", "total_payout", "avg_payout"
    )


def top_earners(ok_ledger: DataFrame, k: int = 3, by=("zone", "period")) -> DataFrame:
    """The ``k`` best-paid rows of each group, by total_payout then sheet_id.

    The row-number filter lets Spark keep only the leading ``k`` rows of every
    group on the map side (window group limit) before shuffling.
    """
    keys = list(by)
    w = Window.partitionBy(*keys).orderBy(F.col("total_payout").desc(), F.col("sheet_id"))
    return (
        ok_ledger.select(*keys, "sheet_id", "partner_id", "name", "total_payout")
        .withColumn("position", F.row_number().over(w).cast(T.IntegerType()))
        .where(F.col("position") <= k)
        .select(*keys, "position", "sheet_id", "partner_id", "name", "total_payout")
    )


PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def payout_percentiles(df: DataFrame, by: str = "zone", exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per group: sheets, mean, and the 10/25/50/75/90th percentiles of total_payout.

    Exact percentiles interpolate linearly at p × (n − 1) and spread each zone
    over many tasks (:mod:`fleetpay.operators.quantiles`); the approximate ones
    come from Spark's quantile sketch with rank error at most n / ``accuracy``.
    """
    x = F.col("total_payout").cast(T.DoubleType())
    names = ["p10", "p25", "p50", "p75", "p90"]
    if exact:
        from fleetpay.operators.joins import join_null_safe
        from fleetpay.operators.quantiles import exact_percentiles

        per = df.groupBy(by).agg(F.count(F.lit(1)).alias("sheets"), F.avg(x).alias("mean"))
        points = exact_percentiles(df, [by], "total_payout", PERCENTILES).drop("n")
        joined = join_null_safe(per, points, [by], "left")
        return joined.select(by, "sheets", "mean", *[F.col(f"p_{i}").alias(n) for i, n in enumerate(names)])
    q = F.percentile_approx(x, PERCENTILES, accuracy)
    per = df.groupBy(by).agg(F.count(F.lit(1)).alias("sheets"), F.avg(x).alias("mean"), q.alias("_q"))
    return per.select(by, "sheets", "mean", *[F.col("_q")[i].cast(T.DoubleType()).alias(n) for i, n in enumerate(names)])


def distinct_partners_approx(raw_sheets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hub: exact row count and a HyperLogLog++ estimate of distinct partners."""
    return raw_sheets.groupBy("hub_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("partner_id", rsd).cast(T.LongType()).alias("partners_estimate"),
    )


def payout_histogram(ledger: DataFrame, width: int = 5000) -> DataFrame:
    """Sheets and pay per band of ``width`` rupees; band start is the total rounded down."""
    bucket = (F.floor(F.col("total_payout") / width) * width).cast(MONEY)
    return ledger.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("sheets"), F.sum("total_payout").cast(MONEY_SUM).alias("total")
    )


def package_key() -> Column:
    """package_type trimmed and lower-cased; NULL stays NULL."""
    return F.lower(trimmed("package_type"))


def fleet_kpi_cube(ok_ledger: DataFrame) -> DataFrame:
    """Pay and delivery totals for every (official zone, package), with all subtotals."""
    cube = ok_ledger.select("official_zone", package_key().alias("package"), "total_payout", "deliveries").cube(
        "official_zone", "package"
    ).agg(
        F.grouping("official_zone").alias("_gz"),
        F.grouping("package").alias("_gp"),
        F.count(F.lit(1)).alias("sheets"),
        F.sum("total_payout").cast(MONEY_SUM).alias("total_payout"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast(T.LongType()).alias("deliveries"),
    )
    return cube.select(
        F.col("official_zone").alias("zone"),
        "package",
        (F.col("_gz") == 1).alias("all_zones"),
        (F.col("_gp") == 1).alias("all_packages"),
        "sheets",
        "total_payout",
        "deliveries",
    )


def partner_cumulative_pay(current_ledger: DataFrame) -> DataFrame:
    """Running year-to-date and lifetime pay per partner, month by month.

    Windows are partitioned by partner (a few dozen months each), never by a
    hot key.
    """
    lifetime = Window.partitionBy("partner_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    ytd = (
        Window.partitionBy("partner_id", F.year("period")).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    )
    return current_ledger.select(
        "partner_id",
        "period",
        "total_payout",
        F.coalesce(F.sum("total_payout").over(ytd), F.lit(0)).cast(MONEY_SUM).alias("ytd_total"),
        F.coalesce(F.sum("total_payout").over(lifetime), F.lit(0)).cast(MONEY_SUM).alias("lifetime_total"),
        F.count(F.lit(1)).over(lifetime).alias("months_so_far"),
    )


def what_if_total(rates: dict) -> Column:
    """A ledger row's total under other formula constants, rounded half up once, at the end."""
    exact = None
    for c in COMPONENTS:
        amount = component_amount(c, rates, rounded=False)
        exact = amount if exact is None else exact + amount
    return exact.cast(MONEY)


def rules_what_if(ledger_inputs: DataFrame, rates: dict | None = None, by=("period", "official_zone")) -> DataFrame:
    """Per group: sheets, current total, total under new constants, and the difference."""
    new_rates = {k: Decimal(str(v)) for k, v in {**DEFAULT_RATES, **(rates or {})}.items()}
    keys = list(by)
    payable = ledger_inputs.where(F.col("status").isin("ok", "no_components"))
    return payable.select(*keys, "total_payout", what_if_total(new_rates).alias("new_payout")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sheets"),
        _money_sum("total_payout").alias("base_total"),
        _money_sum("new_payout").alias("new_total"),
    ).withColumn("delta", (F.col("new_total") - F.col("base_total")).cast(MONEY_SUM))


def partner_earnings(current_ledger: DataFrame) -> DataFrame:
    """Per partner: months, error months, total earned, first and last month, latest name."""
    ok = _not_error()
    return current_ledger.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(~ok, 1)).alias("error_months"),
        _money_sum("total_payout", ok).alias("total_earned"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.max_by(F.struct("name"), "period")["name"].alias("latest_name"),
    )


def penalty_summary(current_ledger: DataFrame) -> DataFrame:
    """Per (hub_code, period): damage, late-reporting and advance deductions of payable sheets."""
    payable = current_ledger.where(F.col("status").isin("ok", "no_components"))
    return payable.groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.count(F.when(F.col("damage_penalty") != 0, 1)).alias("damage_sheets"),
        _money_sum("damage_penalty").alias("damage_total"),
        F.count(F.when(F.col("late_penalty") != 0, 1)).alias("late_sheets"),
        _money_sum("late_penalty").alias("late_total"),
        _money_sum("advance_deduction").alias("advance_total"),
    )


def advance_exposure(current_ledger: DataFrame) -> DataFrame:
    """Per partner with any advance: advances recovered, credits earned, months in deficit."""
    ok = current_ledger.where(F.col("status") == "ok")
    credit = sum((F.col(c) for c in LEDGER_COMPONENT_COLUMNS[1:5]), F.col(LEDGER_COMPONENT_COLUMNS[0]))
    has_advance = F.col("advance_deduction") != 0
    per = ok.groupBy("partner_id").agg(
        _money_sum(-F.col("advance_deduction")).alias("advance_total"),
        _money_sum(credit).alias("credit_total"),
        F.count(F.when(has_advance, 1)).alias("months_with_advance"),
        F.count(F.when(F.col("total_payout") < 0, 1)).alias("negative_months"),
    )
    return per.where(F.col("months_with_advance") > 0)


def rating_pay_bands(ok_ledger: DataFrame) -> DataFrame:
    """Per whole-star rating band (NULL when missing or outside 1-5): mean pay, deliveries, lateness."""
    rating = F.col("rating")
    band = F.when((rating >= 1) & (rating <= 5), F.floor(rating).cast(T.IntegerType()))
    return ok_ledger.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("sheets"),
        F.avg(F.col("total_payout").cast(T.DoubleType())).alias("avg_total_payout"),
        F.avg(F.col("deliveries").cast(T.DoubleType())).alias("avg_deliveries"),
        F.avg(F.col("late_minutes").cast(T.DoubleType())).alias("avg_late_minutes"),
    )


def package_mix(current_with_zone: DataFrame) -> DataFrame:
    """Per (official zone, package): sheets, deliveries and share of the zone's sheets.

    The zone totals are a window over the aggregated (zone, package) rows.
    """
    per = current_with_zone.groupBy(F.col("official_zone").alias("zone"), package_key().alias("package")).agg(
        F.count(F.lit(1)).alias("sheets"),
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast(T.LongType()).alias("deliveries"),
    )
    zone_total = F.sum("sheets").over(Window.partitionBy("zone"))
    return per.withColumn("share", (F.col("sheets") / zone_total).cast(T.DoubleType()))


def undelivered_summary(current: DataFrame, by: str = "zone") -> DataFrame:
    """Per group: sheets, deliveries, undelivered items and their share of attempts.

    Undelivered items earn and cost nothing; ``deliveries`` already excludes them.
    """
    per = current.groupBy(by).agg(
        F.count(F.lit(1)).alias("sheets"),
        F.sum("deliveries").cast(T.LongType()).alias("deliveries"),
        F.sum("undelivered").cast(T.LongType()).alias("undelivered"),
    )
    attempts = F.col("deliveries") + F.col("undelivered")
    share = F.when(attempts != 0, F.col("undelivered").cast(T.DoubleType()) / attempts.cast(T.DoubleType()))
    return per.withColumn("undelivered_share", share)


def lateness_days() -> Column:
    """Whole days from midnight of the first day after the sheet's month to its arrival."""
    month_end = F.add_months(F.col("period"), 1)
    return F.datediff(F.to_date(F.col("submitted_at")), month_end).cast(T.LongType())


def late_submissions(distinct: DataFrame, threshold: int = 15) -> DataFrame:
    """Per (hub_code, period): submissions, late ones (over ``threshold`` days), untimed, worst lateness."""
    late = lateness_days()
    return distinct.select("hub_code", "period", "submitted_at", late.alias("_late")).groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("_late") > threshold, 1)).alias("late_submissions"),
        F.count(F.when(F.col("submitted_at").isNull(), 1)).alias("untimed"),
        F.max("_late").alias("max_lateness_days"),
    )


def month_over_month(current_ledger: DataFrame) -> DataFrame:
    """Each partner's pay change from the previous calendar month (gaps are not bridged).

    A window by partner over a few dozen months; the previous row counts only
    when it is exactly one month earlier.
    """
    w = Window.partitionBy("partner_id").orderBy("period")
    prev_period = F.lag("period").over(w)
    prev_total = F.lag("total_payout").over(w)
    with_prev = current_ledger.select(
        "partner_id",
        "period",
        "total_payout",
        F.when(prev_period == F.add_months(F.col("period"), -1), prev_total).alias("previous_total"),
    )
    change = (F.col("total_payout") - F.col("previous_total")).cast(T.DecimalType(19, 2))
    return with_prev.select(
        "partner_id",
        "period",
        "total_payout",
        "previous_total",
        change.alias("change"),
        F.when(F.col("previous_total") != 0, change.cast(T.DoubleType()) / F.abs(F.col("previous_total")).cast(T.DoubleType())).alias(
            "pct_change"
        ),
    )


def net_deduction_sheets(current_ledger: DataFrame) -> DataFrame:
    """Rows whose total is negative, with the name of their largest deduction."""
    deductions = ["damage_penalty", "late_penalty", "advance_deduction"]
    most = F.least(*[F.col(c) for c in deductions])
    largest = F.when(F.col(deductions[0]) == most, deductions[0])
    for c in deductions[1:]:
        largest = largest.when(F.col(c) == most, c)
    return current_ledger.where(F.col("total_payout") < 0).select(
        "sheet_id", "partner_id", "period", "name", "total_payout", largest.alias("largest_deduction")
    )
