"""Previews, profiles, catalogs and summaries on small tables with known answers. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetpay.operators import profile
from tests.rows import rules_df

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def pay(spark):
    rows = [(1, "Zone A", 10.0), (2, "Zone A", None), (3, None, 5.0), (4, "Zone B", -1.0), (5, None, 7.0)]
    return spark.createDataFrame(rows, "sheet_id bigint, zone string, total_payout double")


def test_preview_takes_the_first_rows_in_order(spark):
    df = spark.createDataFrame([(5,), (None,), (2,), (9,), (2,)], "sheet_id bigint")
    assert [r.sheet_id for r in profile.preview(df).collect()] == [2, 2, 5]
    assert [r.sheet_id for r in profile.preview(df, 9).collect()] == [2, 2, 5, 9, None]
    assert profile.preview(df.limit(0)).count() == 0


def test_schema_profile_classes_columns_and_counts_rows(spark):
    df = pay(spark).withColumn("period", F.lit(JAN))
    got = [tuple(r) for r in profile.schema_profile(df).collect()]
    assert got == [
        (1, "sheet_id", "bigint", "numeric", 5, 4),
        (2, "zone", "string", "categorical", 5, 4),
        (3, "total_payout", "double", "numeric", 5, 4),
        (4, "period", "date", "other", 5, 4),
    ]
    assert {r.row_count for r in profile.schema_profile(df.limit(0)).collect()} == {0}


def test_rule_catalog_keeps_the_order_of_the_rule_sheet(spark):
    rows = [(7, "Late", "b", "₹1", None), (2, "Delivery", "a", "₹2", "-"), (3, "Late", "c", "₹3", "-"), (9, "Delivery", "d", None, "-")]
    got = profile.rule_catalog(rules_df(spark, rows)).orderBy("position").collect()
    assert [(r.position, r.category, r.first_rule_id, [x.rule_id for x in r.rules]) for r in got] == [
        (1, "Delivery", 2, [2, 9]),
        (2, "Late", 3, [3, 7]),
    ]


def test_fleet_overview_lists_zones_as_they_appear(spark):
    rows = [(4, JAN, "Zone A"), (2, JAN, "Zone B"), (3, JAN, "Zone B"), (1, JAN, None), (5, FEB, None)]
    got = profile.fleet_overview(spark.createDataFrame(rows, "sheet_id bigint, period date, zone string")).orderBy("period").collect()
    assert [(r.period, r.partners, r.zones, r.null_zone_rows) for r in got] == [(JAN, 4, ["Zone B", "Zone A"], 1), (FEB, 1, [], 1)]
