"""Reruns after an input changes, filters by value, and payment matching in any order of arrival."""

from __future__ import annotations

import datetime as dt

from fleetpay.operators import ask
from fleetpay.operators.rules import attach_zone_rate
from fleetpay.streaming import jobs as stream

RULES = "rule_id bigint, category string, condition_text string, amount_text string, notes string"


def test_a_changed_rule_sheet_gives_new_rates_in_the_same_session(spark, scratch):
    sheets = spark.createDataFrame([(1, "Zone A")], "sheet_id bigint, zone string")
    for rate in (10, 99):
        rows = [(0, "Delivery Payout", "Zone A", f"₹{rate} per delivery", None)]
        spark.createDataFrame(rows, RULES).write.mode("overwrite").parquet(f"{scratch}/rules")
        assert attach_zone_rate(sheets, spark.read.parquet(f"{scratch}/rules")).first().zone_rate == rate
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_payments_match_in_any_time_zone_and_only_within_the_window(spark):
    at = lambda *x: dt.datetime(*x)
    lines = spark.createDataFrame(
        [(1, 7, 1, at(2025, 3, 9, 3, 10)), (2, 7, 1, at(2026, 6, 1)), (3, None, 1, at(2025, 4, 1)), (4, 8, 1, at(2025, 1, 1))],
        "payment_id bigint, sheet_id bigint, partner_id bigint, paid_at timestamp_ntz",
    )
    filed = spark.createDataFrame(
        [(7, at(2025, 3, 9, 2, 30)), (8, at(2025, 1, 2))], "sheet_id bigint, submitted_at timestamp_ntz"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.payment_id: r.matched for r in stream.payment_matches(lines, filed).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_questions_name_people_and_measures():
    assert ask.route("Calculate John's payout") == ask.Route("partner", "total_payout", name="John")
    assert ask.route("What's the average distance traveled?").metric == "distance_km"
