"""Choosing the current submission, counting versions and upserting the current table."""

from __future__ import annotations

import datetime as dt

from fleetpay.operators.sheets import current_sheets, sheet_versions
from fleetpay.plans.jobs import upsert_current
from fleetpay.operators.sheets import with_seen_ids
from tests.rows import sheet, sheets_df

T0 = dt.datetime(2025, 2, 3, 8, 0, 0)
T1 = dt.datetime(2025, 2, 9, 8, 0, 0)


def test_latest_submission_wins(spark):
    rows = [
        sheet(10, submitted_at=T0, deliveries="1"),
        sheet(11, submitted_at=T1, deliveries="2"),
        sheet(11, submitted_at=T1, deliveries="2"),  # an exact repeat
        sheet(12, submitted_at=None, deliveries="3"),
        sheet(20, partner_id=2, submitted_at=T0),
        sheet(21, partner_id=2, submitted_at=T0),
        sheet(30, partner_id=3, submitted_at=None),
        sheet(31, partner_id=3, submitted_at=None),
    ]
    cur = {r.partner_id: r for r in current_sheets(sheets_df(spark, rows)).collect()}
    assert cur[1].sheet_id == 11 and cur[1].versions == 3
    assert cur[2].sheet_id == 21 and cur[2].versions == 2
    assert cur[3].sheet_id == 31
    versions = sheet_versions(sheets_df(spark, rows))
    assert versions.count() == 7


def test_repartitioning_changes_nothing(spark, sf):
    from fleetpay.sources.tables import read_sheets

    raw = read_sheets(spark, sf("0.001"))
    a = sorted(tuple(r) for r in current_sheets(raw).drop("bad_fields").collect())
    b = sorted(tuple(r) for r in current_sheets(raw.repartition(7, "sheet_id")).drop("bad_fields").collect())
    assert a == b


def test_upsert_is_newest_wins_and_idempotent(spark, scratch):
    path = f"{scratch}/current"

    def upsert(rows):
        raw = sheets_df(spark, rows)
        incoming = with_seen_ids(current_sheets(raw), sheet_versions(raw))
        return {(r.partner_id, r.period): r for r in upsert_current(spark, incoming, path).collect()}

    first = upsert([sheet(10, submitted_at=T0, deliveries="1"), sheet(50, partner_id=5, submitted_at=T0)])
    assert first[(1, dt.date(2025, 1, 1))].sheet_id == 10
    later = upsert([sheet(11, submitted_at=T1, deliveries="2")])
    assert later[(1, dt.date(2025, 1, 1))].sheet_id == 11
    assert later[(1, dt.date(2025, 1, 1))].versions == 2
    assert later[(5, dt.date(2025, 1, 1))].sheet_id == 50
    earlier = upsert([sheet(9, submitted_at=dt.datetime(2025, 2, 1, 0, 0, 0))])
    assert earlier[(1, dt.date(2025, 1, 1))].sheet_id == 11
    assert earlier[(1, dt.date(2025, 1, 1))].versions == 3
    again = upsert([sheet(9, submitted_at=dt.datetime(2025, 2, 1, 0, 0, 0))])
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in earlier.items()}
