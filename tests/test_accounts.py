"""Partner accounts, rule coverage and refreshed reports against reference SQL, brute force and their own laws."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpay.operators import accounts, report_refresh
from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.names import known_names, suggest_names
from fleetpay.operators.reports import hub_period_payout, payout_report
from fleetpay.operators.sheets import sheet_versions
from fleetpay.plans import account_jobs as jobs
from fleetpay.plans import account_sql as sql
from fleetpay.plans.inputs import Inputs
from fleetpay.schema import PAYMENTS_SCHEMA
from tests.compare import assert_same_rows, duck
from tests.rows import rules_df, sheet, sheets_df

CASES = [
    (jobs.settle_partner_accounts, sql.SETTLED_ACCOUNTS_SQL),
    (jobs.explain_pay_change, sql.PAY_CHANGES_SQL),
    (jobs.payout_rule_coverage, sql.RULE_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference(spark, data_dir, scale, job, statement):
    base = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, base).collect(), duck(base, statement))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_a_payroll_run_settles_every_account(spark, base):
    inputs = Inputs(spark, base)
    lines = jobs.payroll_run(spark, base)
    assert lines.count() == lines.select("payment_id").distinct().count() > 0
    assert lines.agg(F.min("payment_id")).first()[0] > inputs.payments.agg(F.max("payment_id")).first()[0]
    known = {(r.partner_id, r.period) for r in inputs.payments.select("partner_id", "period").distinct().collect()}
    for r in lines.collect():
        again = "arrears" if r.amount > 0 else "reversal"
        assert r.kind == (again if (r.partner_id, r.period) in known else "regular")
    # Made up: what the payroll system adds to a line.
    added = lines.withColumns({"paid_at": F.lit("2027-01-01").cast("timestamp_ntz"), "batch_ref": F.lit("PB-TEST")})
    both = inputs.payments.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in PAYMENTS_SCHEMA.fields]))
    settled = accounts.settle_accounts(inputs.current_ledger, both)
    assert {r.balance for r in settled.select("balance").distinct().collect()} <= {0, None}
    assert accounts.payment_lines(settled, both).count() == 0
    assert accounts.held_months(settled).count() == settled.where("balance IS NULL").count()


def test_debts_are_paid_off_month_by_month(spark, base):
    ledger = Inputs(spark, base).current_ledger.where("status <> 'error'")
    # Deductions are rare in the tables: half of all months are turned into one.
    ledger = ledger.withColumn("total_payout", F.expr("CAST(if(sheet_id % 2 = 0, -total_payout, total_payout) AS DECIMAL(18,2))"))
    months = defaultdict(dict)
    for r in ledger.select("partner_id", "period", "total_payout").collect():
        months[r.partner_id][r.period] = r.total_payout
    expected = []
    for partner, totals in months.items():
        debt = 0
        for period in sorted(totals):
            total, before = totals[period], debt
            payable, debt = (total - before, 0) if total > before else (0, before - total)
            expected.append((partner, period, total, before, min(before, total) if total > 0 else 0, payable, debt))
    assert_same_rows(accounts.recover_debts(ledger).collect(), expected)


def test_effects_sum_to_a_hubs_cost_change(spark, base):
    inputs = Inputs(spark, base)
    paid = inputs.current_ledger.where("status <> 'error'")
    totals = {(r.hub_code, r.period): r.total_payout for r in hub_period_payout(paid, inputs.hubs).collect()}
    sums, effects = defaultdict(int), defaultdict(int)
    previous = {(r.hub_code, r.period): r.before for r in paid.select("hub_code", "period", F.add_months("period", -1).alias("before")).collect()}
    for r in accounts.explain_cost_change(inputs.current_ledger).collect():
        sums[r.hub_code, r.period] += r.amount
        effects[r.hub_code, r.period] += 1
    expected = {(h, p): totals[h, p] - totals[h, before] for (h, p), before in previous.items() if (h, before) in totals}
    assert sums == expected and set(effects.values()) <= {10}


def test_cost_changes_compute_the_ledger_once(spark, capsys):
    ledger = ledger_with_inputs(sheet_versions(sheets_df(spark, [sheet(1)])), rules_df(spark))
    accounts.explain_cost_change(ledger).explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD[sheet_id") == 1


def test_a_refreshed_report_equals_a_new_one(spark, base, scratch):
    inputs = Inputs(spark, base)
    changes = jobs.refresh_payout_report(spark, base, out=scratch).collect()
    updated = spark.read.parquet(f"{scratch}/updated")
    whole = payout_report(report_refresh.price_current(inputs.raw_sheets, inputs.rules)).select(*updated.columns)
    assert_same_rows(updated.collect(), [tuple(r) for r in whole.collect()])
    old = {(r.period, r.zone): r for r in spark.read.parquet(f"{scratch}/stored").where("level = 'zone'").collect()}
    new = {(r.period, r.zone): r for r in whole.where("level = 'zone'").collect()}
    figures = lambda r: (r.sheets, r.error_rows, r.total_payout) if r else (0, 0, 0)
    moved = {k for k in {*old, *new} if figures(old.get(k)) != figures(new.get(k))}
    assert {(r.period, r.zone) for r in changes} == moved
    assert all(r.change == figures(new.get((r.period, r.zone)))[2] - figures(old.get((r.period, r.zone)))[2] for r in changes)


def test_dashboard_windows_stay_within_their_bounds(spark, base, scratch):
    rows = Inputs(spark, base).current_ledger.where("status <> 'error'").select("hub_code", "period", "partner_id", "total_payout").collect()
    month = lambda d: 12 * d.year + d.month
    got = jobs.rolling_pay_dashboard(spark, base, out=scratch).collect()
    assert {(r.hub_code, r.period) for r in got} == {(r.hub_code, r.period) for r in rows}
    for r in got:
        window = [x for x in rows if x.hub_code == r.hub_code and 0 <= month(r.period) - month(x.period) < 12]
        pay, partners = sorted(float(x.total_payout) for x in window), len({x.partner_id for x in window})
        assert r.sheets == len(window) and r.total_payout == sum(x.total_payout for x in window)
        assert abs(r.partners_estimate - partners) <= max(1, 0.05 * partners)
        for p, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [k for k, v in enumerate(pay) if v == value]
            assert min(abs(k - p * (len(pay) - 1)) for k in ranks) <= max(1, 0.01 * len(pay))
    again = jobs.rolling_pay_dashboard(spark, base, out=scratch, since="2026-07-01").collect()
    assert_same_rows(again, [tuple(r) for r in got])


def test_names_one_edit_away(spark):
    names = ["anna k", "ana k", "anne k", "åsa ö", "bo", "b", "", "nana k"]
    sheets = spark.createDataFrame([(n.upper() + "  ", i) for i, n in enumerate(names)] + [("Bo", 99), (None, 7)], "name string, partner_id long")
    typed = ["anna k", "annak", "nana k", "asa ö", "", "ob", None, "bo", "bo"]

    def edits(a: str, b: str) -> int:
        if a == b:
            return 0
        a, b = sorted((a, b), key=len)
        same = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return 1 if same or len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b))) else 2

    got = suggest_names(spark.createDataFrame([(t,) for t in typed], "request string"), known_names(sheets)).collect()
    expected = [(t, n, edits(t, n), 2 if n == "bo" else 1) for t in {*typed} - {None} for n in names if edits(t, n) < 2]
    assert_same_rows(got, expected)
