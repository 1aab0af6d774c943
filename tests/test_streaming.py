"""Streaming jobs: split the input into files, stop half-way, resume, compare with batch results."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetpay.operators.ledger import ledger_with_inputs
from fleetpay.operators.sheets import sheet_versions
from fleetpay.plans.inputs import Inputs
from fleetpay.sources.monthly import MonthlyTable
from fleetpay.streaming import jobs as stream

PARTS = 5


def split_table(src: str, dest: str, parts: int = PARTS, order: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dest`` (staging names; moved in to arrive)."""
    table = pq.read_table(src)
    df = table.to_pandas()
    if order:
        df = df.sort_values(order, kind="stable", na_position="first")
    else:
        df = df.sample(frac=1.0, random_state=3)
    os.makedirs(dest, exist_ok=True)
    chunks = [df.iloc[i::parts] if not order else df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts] for i in range(parts)]
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), name)
        names.append(name)
    return names


def arrive(files: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


@pytest.fixture()
def sheet_parts(sf, scratch):
    return split_table(os.path.join(sf("0.001"), "delivery_sheets.parquet"), f"{scratch}/staged")


def run_in_two_sittings(spark, scratch, parts, job):
    """Stream the first parts, stop, then resume on the same checkpoint with the rest."""
    source = f"{scratch}/incoming"
    arrive(parts[:2], source)
    job(stream.sheet_stream(spark, source, max_files_per_trigger=1))
    arrive(parts[2:], source)
    return job(stream.sheet_stream(spark, source, max_files_per_trigger=1))


def test_streaming_ledger_equals_batch(spark, sf, scratch, sheet_parts):
    inputs = Inputs(spark, sf("0.001"))
    root = f"{scratch}/ledger"
    out = run_in_two_sittings(spark, scratch, sheet_parts, lambda s: stream.streaming_ledger(spark, s, inputs.rules, root))
    expected = inputs.current_ledger.select(*stream.STREAM_LEDGER_COLUMNS)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


@pytest.mark.parametrize("folder", ["/rows/version=1", "/lists/version=1"])
def test_a_batch_that_fails_in_mid_write_is_replayed(spark, sf, scratch, sheet_parts, monkeypatch, folder):
    inputs, whole_write, failed = Inputs(spark, sf("0.001")), DataFrameWriter.parquet, []

    def write(self, path, *args, **kwargs):
        whole_write(self, path, *args, **kwargs)
        if path.endswith(folder) and not failed:  # a crash made up for the test: files without the mark of a whole write
            failed.append(path)
            os.remove(f"{path}/_SUCCESS")
            raise OSError("lost the driver")

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    arrive(sheet_parts, f"{scratch}/incoming")

    def run():
        sheets = stream.sheet_stream(spark, f"{scratch}/incoming", max_files_per_trigger=2)
        return stream.streaming_ledger(spark, sheets, inputs.rules, f"{scratch}/ledger")

    with pytest.raises(Exception, match="lost the driver"):
        run()
    expected = inputs.current_ledger.select(*stream.STREAM_LEDGER_COLUMNS)
    stored = MonthlyTable(spark, f"{scratch}/ledger/ledger", expected.schema)
    assert stored.latest() == 0 and 0 < stored.read().count() < expected.count()
    out = run()
    assert failed and stored.read().count() == out.count() == expected.count()  # one row a partner and month
    assert out.exceptAll(expected).count() == 0


def test_streams_without_any_file_give_empty_tables(spark, sf, scratch):
    rules = Inputs(spark, sf("0.001")).rules
    os.makedirs(f"{scratch}/none")
    sheets = lambda: stream.sheet_stream(spark, f"{scratch}/none")
    payments = stream.payment_stream(spark, f"{scratch}/none")
    results = [
        stream.streaming_ledger(spark, sheets(), rules, f"{scratch}/a"),
        stream.streaming_sheet_dedup(spark, sheets(), f"{scratch}/b"),
        stream.streaming_validation_alerts(spark, sheets(), rules, f"{scratch}/c"),
        stream.streaming_period_totals(spark, sheets(), rules, f"{scratch}/d"),
        stream.streaming_payment_match(spark, payments, sheets(), f"{scratch}/e"),
    ]
    assert all(r.columns and r.count() == 0 for r in results)


def test_a_lasting_stream_is_handed_back(spark, sf, scratch, sheet_parts):
    inputs = Inputs(spark, sf("0.001"))
    arrive(sheet_parts, f"{scratch}/incoming")
    run = lambda **how: stream.streaming_ledger(
        spark, stream.sheet_stream(spark, f"{scratch}/incoming"), inputs.rules, f"{scratch}/ledger", **how
    )
    query = run(available_now=False)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert run().count() == inputs.current.count()


def test_period_totals_of_late_sheets_alone(spark, sf, scratch):
    inputs = Inputs(spark, sf("0.001"))
    late = inputs.raw_sheets.where("submitted_at IS NULL")
    late.write.parquet(f"{scratch}/incoming")
    sheets = stream.sheet_stream(spark, f"{scratch}/incoming")
    out = stream.streaming_period_totals(spark, sheets, inputs.rules, f"{scratch}/totals").collect()
    assert out and {(r.sheets, r.total_payout) for r in out} == {(0, 0)}
    assert sum(r.dropped_late for r in out) == late.select("sheet_id").distinct().count()


def test_sheet_dedup_keeps_each_sheet_once(spark, sf, scratch, sheet_parts):
    inputs = Inputs(spark, sf("0.001"))
    root = f"{scratch}/dedup"
    out = run_in_two_sittings(spark, scratch, sheet_parts, lambda s: stream.streaming_sheet_dedup(spark, s, root))
    expected = inputs.raw_sheets.dropDuplicates(["sheet_id"])
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_validation_alerts_match_batch_findings(spark, sf, scratch, sheet_parts):
    from fleetpay.operators.checks import exact_zone_flag, sheet_findings

    inputs = Inputs(spark, sf("0.001"))
    root = f"{scratch}/alerts"
    out = run_in_two_sittings(
        spark, scratch, sheet_parts, lambda s: stream.streaming_validation_alerts(spark, s, inputs.rules, root)
    )
    expected = sheet_findings(exact_zone_flag(inputs.distinct_sheets, inputs.rules), with_duplicate_names=False).select(
        *stream.ALERT_COLUMNS
    )
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_period_totals_match_batch(spark, sf, scratch, sheet_parts):
    inputs = Inputs(spark, sf("0.001"))
    root = f"{scratch}/totals"
    out = run_in_two_sittings(
        spark, scratch, sheet_parts, lambda s: stream.streaming_period_totals(spark, s, inputs.rules, root)
    )
    raw = inputs.raw_sheets.dropDuplicates(["sheet_id"])
    late = F.datediff(F.to_date("submitted_at"), F.add_months("period", 1))
    flagged = raw.withColumn("accepted", F.coalesce((late <= 35) & late.isNotNull(), F.lit(False)))
    accepted = flagged.where("accepted").drop("accepted")
    priced = ledger_with_inputs(sheet_versions(accepted), inputs.rules).where("is_current")
    paid = priced.groupBy("hub_code", "period").agg(
        F.count(F.lit(1)).alias("sheets"),
        F.coalesce(F.sum(F.when(F.col("status") != "error", F.col("total_payout"))), F.lit(0)).cast("decimal(28,2)").alias("total_payout"),
    )
    dropped = flagged.groupBy("hub_code", "period").agg(F.count_if(~F.col("accepted")).alias("dropped_late"))
    expected = dropped.join(paid, ["hub_code", "period"], "left").select(
        "hub_code", "period", F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
        F.coalesce("total_payout", F.lit(0).cast("decimal(28,2)")).alias("total_payout"), "dropped_late",
    )
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_payment_match_against_brute_force(spark, sf, scratch):
    base = sf("0.001")
    sheets = split_table(os.path.join(base, "delivery_sheets.parquet"), f"{scratch}/s_staged", 3, "submitted_at")
    pays = split_table(os.path.join(base, "payroll_payments.parquet"), f"{scratch}/p_staged", 3, "paid_at")
    root = f"{scratch}/match"
    for i in range(3):
        arrive([sheets[i]], f"{scratch}/s_in")
        arrive([pays[i]], f"{scratch}/p_in")
        out = stream.streaming_payment_match(
            spark,
            stream.payment_stream(spark, f"{scratch}/p_in"),
            stream.sheet_stream(spark, f"{scratch}/s_in"),
            root,
        )
    got = {r.payment_id: (r.matched, r.sheet_submitted_at) for r in out.collect()}

    s = pq.read_table(os.path.join(base, "delivery_sheets.parquet")).to_pandas()[["sheet_id", "submitted_at"]]
    s = s.dropna().drop_duplicates()
    p = pq.read_table(os.path.join(base, "payroll_payments.parquet")).to_pandas().drop_duplicates("payment_id")
    m = p.merge(s, on="sheet_id", how="left")
    ok = (m.submitted_at <= m.paid_at) & (m.submitted_at >= m.paid_at - pd.Timedelta(days=400))
    matched = set(m[ok].payment_id)
    assert len(got) == len(p)
    for pid, (flag, at) in got.items():
        assert flag == (pid in matched), pid
        if flag:
            assert isinstance(at, dt.datetime)
