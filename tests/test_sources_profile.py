"""CSV sheets, profiling against pandas, and the question operators on small inputs."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from fleetpay.operators import profile
from fleetpay.schema import NUMERIC_COLUMNS, RAW_SHEET_SCHEMA, SOURCE_HEADERS
from fleetpay.sources.csv_sheets import read_sheet_csv
from tests.rows import sheet, sheets_df


def test_csv_round_trip_keeps_every_cell(spark, scratch):
    # Made-up cells with commas, doubled quotes, line breaks, padding and non-ASCII letters.
    rows = [
        sheet(1, name="Zoë O'Neil", deliveries=" 12 ", remarks='said "late, again"\nsecond line'),
        sheet(2, name="  Ravi  Kumar ", zone="zone b", advance="2,200", remarks=None),
        sheet(3, name=None, deliveries="", package_type="NA"),
        sheet(3, name=None, deliveries="", package_type="NA"),
    ]
    df = sheets_df(spark, rows)
    named = df.select(*[df[c].alias(SOURCE_HEADERS.get(c, c)) for c in RAW_SHEET_SCHEMA.fieldNames()])
    path = f"{scratch}/csv"
    named.repartition(3).write.option("header", "true").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", "false"
    ).option("ignoreTrailingWhiteSpace", "false").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    back = read_sheet_csv(spark, path)
    assert back.columns == RAW_SHEET_SCHEMA.fieldNames()
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert got == want


def test_distinct_samples_match_first_appearance(spark, sf):
    base = sf("0.001")
    raw = spark.read.parquet(os.path.join(base, "delivery_sheets.parquet"))
    got = {(r.column, r.position): r.value for r in profile.distinct_samples(raw, 10).collect()}
    pdf = pq.read_table(os.path.join(base, "delivery_sheets.parquet")).to_pandas().sort_values("sheet_id", kind="stable")
    for c in ["zone", "deliveries", "package_type", "hub_code"]:
        seen = []
        for v in pdf[c]:
            text = "nan" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)
            if text not in seen:
                seen.append(text)
            if len(seen) == 10:
                break
        assert [got[(c, i + 1)] for i in range(len(seen))] == seen


def test_summary_stats_match_pandas(spark, sf):
    from fleetpay.plans.inputs import Inputs

    typed = Inputs(spark, sf("0.001")).distinct_sheets
    got = {r.column: r for r in profile.summary_stats(typed, NUMERIC_COLUMNS).collect()}
    pdf = typed.select(*[typed[c].cast("double") for c in NUMERIC_COLUMNS]).toPandas()
    for c in NUMERIC_COLUMNS:
        d = pdf[c].describe()
        assert got[c]["count"] == d["count"]
        for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("q25", "25%"), ("q50", "50%"), ("q75", "75%"), ("max", "max")]:
            assert math.isclose(getattr(got[c], ours), d[theirs], rel_tol=1e-9, abs_tol=1e-9), (c, ours)
    approx = {r.column: r for r in profile.summary_stats(typed, NUMERIC_COLUMNS, exact=False).collect()}
    for c in NUMERIC_COLUMNS:
        values = sorted(pdf[c].dropna())
        n = len(values)
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = getattr(approx[c], name)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_rules_csv_keeps_file_order(spark, scratch):
    path = f"{scratch}/rules.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Category,Condition,Amount (₹),Notes\n")
        f.write("Delivery Payout,Zone B,₹20 per delivery,-\n")
        f.write('Delivery Payout,Zone A,"₹1,000 per delivery",typo\n')
        f.write("Salary Advance,If salary advance taken,(Amount) deducted,\n")
    from fleetpay.sources.csv_sheets import read_rules_csv

    rows = read_rules_csv(spark, path).orderBy("rule_id").collect()
    assert [r.condition_text for r in rows] == ["Zone B", "Zone A", "If salary advance taken"]
    assert rows[1].amount_text == "₹1,000 per delivery" and rows[2].notes is None


def test_text_summary_matches_pandas(spark, sf):
    base = sf("0.001")
    raw = spark.read.parquet(os.path.join(base, "delivery_sheets.parquet"))
    got = {r.column: r for r in profile.text_summary(raw, ["zone", "package_type"]).collect()}
    pdf = pq.read_table(os.path.join(base, "delivery_sheets.parquet")).to_pandas()
    for c in ["zone", "package_type"]:
        counts = pdf[c].dropna().value_counts()
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert (got[c]["count"], got[c]["unique"], got[c]["top"], got[c]["freq"]) == (
            counts.sum(), len(counts), best[0], best[1]
        )


def test_deliveries_csv_feeds_the_ledger(spark, scratch):
    from decimal import Decimal

    from fleetpay.operators.ledger import ledger_with_inputs
    from fleetpay.operators.sheets import sheet_versions
    from fleetpay.sources.csv_sheets import read_deliveries_csv
    from tests.rows import rules_df

    # A made-up two-row sheet in the thirteen-header layout.
    path = f"{scratch}/deliveries.csv"
    header = ",".join(SOURCE_HEADERS[c] for c in ["name", "deliveries", "distance_km", "zone", "shift_hours", "rating",
                                                  "peak_deliveries", "undelivered", "package_type", "damaged_items",
                                                  "late_minutes", "advance", "fixed_salary"])
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write("Ilse Varga,31,7.25,Zone B,5,3,4,1,Fragile,1,0,250,12000\n")
        f.write("Odo Penn,9,88,Zone A,0,5,0,0,Documents,0,15,0,6400\n")
    raw = read_deliveries_csv(spark, path)
    ledger = ledger_with_inputs(sheet_versions(raw), rules_df(spark)).collect()
    assert sorted(r.total_payout for r in ledger) == [
        Decimal("6789.00"),  # 6400 + 9*25 + 88*3 - 100
        Decimal("12411.75"),  # 12000 + 31*20 + 7.25*3 + 100 + 4*5 - 100 - 250
    ]


def test_files_that_lack_columns_are_paid_with_defaults(spark, scratch):
    from decimal import Decimal

    from fleetpay.plans.jobs import price_sheet_files
    from tests.rows import rules_df

    # Made-up files: one has no zone column, one neither names nor deliveries.
    ids = "sheet_id,partner_id,hub_code,period,submitted_at,remarks"
    own = "HB-001,2025-04-01,2025-05-02 09:00:00,"
    files = {
        "no_zone": f"{ids},Name,Number of Deliveries\n1,1,{own},Ruta Holm,10\n2,2,{own},,4\n",
        "no_name": f"{ids},Delivery Zone,Fixed Salary (INR)\n3,3,{own},Zone B,700\n4,4,{own},,700\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    rules = rules_df(spark)
    first = rules.where("category = 'Delivery Payout'").orderBy("rule_id").first()["amount_text"]
    rate = int("".join(c for c in first if c.isdigit()))
    got = price_sheet_files(spark, [f"{scratch}/{n}.csv" for n in files], rules).orderBy("sheet_id").collect()
    assert [(r["name"], r["zone"], r["total_payout"], r["status"]) for r in got] == [
        ("Ruta Holm", "", Decimal(10 * rate), "ok"),
        (None, "", Decimal(4 * rate), "ok"),
        ("Unknown", "Zone B", Decimal(700), "ok"),
        ("Unknown", None, None, "error"),
    ]
