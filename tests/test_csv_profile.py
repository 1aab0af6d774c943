"""CSV files without a declared schema: inferred types, statistics, and records numbered in file order."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest

from fleetpay.schema import RAW_SHEET_SCHEMA, SOURCE_HEADERS
from fleetpay.sources.csv_profile import mark_first_of_name, number_sheet_records, profile_csv
from tests.rows import sheet


def _write(path: str, header: list[str], rows: list) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([header, *rows])


def test_types_are_judged_over_all_files(spark, scratch):
    # Made up: only the last file spoils "late", and only one cell of "gap" is missing.
    _write(f"{scratch}/in/1.csv", ["a.b", "part", "gap", "late", "none"], [["1", " 2.5 ", "3", "4", "NA"], ["2", "1", "NA", "5", ""]])
    _write(f"{scratch}/in/2.csv", ["a.b", "part", "gap", "late", "none"], [["3", "-7", "8", "6", ""], ["10", "3", "1", "twelve, or so", ""]])
    got = {r.column: r for r in profile_csv(spark, f"{scratch}/in").collect()}
    assert [got[c].position for c in ("a.b", "part", "gap", "late", "none")] == [1, 2, 3, 4, 5]
    assert [got[c].type for c in ("a.b", "part", "gap", "late", "none")] == ["integer", "float", "float", "text", "float"]
    assert [got[c]["count"] for c in ("a.b", "part", "gap", "late", "none")] == [4, 4, 3, 4, 0]
    for column, values in {"a.b": [1, 2, 3, 10], "part": [2.5, 1, -7, 3], "gap": [3, 8, 1]}.items():
        r = got[column]
        assert [r.mean, r.std, r.min, r.q25, r.q50, r.q75, r.max] == pytest.approx(pd.Series(values).describe().tolist()[1:])
        assert r.distinct is None and r.top is None
    assert got["late"].mean is None and got["late"].freq is None and got["none"].mean is None


def test_a_file_without_numbers_is_summarised_by_its_texts(spark, scratch):
    _write(f"{scratch}/in/1.csv", ["code", "word"], [["HB-1", "x"], ["HB-2", " x"], ["HB-2", "NULL"], ["HB-2", "x"]])
    got = profile_csv(spark, f"{scratch}/in").orderBy("position").collect()
    assert [(r.type, r["count"], r.distinct, r.top, r.freq) for r in got] == [("text", 4, 2, "HB-2", 3), ("text", 3, 2, "x", 2)]
    _write(f"{scratch}/none/1.csv", ["code", "word"], [])
    assert [r["count"] for r in profile_csv(spark, f"{scratch}/none").collect()] == [0, 0]


def test_records_follow_path_and_line_order(spark, scratch):
    names = ["Ann", 'B "x", y\nsecond line', None, "ann", "Ann", "Cy", 'B "x", y\nsecond line', "Ann", None]
    header = [SOURCE_HEADERS.get(f.name, f.name) for f in RAW_SHEET_SCHEMA.fields]
    rows = [sheet(100 - i, name=n) for i, n in enumerate(names)]
    # Sizes fall from file to file, so the order in which files are read is not their order by path.
    for k, part in enumerate((rows[:4], rows[4:7], rows[7:])):
        _write(f"{scratch}/in/{k}.csv", header, part)
    got = mark_first_of_name(number_sheet_records(spark, f"{scratch}/in", f"{scratch}/a")).orderBy("row_id").collect()
    assert [(r.row_id, r.sheet_id) for r in got] == [(i, 100 - i) for i in range(len(names))]
    assert [r.first_for_name for r in got] == [n is not None and n not in names[:i] for i, n in enumerate(names)]
    _write(f"{scratch}/in/9.csv", header, [sheet(1, name="Dee")])
    more = number_sheet_records(spark, f"{scratch}/in", f"{scratch}/b").orderBy("row_id").collect()
    assert [(r.row_id, r.sheet_id) for r in more] == [(r.row_id, r.sheet_id) for r in got] + [(len(names), 1)]
