"""Typing, de-duplicating and versioning delivery sheets.

A sheet is typed by one projection (:func:`type_sheets`). Exact repeats share a
``sheet_id`` and carry equal values; corrections of a partner's month carry a
new ``sheet_id`` and a later ``submitted_at``.

:func:`sheet_versions` de-duplicates and marks the current submission of every
(partner_id, period) in **one** shuffle: rows are hash-partitioned on
(partner_id, period); the de-duplication on (partner_id, period, sheet_id) and
the window over (partner_id, period) both reuse that partitioning. A
(partner_id, period) group holds a handful of submissions, so no task ever sees
a hot group, whatever the hub or zone skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.functions.cells import (
    count_from_present_sql,
    decimal_from_present_sql,
    present_texts_sql,
    text_value_sql,
)
from fleetpay.schema import (
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    MONEY_COLUMNS,
    NO_ZONE_COLUMN,
    NUMERIC_COLUMNS,
    RAW_SHEET_COLUMNS,
    TEXT_COLUMNS,
    TYPED_SHEET_COLUMNS,
)


def _typed_sql(column: str) -> str:
    present = f"_p_{column}"
    if column in COUNT_COLUMNS:
        return count_from_present_sql(present)
    if column in MEASURE_COLUMNS:
        return decimal_from_present_sql(present, 12, 2)
    if column in MONEY_COLUMNS:
        return decimal_from_present_sql(present, 18, 2)
    raise ValueError(column)


def type_sheets(raw: DataFrame) -> DataFrame:
    """Type every cell of raw sheets and list the unparseable ones in ``bad_fields``.

    Missing cells (blank or a missing marker) become NULL. Text cells otherwise
    stay exactly as typed. Counts need a zero fraction; measures and money are
    rounded half up to two places. ``bad_fields`` names the numeric columns
    whose text did not parse, in sheet order. Values are not range-checked.
    Columns other than the sheet's pass through after the typed ones; only the flag NO_ZONE_COLUMN,
    which marks rows of files without a zone column, is used up: their zone is the empty text.

    The numeric cells are trimmed as one array and parsed from the trimmed texts, so no trim is
    evaluated twice. Lambdas over an array also keep the generated code small: ten cells written out,
    with the ledger after them, made methods that the JVM refuses to compile and interprets instead.
    """
    extra = [c for c in raw.columns if c not in (*RAW_SHEET_COLUMNS, NO_ZONE_COLUMN)]
    others = [f"`{c}`" for c in raw.columns if c not in NUMERIC_COLUMNS]
    trimmed_cells = raw.selectExpr(*others, f"{present_texts_sql(NUMERIC_COLUMNS)} AS _cells").selectExpr(
        *others, *[f"_cells[{i}] AS `_p_{c}`" for i, c in enumerate(NUMERIC_COLUMNS)]
    )
    with_values = trimmed_cells.selectExpr("*", *[f"{_typed_sql(c)} AS `_v_{c}`" for c in NUMERIC_COLUMNS])
    flags = ", ".join(f"CASE WHEN `_p_{c}` IS NOT NULL AND `_v_{c}` IS NULL THEN '{c}' END" for c in NUMERIC_COLUMNS)
    bad = f"filter(array({flags}), field -> field IS NOT NULL) AS bad_fields"
    exprs = []
    for c in RAW_SHEET_COLUMNS:
        if c == "zone" and NO_ZONE_COLUMN in raw.columns:
            exprs.append(f"CASE WHEN {NO_ZONE_COLUMN} THEN '' ELSE {text_value_sql(c)} END AS zone")
        elif c in TEXT_COLUMNS:
            exprs.append(f"{text_value_sql(c)} AS `{c}`")
        elif c in NUMERIC_COLUMNS:
            exprs.append(f"`_v_{c}` AS `{c}`")
        else:
            exprs.append(f"`{c}`")
    return with_values.selectExpr(*exprs, bad, *[f"`{c}`" for c in extra])


def distinct_sheets(raw: DataFrame) -> DataFrame:
    """Typed sheets with exact repeats collapsed: one row per ``sheet_id``.

    Uses the same exchange on (partner_id, period) as :func:`sheet_versions`
    (a repeat shares its month), so a job needing both shuffles once. Repeats
    are rare, so a map-side partial de-duplication would cost a sort of every
    row for little gain; the window sorts after the shuffle, in parallel.
    """
    return sheet_versions(raw).drop("is_current", "versions")


def sheet_versions(raw: DataFrame) -> DataFrame:
    """Distinct typed sheets with ``is_current`` and ``versions``.

    ``is_current`` marks, per (partner_id, period), the submission with the
    latest ``submitted_at`` (NULL ranks lowest; ties go to the larger
    ``sheet_id``). ``versions`` counts the distinct sheet ids of that month.

    One exchange on (partner_id, period) and one sort: exact repeats sort next
    to each other and are dropped by comparing with the previous row, the first
    row of the month is current, and a second window over the same partitions
    counts the distinct submissions.
    """
    month = "PARTITION BY partner_id, period"
    newest = f"({month} ORDER BY submitted_at DESC NULLS LAST, sheet_id DESC)"
    ranked = raw.selectExpr(
        "*", f"row_number() OVER {newest} AS _rank", f"lag(sheet_id) OVER {newest} AS _previous_id"
    )
    distinct = ranked.where("_previous_id IS NULL OR _previous_id <> sheet_id")
    typed = type_sheets(distinct)
    keep = [f"`{c}`" for c in typed.columns if c not in ("_rank", "_previous_id")]
    return typed.selectExpr(*keep, "_rank = 1 AS is_current", f"count(1) OVER ({month}) AS versions")


def current_sheets(raw: DataFrame) -> DataFrame:
    """One typed sheet per (partner_id, period): the submission that counts."""
    cols = ["partner_id", "period", "sheet_id"] + [
        c for c in TYPED_SHEET_COLUMNS if c not in ("partner_id", "period", "sheet_id")
    ]
    return sheet_versions(raw).where("is_current").select(*cols, "versions")


def merge_current(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rule of the current-sheets table: the newest submission per month wins.

    Both inputs hold current-sheet rows plus ``seen_ids``, the distinct sheet ids
    known for that month. A later submission replaces the stored one, an earlier
    one changes nothing, and merging the same rows again changes nothing.
    ``versions`` is recomputed from the union of ``seen_ids``.
    """
    both = stored.unionByName(incoming)
    payload = [c for c in both.columns if c not in ("partner_id", "period", "seen_ids", "versions")]
    newest_key = F.struct(
        F.col("submitted_at").isNotNull(), F.col("submitted_at"), F.col("sheet_id")
    )
    merged = both.groupBy("partner_id", "period").agg(
        F.max_by(F.struct(*payload), newest_key).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_ids")))).alias("seen_ids"),
    )
    return merged.select(
        "partner_id",
        "period",
        *[F.col("_row")[c].alias(c) for c in payload],
        F.size("seen_ids").cast("bigint").alias("versions"),
        "seen_ids",
    )


def with_seen_ids(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``seen_ids`` (all distinct sheet ids of the month) to current sheets.

    ``versions`` is the output of :func:`sheet_versions`; both are partitioned by
    (partner_id, period), so the aggregation and join reuse that layout.
    """
    ids = versions.groupBy("partner_id", "period").agg(
        F.array_sort(F.collect_set("sheet_id")).alias("seen_ids")
    )
    return current.join(ids, ["partner_id", "period"])
