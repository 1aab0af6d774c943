"""Expressions that turn typed-in sheet cells into values.

Each rule is written once as Spark SQL text over a column name (the ``*_sql``
functions) and wrapped as a Column where a Column is wanted. Text keeps plan
construction cheap: one parse per expression on the JVM instead of a client
call per function node. Everything is a built-in expression, so typing a
sheet is a projection inside whole-stage code generation; no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" once white space is trimmed (matched exactly).
MISSING_MARKERS = [
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
]

# An optional minus, digits, and optionally a point and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# The same, with a fraction that is only zeros: a whole count, whose digits are the first group.
WHOLE_PATTERN = r"^(-?[0-9]+)(\.0+)?$"

# White space trimmed from both ends of a cell: space, tab, line feed, carriage return,
# vertical tab and form feed.
_WHITE_SPACE_SQL = "concat(' ', char(9), char(10), char(13), char(11), char(12))"
_MARKERS_SQL = "(" + ", ".join(f"'{m}'" for m in ["", *MISSING_MARKERS]) + ")"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def trimmed_sql(column: str) -> str:
    return f"btrim({_name(column)}, {_WHITE_SPACE_SQL})"


def missing_sql(column: str) -> str:
    return f"coalesce({trimmed_sql(column)}, '') IN {_MARKERS_SQL}"


def present_text_sql(column: str) -> str:
    t = trimmed_sql(column)
    return f"CASE WHEN {t} NOT IN {_MARKERS_SQL} THEN {t} END"


def present_texts_sql(columns: list[str]) -> str:
    """The trimmed texts of several cells as one array; NULL for missing ones."""
    cells = f"array({', '.join(map(_name, columns))})"
    trimmed_cells = f"transform({cells}, cell -> {trimmed_sql('cell')})"
    return f"transform({trimmed_cells}, cell -> CASE WHEN cell NOT IN {_MARKERS_SQL} THEN cell END)"


def text_value_sql(column: str) -> str:
    return f"CASE WHEN {missing_sql(column)} THEN NULL ELSE {_name(column)} END"


def count_from_present_sql(column: str) -> str:
    # Text that doesn't match gives '', which is no number.
    return f"try_cast(regexp_extract({_name(column)}, {_sql_string(WHOLE_PATTERN)}, 1) AS BIGINT)"


def decimal_from_present_sql(column: str, precision: int, scale: int) -> str:
    c = _name(column)
    return f"CASE WHEN {c} RLIKE {_sql_string(NUMBER_PATTERN)} THEN try_cast({c} AS DECIMAL({precision},{scale})) END"


def trimmed(column: str) -> Column:
    """The cell with leading and trailing white space removed."""
    return F.expr(trimmed_sql(column))


def is_missing(column: str) -> Column:
    """True for NULL, blank and missing-marker cells."""
    return F.expr(missing_sql(column))


def present_text(column: str) -> Column:
    """The trimmed text of a present cell; NULL for a missing one."""
    return F.expr(present_text_sql(column))


def text_value(column: str) -> Column:
    """Text kept exactly as typed (untrimmed), or NULL when the cell is missing."""
    return F.expr(text_value_sql(column))


def count_value(column: str) -> Column:
    """A whole count as BIGINT ('612.0' is 612); NULL when missing or not a whole number."""
    inner = present_text_sql(column)
    return F.expr(
        f"CASE WHEN ({inner}) RLIKE {_sql_string(WHOLE_PATTERN)} "
        f"THEN try_cast(regexp_extract({inner}, {_sql_string('^(-?[0-9]+)')}, 1) AS BIGINT) END"
    )


def decimal_value(column: str, precision: int, scale: int) -> Column:
    """A decimal rounded half up to ``scale`` places; NULL when missing or not a number."""
    inner = present_text_sql(column)
    return F.expr(
        f"CASE WHEN ({inner}) RLIKE {_sql_string(NUMBER_PATTERN)} "
        f"THEN try_cast({inner} AS DECIMAL({precision},{scale})) END"
    )


def is_bad(column: str, value: Column) -> Column:
    """True when a cell holds text that is present but did not parse into ``value``."""
    return present_text(column).isNotNull() & value.isNull()
