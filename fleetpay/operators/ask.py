"""Answering a free-text question by routing it to one of the question operators.

A question is matched against a few keyword patterns (who is paid what, top
or bottom k by a measure, averages and totals, per-zone figures). The answer
is the operator's result; when it lists sheets, the first rows carry their
payout statements, as a chat answer shows them. The routing is a handful of
patterns on the driver; all data work is the chosen Spark operator.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpay.operators import explain, questions

# Words that name a measure, mapped to the sheet or ledger column.
MEASURE_WORDS = {
    "pay": "total_payout",
    "paid": "total_payout",
    "payout": "total_payout",
    "earn": "total_payout",
    "salary": "fixed_salary",
    "deliver": "deliveries",
    "distance": "distance_km",
    "km": "distance_km",
    "kilomet": "distance_km",
    "shift": "shift_hours",
    "hour": "shift_hours",
    "rating": "rating",
    "feedback": "rating",
    "peak": "peak_deliveries",
    "undeliver": "undelivered",
    "return": "undelivered",
    "damage": "damaged_items",
    "late": "late_minutes",
    "advance": "advance",
}


@dataclass(frozen=True)
class Route:
    """How a question is answered: the operator and its parameters."""

    kind: str
    metric: str = "total_payout"
    k: int = 10
    ascending: bool = False
    name: str | None = None


def measure_of(question: str) -> str:
    """The measure a question is about; pay when none is named."""
    q = question.lower()
    found = [(re.search(rf"\b{re.escape(word)}", q), column) for word, column in MEASURE_WORDS.items()]
    hits = [(match.start(), column) for match, column in found if match]
    return min(hits)[1] if hits else "total_payout"


def route(question: str) -> Route:
    """Pick the operator for a question."""
    q = question.lower()
    metric = measure_of(question)
    quoted = re.search(r"['\"]([^'\"]+)['\"]", question)
    if quoted and re.search(r"\bpaid\b|\bpay\b|\bearn", q):
        return Route("partner", metric, name=quoted.group(1))
    owner = re.search(r"\b([A-Z][\w-]*(?: [A-Z][\w-]*)*)['’]s (?:total )?(?:pay|payout|salary|earnings)\b", question)
    if owner and owner.group(1) not in ("What", "Who", "How"):
        # "Calculate John's payout": the verb that opens a question is no name.
        name = re.sub(r"^(?:Calculate|Show|Compute|Explain|Give|Find) ", "", owner.group(1))
        return Route("partner", metric, name=name)
    k_match = re.search(r"\b(top|best|highest|bottom|worst|lowest)\s+(\d+)", q)
    if k_match or re.search(r"\b(top|best|highest|bottom|worst|lowest)\b", q):
        k = int(k_match.group(2)) if k_match else 10
        ascending = bool(re.search(r"\b(bottom|worst|lowest)\b", q))
        return Route("top", metric, k=k, ascending=ascending)
    if re.search(r"\b(per|by|each|every)\s+zone\b", q):
        return Route("by_zone", metric)
    return Route("fleet", metric)


def ask_question(current_ledger: DataFrame, question: str, explain_rows: int = 3) -> DataFrame:
    """Answer ``question`` over the current ledger (typed inputs kept).

    Returns (answer_type, position, key, value, statement) rows: statistics for
    fleet or zone questions, ranked sheets with statements for top-k and
    partner questions.
    """
    r = route(question)
    measured = "sum" if re.search(r"\b(total|sum|overall)\b", question.lower()) else "avg"
    statements = current_ledger.select("sheet_id", explain.statement_column().alias("statement"))
    if r.kind == "partner":
        hits = current_ledger.where(F.col("name") == r.name).select(
            "sheet_id", "name", "period", F.col(r.metric).cast("double").alias("value")
        )
        in_order = Window.partitionBy("name").orderBy("period", "sheet_id")
        ranked = hits.withColumn("position", F.row_number().over(in_order))
        answered = ranked.join(statements, "sheet_id", "left")
        return answered.select(
            F.lit("partner").alias("answer_type"), "position",
            F.concat_ws(" ", "name", F.date_format("period", "yyyy-MM")).alias("key"), "value", "statement",
        )
    if r.kind == "top":
        top = questions.top_performers(current_ledger, r.metric, r.k, r.ascending)
        explained = top.where(F.col("position") <= explain_rows).select("sheet_id").join(statements, "sheet_id")
        return top.join(explained, "sheet_id", "left").select(
            F.lit("top").alias("answer_type"), "position",
            F.concat_ws(" ", "name", F.date_format("period", "yyyy-MM")).alias("key"), "value", "statement",
        )
    if r.kind == "by_zone":
        stats = questions.group_metrics(current_ledger, "zone", [r.metric])
        return stats.select(
            F.lit("by_zone").alias("answer_type"), F.lit(None).cast("int").alias("position"),
            F.coalesce("zone", F.lit("(none)")).alias("key"), F.col(measured).alias("value"),
            F.lit(None).cast("string").alias("statement"),
        )
    stats = questions.fleet_metrics(current_ledger, [r.metric])
    return stats.select(
        F.lit("fleet").alias("answer_type"), F.lit(None).cast("int").alias("position"),
        F.col("metric").alias("key"), F.col(measured).alias("value"), F.lit(None).cast("string").alias("statement"),
    )
