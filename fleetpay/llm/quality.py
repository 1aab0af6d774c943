"""Text quality scores from a small set of readable rules.

A forest is grown on simple statistics of labelled texts. Every path in it is a rule, such as
``symbols > 0.02 AND repeated_lines > 0.3``. A lasso logistic regression gives most rules no weight;
the rest become one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from fleetpay.session import run_folder

STATISTICS = (
    "words", "word_chars", "distinct_words", "capitals", "digits", "symbols", "bangs", "bars", "stops",
    "lines", "repeated_lines", "beyond_ascii",
)
MAX_TRAINING_ROWS = 20_000
PASSING_SCORE = 0.3
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#$%&*+/<=>@\\^_`{}~[]"


def statistics_of(text: str | None) -> tuple[float, ...]:
    """STATISTICS of a whole text; shares are per word, line or byte. An empty text has zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.lower().split(), raw.split(b"\n")
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(raw)
    without = lambda chars: size - len(raw.translate(None, chars))
    return (
        float(n), size / n, len(set(words)) / n, without(_CAPITALS) / size, without(_DIGITS) / size,
        without(_SYMBOLS) / n, raw.count(b"!") / n, raw.count(b"|") / n, raw.count(b".") / n,
        len(lines) / n, 1 - len(set(lines)) / len(lines), 1 - len(text) / size,
    )


_STRUCT = StructType()
for _name in STATISTICS:
    _STRUCT = _STRUCT.add(_name, DoubleType())


@F.arrow_udf(_STRUCT)
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = [statistics_of(t.as_py()) for t in texts]
    columns = zip(*rows, strict=True) if rows else [()] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], STATISTICS)


@dataclass(frozen=True)
class RuleScorer:
    """Weighted rules; each rule is a condition in SQL over the fields of a struct of statistics."""

    weights: tuple[tuple[str, float], ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        """From 0 to 1; higher means better text."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(F.expr(rule.replace("s.", f"{statistics}.")), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rules_of(tree: str) -> set[str]:
    """The conditions that lead to each node of a tree, from Spark's description of it."""
    found, path = set(), []
    for line in tree.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, f"s.{STATISTICS[int(step[2])]} {step[3]} {float(step[4])!r}D"))
            found.add(" AND ".join(sorted({p[1] for p in path})))
    return found


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleScorer:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Only statistics of the text are used. Rows with a null label are left out. If the labels left
    do not hold both classes, the scorer gives every text the mean label (0.5 without any).
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select(F.col(doc_id).alias("labelled"), F.col(label).cast("double").alias("label"))
        .join(docs.select(F.col(doc_id).alias("labelled")), "labelled", "left_semi")
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(max_rows)
    )
    texts = docs.select(F.col(doc_id).alias("labelled"), F.col(text).alias("body"))
    path = run_folder(spark, "quality-training")
    texts.join(chosen, "labelled").select("label", text_statistics("body").alias("s")).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).coalesce(4)
    mean, n = rows.agg(F.avg("label"), F.count("*")).first()
    if not n or mean in (0.0, 1.0):
        value = 0.5 if not n else min(max(mean, 0.001), 0.999)
        return RuleScorer((), math.log(value / (1 - value)))
    table = VectorAssembler(inputCols=[f"s.{c}" for c in STATISTICS], outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, maxBins=64, minInstancesPerNode=5, seed=7).fit(table)
    rules = sorted(set().union(*(rules_of(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleScorer((), math.log(mean / (1 - mean)))
    held = rows.select("label", *[F.expr(rule).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)])
    assembled = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.001, maxIter=60, standardization=False).fit(assembled)
    weights = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w)
    return RuleScorer(weights, float(lasso.intercept))


def score_quality(docs: DataFrame, scorer: RuleScorer, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add the score of every whole text; a column named ``into`` is replaced, rows and others stay."""
    marked = docs.withColumn("__statistics", text_statistics(text))
    return marked.withColumn(into, scorer.score("__statistics")).drop("__statistics")
