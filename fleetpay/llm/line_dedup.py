"""Dropping lines that many documents share: menus, footers, licence headers.

Only two hashes per line travel through the counting shuffle. Distinct (line, document) pairs are
formed before documents are counted, so a line found in every document is counted by many tasks.
The shared lines are written as a table: Spark then knows its size, broadcasts it if it is small
and otherwise joins by shuffle, splitting the partitions of very common lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.llm.columns import free_name
from fleetpay.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MARGIN = " \t\n\u000b\f\r"


def line_key(line: F.Column) -> F.Column:
    """What makes two lines equal: the text without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(MARGIN)), UPPER, LOWER)


def drop_shared_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Drop lines whose key has ``min_chars`` code points and is found in ``min_docs`` documents.

    The document with the largest id that holds such a line keeps it, however often it repeats it.
    Kept lines are joined by newlines in their order. Adds ``kept_text``, ``n_lines`` (before
    dropping) and ``n_dropped``; columns of those names are replaced, all others stay. A null or
    empty text is one empty line. Rows that share an id count as one document and rows with a null
    id as another; each row is returned.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc"), F.coalesce(text, F.lit("")).alias("body"))
    lines = (
        texts.select("doc", F.posexplode(F.split("body", "\n")).alias("position", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    pairs = lines.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one"))
    shared = pairs.groupBy("h1", "h2").agg(F.count("one").alias("n_docs"), F.max("doc").alias("keeper"))
    path = run_folder(spark, "shared-lines")
    shared.where(F.col("n_docs") >= min_docs).write.mode("overwrite").parquet(path)
    gone, owner, lined = (free_name(docs, name) for name in ("dropped_lines", "owner", "all_lines"))
    dropped = (
        lines.join(spark.read.parquet(path), ["h1", "h2"])
        .where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc").alias(owner))
        .agg(F.collect_set("position").alias(gone))
    )
    added = ("kept_text", "n_lines", "n_dropped")
    rows = docs.select([c for c in docs.columns if c not in added or c in (text, doc_id)])
    joined = rows.join(dropped, rows[doc_id].eqNullSafe(dropped[owner]), "left").drop(owner)
    joined = joined.withColumn(lined, F.split(F.coalesce(rows[text], F.lit("")), "\n"))
    # The positions left, and a look at each: steps grow with the lines of a text, not with their square.
    left = F.array_except(F.sequence(F.lit(0), F.size(lined) - 1), gone)
    kept = F.when(F.col(gone).isNull(), F.coalesce(rows[text], F.lit(""))).otherwise(
        F.array_join(F.transform(left, lambda at: F.get(lined, at)), "\n")
    )
    return joined.withColumns(
        {
            "kept_text": kept,
            "n_lines": F.size(lined).cast("long"),
            "n_dropped": F.coalesce(F.array_size(gone), F.lit(0)).cast("long"),
        }
    ).drop(gone, lined)
