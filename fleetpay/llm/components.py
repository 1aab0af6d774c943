"""Connected components of a graph of links, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for links ``a``, ``b`` of two long columns.

    Rounds of two steps (large-star, small-star) replace links by links to smaller nodes until every
    node is linked to the smallest of its component alone. Each round is written to the shared
    folder, so a lost executor costs one round. Nodes without a link to another node, and links
    with a null, are left out; repeated links change nothing.
    """
    spark = links.sparkSession
    path = run_folder(spark, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        out = spark.read.parquet(f"{path}/{name}")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, state = stored(links, "0")
    step = 0
    while state[0]:
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "node")
        least, _ = stored(least.select(F.col("node").alias("a"), F.col("low").alias("b")), f"{step}-large")
        least = least.toDF("node", "low")
        large = both.join(least, both["a"] == least["node"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large, _ = stored(large.where("a > b").distinct(), f"{step}-links")
        low = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        low, _ = stored(low.select(F.col("node").alias("a"), F.col("low").alias("b")), f"{step}-small")
        moved = large.join(low.toDF("node", "low"), F.col("a") == F.col("node")).where("b > low")
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, now = stored(low.unionByName(moved).distinct(), str(step))
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
