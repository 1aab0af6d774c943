"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on, with the columns
they came with; the last returns token ids. ``run`` writes every stage as Parquet in the shared work
folder and reads it back, so a lost executor never costs more than the stage at hand. All stages accept
empty tables, null texts (treated as empty) and further columns. Rows that share an id are one
document to the stages that drop documents; they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.llm.byte_bpe import encode_text
from fleetpay.llm.decontaminate import mark_contamination
from fleetpay.llm.line_dedup import drop_shared_lines
from fleetpay.llm.quality import PASSING_SCORE, fit_rules, score_quality
from fleetpay.llm.simhash import near_duplicates
from fleetpay.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score under PASSING_SCORE by rules learned from the ``labels`` table."""
    scorer = fit_rules(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, scorer, into="__score").where(F.col("__score") >= PASSING_SCORE).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that several documents share out of all of them but one; ``n_chars`` follows the text."""
    cut = drop_shared_lines(docs)
    changed = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumns(changed).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain passages of the ``benchmark`` table."""
    marked = mark_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), into="__found")
    return marked.where(~F.col("__found.contaminated")).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every document left."""
    coded = encode_text(docs.select("doc_id", "text")).drop("text")
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", to_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents`` in a folder of tables."""
    path = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.mode("overwrite").parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
