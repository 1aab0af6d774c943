"""The corpus operations over a folder of tables, with production parameters and checksums.

Each function takes ``(spark, base_dir)``, or the DataFrame it works on, and covers every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.llm.byte_bpe import decode_ids, encode_text
from fleetpay.llm.chat_format import format_conversations, loss_texts, read_turns
from fleetpay.llm.decontaminate import mark_contamination
from fleetpay.llm.fingerprint import fingerprint, likeness
from fleetpay.llm.language import identify_language, learn_languages
from fleetpay.llm.line_dedup import drop_shared_lines
from fleetpay.llm.quality import PASSING_SCORE, fit_rules, score_quality
from fleetpay.llm.repeated_text import remove_repeated_text
from fleetpay.llm.sentence_pieces import decode_pieces, encode_pieces
from fleetpay.llm.simhash import near_duplicates
from fleetpay.llm.token_alignment import align_tokens, count_links, score_links
from fleetpay.llm.token_blocks import read_token_blocks, write_token_blocks
from fleetpay.llm.whitening import covariance, fit_whitening, is_complete, whiten
from fleetpay.session import run_folder


def _documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet").select(*columns)


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read turns and trained text back and report their checksums."""
    done = format_conversations(turns, parts="text").select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def shared_line_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    return drop_shared_lines(_documents(spark, base_dir, "doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to. The ids are stored before they are read back."""
    path = run_folder(spark, "byte-bpe")
    encode_text(_documents(spark, base_dir, "doc_id", "text")).drop("text").write.parquet(path)
    return decode_ids(spark.read.parquet(path)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_block_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents as compressed block files, read them back and sum them up."""
    path = run_folder(spark, "token-blocks")
    write_token_blocks(_documents(spark, base_dir, "doc_id", "text"), path)
    return read_token_blocks(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items occur in each document, and how much of it they cover."""
    docs = _documents(spark, base_dir, "doc_id", "text")
    found = mark_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )


def fingerprint_digests(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts, their edited copies and their neighbours (``text``, ``edited``, ``next_text``)."""
    marked = docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    return marked.withColumns(
        {
            "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
            "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint")),
        }
    ).drop("next_fingerprint")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = near_duplicates(_documents(spark, base_dir, "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of every document by rules learned from the labelled ones."""
    docs = _documents(spark, base_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~_held_out())
    scored = score_quality(docs, fit_rules(docs, labels), into="score")
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= PASSING_SCORE).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, learned from those with a language."""
    docs = _documents(spark, base_dir, "doc_id", "text", "lang")
    found = identify_language(docs.drop("lang"), learn_languages(docs.where(~_held_out())))
    return found.select(
        "doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.shares"
    )


def repeated_text_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    done = remove_repeated_text(_documents(spark, base_dir, "doc_id", "text"))
    return done.select(
        "doc_id",
        "deduplicated.n_bytes",
        "deduplicated.n_removed",
        F.size("deduplicated.spans").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, the bytes they stand for, and what they decode to. Ids are stored first."""
    path = run_folder(spark, "sentence-pieces")
    coded = encode_pieces(_documents(spark, base_dir, "doc_id", "text"))
    stored = coded.select("doc_id", "pieces.ids", F.element_at("pieces.bounds", -1).cast("long").alias("n_bytes"))
    stored.write.parquet(path)
    return decode_pieces(spark.read.parquet(path)).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_bytes",
    )


def token_alignment_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with link counts over the whole table."""
    path = run_folder(spark, "token-alignment")
    aligned = align_tokens(_documents(spark, base_dir, "doc_id", "text")).select("doc_id", "alignment.*")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256"))
    stored.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    n_links = (F.length("links") / 8).cast("long")  # each group ends in one link
    return score_links(stored, count_links(stored)).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "scores.*", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 32 whitened components of every complete embedding, a row each.

    Entries are cut to whole 64ths (and moved by a million, which whitening takes back), so sums are exact.
    ``deviation`` is NULL where it exceeds a long.
    """
    whole = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(is_complete("embedding")).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + F.lit(1_000_000).cast("long")).alias("x")
    )
    model = fit_whitening(whole, "x")
    off_mean = F.zip_with(
        "x", F.lit(model.sums.tolist()).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s)
    )
    deviation = F.aggregate(off_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    path = run_folder(spark, "whitening")
    whiten(whole.withColumn("deviation", deviation), model, "x").drop("x").write.parquet(path)
    stored = spark.read.parquet(path)
    spread = covariance(stored.where(F.size("whitened") > 0), "whitened")[2]
    error = float(abs(spread - np.eye(len(spread))).max(initial=0))
    return stored.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit([float(e) for e in model.explained]).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
