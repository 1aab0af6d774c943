"""Token ids of a corpus in compressed block files, readable in parallel.

The ids of all documents, in ascending document order, are entropy-coded by a static range
asymmetric numeral system. One frequency table, counted over the whole corpus, serves all blocks.
A block holds whole documents, some hundred thousand ids. Its ids are dealt over interleaved coder
lanes, which numpy advances together. Every SEGMENT steps the lane states and the position in
the word stream are kept as a checkpoint, so each segment can be decoded alone. Checksums of the
ids of each segment are verified on reading.

Layout of a folder (Parquet): ``frequencies`` (token, frequency; they sum to 2**SCALE) and
``blocks`` (part, block, doc_ids, doc_tokens, lanes, words, states, offsets, checksums), ``index``
(part, block, block_start: ids in all blocks before it).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpay.llm.word_table import ByteLevelWords, WordTable, cut_words, groups, joined
from fleetpay.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SCALE = 20  # frequencies sum to 2**SCALE, far above the number of tokens in a vocabulary
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63); words have 32 bits
LANES, SEGMENT, BLOCK_TOKENS = 2048, 128, 1 << 19


class FrequencyTable:
    """Frequencies by token id, and the token of every slot."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self.frequency = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        self.frequency[tokens] = frequencies
        self.start = np.cumsum(self.frequency) - self.frequency
        self.slots = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Positive counts scaled to frequencies of at least 1 that sum to 2**SCALE."""
    room = (1 << SCALE) - len(counts)
    out = 1 + np.floor(counts / counts.sum() * room).astype(np.int64)
    out[np.argmax(counts)] += (1 << SCALE) - out.sum()
    return out


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """The coded words, checkpoints and checksums of one block of ids."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, np.argmax(table.frequency), np.int64)
    padded[: len(ids)] = ids
    frequency = table.frequency[padded].reshape(steps, lanes)
    start = table.start[padded].reshape(steps, lanes)
    state = np.full(lanes, LOW, np.uint64)
    words, states = [np.empty(0, "<u4")] * steps, []
    shift = np.uint64(63 - SCALE)
    for t in range(steps - 1, -1, -1):
        f = frequency[t]
        full = state >= f << shift
        words[t] = state[full].astype("<u4")
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // f
        state = (quotient << np.uint64(SCALE)) + (state - quotient * f) + start[t]
        if t % SEGMENT == 0:
            states.append(state)
    ends = np.cumsum([0] + [len(w) for w in words])
    size = SEGMENT * lanes
    return {
        "lanes": lanes,
        "words": b"".join(w.tobytes() for w in words),
        "states": b"".join(s.astype("<u8").tobytes() for s in reversed(states)),
        "offsets": [int(x) for x in ends[:-1:SEGMENT]],
        "checksums": [zlib.crc32(ids[i : i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)],
    }


def decode_segment(block: dict, k: int, n: int, table: FrequencyTable) -> np.ndarray:
    """The ids of segment ``k`` of a block of ``n`` ids, read from its checkpoint."""
    lanes = block["lanes"]
    first = k * SEGMENT * lanes
    count = min(n - first, SEGMENT * lanes)
    words = np.frombuffer(block["words"], "<u4")
    at = block["offsets"][k]
    state = np.frombuffer(block["states"], "<u8", lanes, 8 * k * lanes).astype(np.uint64)
    out = np.empty((-(-count // lanes), lanes), "<u4")
    mask, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    for t in range(len(out)):
        slot = state & mask
        token = table.slots[slot]
        out[t] = token
        state = table.frequency[token] * (state >> scale) + slot - table.start[token]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << np.uint64(32) | words[at : at + len(low)]
        at += len(low)
    ids = out.ravel()[:count]
    if zlib.crc32(ids.tobytes()) != block["checksums"][k]:
        raise ValueError(f"checksum mismatch in segment {k} of a token block")
    return ids


_tables: dict[int, WordTable] = {}


def _table(shared) -> WordTable:
    """The ids of words that a Python worker has met, one table per worker."""
    key, vocabulary = shared.value
    if key not in _tables:
        _tables.clear()
        _tables[key] = WordTable(ByteLevelWords(vocabulary))
    return _tables[key]


def tokenize(df: DataFrame, text: str, into: str, end_id: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the ids of a text column and ``end_id`` after them, as little-endian uint32 bytes."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        content = f.read()
    shared = df.sparkSession.sparkContext.broadcast((hash(content), content))
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.binary())]
        for some in groups(texts):
            words, firsts = cut_words(some)
            places, ids = _table(shared).look_up(words)
            ids = pa.concat_arrays([ids, pa.array([end], pa.binary())])
            places = np.insert(places, firsts[1:], len(ids) - 1)  # the end id after the last word of each text
            out.append(joined(ids.take(pa.array(places)), firsts + np.arange(len(firsts))))
        return pa.concat_arrays(out)

    return df.withColumn(into, encode(F.col(text)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=len(total))
        found[: len(total)] += total
        total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])


def write_token_blocks(
    docs: DataFrame,
    path: str,
    text: str = "text",
    doc_id: str = "doc_id",
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> None:
    """Write the ids of every document, each ended by ``end_id``, as block files under ``path``.

    A null or empty text has the end id alone. Rows with a null id come first; repeated ids are
    kept, in any order. Other columns are ignored. An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids_path = run_folder(spark, "token-ids")
    coded = tokenize(ordered, "text", "ids", end_id, tokenizer_dir).select(
        F.spark_partition_id().alias("part"), "doc_id", "ids"
    )
    coded.write.mode("overwrite").option("compression", "zstd").parquet(ids_path)
    ids = spark.read.parquet(ids_path)
    # At most one row per token of the vocabulary, whatever the corpus.
    counts = ids.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    seen = counts.orderBy("token").toPandas()
    tokens, frequencies = seen["token"].to_numpy(np.int64), np.zeros(0, np.int64)
    if len(seen):
        frequencies = scaled(seen["n"].to_numpy(np.int64))
    table = spark.sparkContext.broadcast((tokens, frequencies))
    rows = [(int(t), int(f)) for t, f in zip(tokens, frequencies, strict=True)]
    spark.createDataFrame(rows, "token long, frequency long").coalesce(1).write.mode("overwrite").parquet(f"{path}/frequencies")

    schema = (
        "part int, doc_ids array<long>, doc_tokens array<int>, lanes int, words binary, states binary, "
        "offsets array<long>, checksums array<long>"
    )
    arrow_schema = pa.schema(
        [
            ("part", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())),
            ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
            ("offsets", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64())),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency_table, part, held, size = FrequencyTable(*table.value), None, [], 0

        def block() -> pa.RecordBatch:
            coded = encode_block(np.concatenate([x for _, x in held]), frequency_table)
            row = {"part": part, "doc_ids": [d for d, _ in held], "doc_tokens": [len(x) for _, x in held]}
            return pa.RecordBatch.from_pylist([row | coded], arrow_schema)

        for batch in batches:
            for p, doc, x in zip(*(batch.column(c) for c in ("part", "doc_id", "ids")), strict=True):
                if held and (size >= BLOCK_TOKENS or p.as_py() != part):
                    yield block()
                    held, size = [], 0
                part = p.as_py()
                held.append((doc.as_py(), np.frombuffer(x.as_py(), "<u4")))
                size += len(held[-1][1])
        if held:
            yield block()

    blocks = ids.mapInArrow(encode, schema).withColumn("block", F.xxhash64("states", "checksums", "doc_ids"))
    blocks.write.mode("overwrite").parquet(f"{path}/blocks")
    _block_starts(spark.read.parquet(f"{path}/blocks")).write.mode("overwrite").parquet(f"{path}/index")


def _block_starts(blocks: DataFrame) -> DataFrame:
    """The number of ids before each block, summed over the blocks of a part and over the parts."""
    sizes = blocks.select(
        "part",
        "block",
        F.col("doc_ids")[0].alias("first_doc"),
        F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"),
    )
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy(F.col("first_doc").asc_nulls_first(), "block")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts, "part")
    return starts.select("part", "block", (F.col("part_start") + F.col("before")).alias("block_start"))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Decode block files: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` (little-endian uint32)."""
    seen = spark.read.parquet(f"{path}/frequencies").orderBy("token").toPandas()
    table = spark.sparkContext.broadcast((seen["token"].to_numpy(np.int64), seen["frequency"].to_numpy(np.int64)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency_table = None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                frequency_table = frequency_table or FrequencyTable(*table.value)
                n = sum(row["doc_tokens"])
                ids = np.concatenate([decode_segment(row, s, n, frequency_table) for s in range(len(row["offsets"]))])
                ends = np.cumsum([0] + row["doc_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + row["block_start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    placed = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/index"), ["part", "block"])
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")
