"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

Two fingerprints that differ in at most 4 of 64 bits agree on at least two of six bit groups, three of
seven or four of eight. Fingerprints are therefore dealt by every choice of so many groups, and only
those with equal keys are compared. More fingerprints get longer keys, so that few meet by chance. Within a task the fingerprints are stored as vertical bit planes: one machine word holds
the same bit of 64 fingerprints. A fingerprint is compared with 64 others at once by adding the
differing bits of each plane to carry-save counters, and is dropped from the block as soon as
all 64 exceed the radius.

Equal fingerprints are joined before anything is compared, so exact copies cost one row. Of the links
in a key, each task returns only those that connect its fingerprints, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.llm.components import connected_components
from fleetpay.session import run_folder

SEED = 42
RADIUS = 4
BY_CHANCE = 64  # at most so many unrelated fingerprints share a key on average
CELL = 8192  # keys with more fingerprints are compared in pairs of parts of about this size
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def bit_groups(n: int, radius: int) -> list[tuple[int, int]]:
    """First bit and width of the groups that ``n`` fingerprints are dealt by; all but ``radius`` of them make a key."""
    for count in range(radius + 2, 64):
        widths = [64 // count + (k < 64 % count) for k in range(count)]
        if n <= BY_CHANCE << sum(widths[radius:]):
            break
    return list(zip(accumulate(widths, initial=0), widths))


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words (A-Z in lower case); of all words if there are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return []
    line = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[size:] if len(words) >= size else starts[-1:]
    return [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends)]


def fingerprints_of(texts: list[str | None], size: int) -> np.ndarray:
    """64 bits for each text: those set in over half of its hashes."""
    out = np.zeros(len(texts), np.uint64)
    for k, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, size), "<u8")
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), 1 << 16):
            part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
            votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[k] = np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0]
    return out


def close_pairs(values: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j < ends[i], of fingerprints at most ``radius`` bits apart.

    ``ends`` gives for every position where its group of candidates ends; groups lie side by side.
    """
    n = len(values)
    n_words = -(-n // 64)
    bits = np.zeros((n_words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")  # (bit, word)
    position = np.arange(n)
    first, last = (position + 1) // 64, (ends - 1) // 64
    blocks = np.where(ends > position + 1, last - first + 1, 0)
    upto = np.cumsum(blocks)
    for start in range(0, int(upto[-1]) if n else 0, 1 << 17):
        k = np.arange(start, min(start + (1 << 17), int(upto[-1])))
        query = np.searchsorted(upto, k, "right")
        word = first[query] + k - (upto[query] - blocks[query])
        # Lanes of the word that lie after the query and inside its group.
        low = np.clip(query + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(word * 64 + 64 - ends[query], 0, 63).astype(np.uint64)
        alive = (ALL << low) & (ALL >> high)
        counters = [np.zeros(len(k), np.uint64) for _ in range(radius.bit_length())]
        for b in range(64):
            flip = np.where(bits[query, b] == 1, ALL, np.uint64(0))
            carry = planes[b, word] ^ flip
            for c in range(len(counters)):
                counters[c], carry = counters[c] ^ carry, counters[c] & carry
            alive &= ~(carry | _above(counters, radius))
            if b % 8 == 7:
                left = np.flatnonzero(alive)
                if len(left) < 0.8 * len(alive):
                    query, word, alive = query[left], word[left], alive[left]
                    counters = [c[left] for c in counters]
        left = np.flatnonzero(alive)
        for part in range(0, len(left), 1 << 15):
            rows = left[part : part + (1 << 15)]
            lanes = np.unpackbits(alive[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(lanes)
            yield query[rows][row], word[rows][row] * 64 + lane


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter (low bit first) is over the radius."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for c in range(len(counters) - 1, -1, -1):
        if radius >> c & 1:
            equal &= counters[c]
        else:
            above |= equal & counters[c]
            equal &= ~counters[c]
    return above


def _roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each position is connected with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            open_ = x != y
            if not open_.any():
                break
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links_of(radius: int):
    """Link the fingerprints of each group to one of them; rows arrive sorted by ``bucket``, ``cell``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def compared(rows: list[np.ndarray]) -> pa.RecordBatch:
            bucket, cell, value, node = (np.concatenate(c) for c in zip(*rows, strict=True))
            starts = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1]))))
            ends = np.repeat(np.append(starts[1:], len(bucket)), np.diff(np.append(starts, len(bucket))))
            root = _roots(len(value), close_pairs(value.view(np.uint64), ends, radius))
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in range(4)]
            if size >= 1 << 18:
                # Cut where a group ends, so that none is compared in two halves.
                bucket, cell = held[-1][0][-1], held[-1][1][-1]
                same = (columns[0] == bucket) & (columns[1] == cell)
                if not same.all():
                    cut = int(np.argmin(same))
                    held.append([c[:cut] for c in columns])
                    yield compared(held)
                    held, size = [], 0
                    columns = [c[cut:] for c in columns]
            held.append(columns)
            size += len(columns[0])
        if size:
            yield compared(held)

    return links


def add_fingerprint(docs: DataFrame, text: str = "text", into: str = "simhash", size: int = 4) -> DataFrame:
    """Add the 64-bit fingerprint of a text column as a long. Texts without words have the fingerprint 0."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints_of(texts.to_pylist(), size).view(np.int64))

    return docs.withColumn(into, fingerprint(F.col(text)))


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 4, radius: int = RADIUS
) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row.

    Documents link if their fingerprints over ``size``-word shingles differ in at most ``radius``
    bits; ``component_id`` is the smallest document id that links lead to, its own included. Null and
    empty texts have fingerprint 0 and link to each other. Repeated rows are returned; other columns
    are not. An id must not be null.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "simhash")
    marked = add_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), size=size)
    marked.select("doc_id", "simhash").write.mode("overwrite").parquet(f"{path}/documents")
    marked = spark.read.parquet(f"{path}/documents")
    marked.groupBy("simhash").agg(F.min("doc_id").alias("node")).write.mode("overwrite").parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    def bits(group: tuple[int, int]) -> F.Column:
        return F.shiftrightunsigned("simhash", group[0]).bitwiseAND((1 << group[1]) - 1)

    groups = bit_groups(distinct.count(), radius)
    choices = list(combinations(groups, len(groups) - radius))
    keys = [
        reduce(lambda key, group: F.shiftleft(key, group[1]).bitwiseOR(bits(group)), chosen, F.lit(number).cast("long"))
        for number, chosen in enumerate(choices)
    ]
    keyed = distinct.select("simhash", "node", F.explode(F.array(*keys)).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > CELL)
    large.select("bucket", F.ceil(F.col("count") / CELL).cast("int").alias("parts")).write.mode("overwrite").parquet(f"{path}/large")
    sized = keyed.join(spark.read.parquet(f"{path}/large"), "bucket", "left").fillna(1, ["parts"])
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    dealt = sized.select("bucket", F.explode(cells).alias("cell"), "simhash", "node")
    dealt = dealt.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    links = dealt.mapInArrow(_links_of(radius), "a long, b long")
    connected = connected_components(links)
    labels = distinct.join(connected, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    labels.write.mode("overwrite").parquet(f"{path}/labels")
    return marked.join(spark.read.parquet(f"{path}/labels"), "simhash").select("doc_id", "simhash", "component_id")
