"""Removing passages that an earlier document already holds, to the byte.

A string of LENGTH bytes is removed wherever it also starts in a document with a smaller id. The
corpus has no suffix array of its own: strings are first dealt to buckets so that equal ones meet.
Of the short substrings (seeds) inside a string, the one with the smallest hash is its anchor; equal
strings have equal anchors, and neighbouring strings mostly share one, so each anchor travels once
with the text around it. Each bucket then drops strings without an equal hash and ranks the others by
all their bytes. Of each run of equal strings, those of the smallest document stay and the others are
removed; longer repeats are runs of overlapping strings, so their lengths need not be known.

Copies within a batch of documents are settled before anything is shuffled: only the first document
with a given context is sent, so a line found in every document costs one context per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.llm.columns import free_name

LENGTH = 50
SEED = 8
SPREAD = LENGTH - SEED + 1  # seeds in a string
HALF = (LENGTH - SEED) // 2
BATCH_BYTES = 2_500_000
BUCKET_BYTES = 16_000_000  # of text; contexts take about four times as much
PARTS = 32  # of a bucket, matched one after another: arrays stay small enough for memory to be used again
FILTER_BITS = 24
NO_ID = -(1 << 63)
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that they have an inverse modulo 2**64


class RollingHash:
    """Hashes of substrings of one array of bytes: equal strings have equal hashes wherever they are."""

    def __init__(self, data: np.ndarray, factor: int):
        powers = np.full(len(data) + 1, factor, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        self.inverse = np.full(len(data) + 1, pow(factor, -1, 1 << 64), np.uint64)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks from 0 on; equal keys share one."""
    order = np.argsort(keys)
    in_order = keys[order]
    out = np.zeros(len(keys), np.uint64)
    out[order[1:]] = np.cumsum(in_order[1:] != in_order[:-1])
    return out


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(_FACTORS[1])
    h = (h ^ h >> np.uint64(29)) * np.uint64(_FACTORS[0])
    return h ^ h >> np.uint64(32)


def _runs(changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of each run; ``changed`` marks the positions that start one."""
    first = np.flatnonzero(changed)
    return first, np.append(first[1:], len(changed))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for each range, one after another."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - before, size)


def contexts_of(
    docs: np.ndarray, offsets: np.ndarray, texts: list[bytes]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Anchors of all strings, with the text that they cover, and spans settled within these documents.

    ``offsets`` tells where each text starts in its document.
    Contexts have anchor, doc, start (in the document), strings (how many start there), lead (bytes
    before the anchor) and place (in the concatenated texts). Spans are rows of doc, start, end.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    n = len(data) - LENGTH + 1
    rolling = RollingHash(data, _FACTORS[0])
    seeds = _mixed(rolling.of(slice(len(data) - SEED + 1), slice(SEED, len(data) + 1)))
    low = np.uint64((1 << 23) - 1)
    least = seeds & ~low | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while 2 * width <= SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n], least[SPREAD - width :][:n])
    at = (least & low).astype(np.int64)
    strings = np.maximum(sizes - LENGTH + 1, 0)
    valid = _ranges(begins, strings)
    owner = np.repeat(np.arange(len(texts)), strings)
    at = at[valid]
    first, end = _runs(np.concatenate(([True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])))[: len(at)])
    place, count, who = valid[first], end - first, owner[first]
    found = {"anchor": seeds[at[first]], "doc": docs[who], "strings": count, "place": place}
    found["start"], found["lead"] = place - begins[who] + offsets[who], at[first] - place
    # Equal contexts: the smallest document speaks for all.
    stop = place + count + LENGTH - 1
    same = [rolling.of(place, stop), RollingHash(data, _FACTORS[1]).of(place, stop)]
    order = np.lexsort((found["doc"], *same))
    a, b = same[0][order], same[1][order]
    heads, tails = _runs(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: len(order)])
    later = np.zeros(len(order), bool)
    later[order] = found["doc"][order] > np.repeat(found["doc"][order][heads], tails - heads)
    spans = np.stack([found["doc"], found["start"], found["start"] + count + LENGTH - 1], axis=1)[later]
    return {k: v[~later] for k, v in found.items()}, merged(spans)


def merged(spans: np.ndarray) -> np.ndarray:
    """Rows of (doc, start, end), sorted, with those that touch made one."""
    if not len(spans):
        return spans.reshape(0, 3)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    shift = np.cumsum(np.concatenate(([0], spans[1:, 0] != spans[:-1, 0]))) * (spans[:, 2].max() + 1)
    reach = np.maximum.accumulate(spans[:, 2] + shift)
    first, end = _runs(np.concatenate(([True], spans[1:, 1] + shift[1:] > reach[:-1])))
    return np.stack([spans[first, 0], spans[first, 1], reach[end - 1] - shift[first]], axis=1)


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))


def _may_match(begins: np.ndarray, strings: np.ndarray, lead: np.ndarray, eight: np.ndarray) -> np.ndarray:
    """Which contexts can share a string with another one.

    A string reaches HALF bytes or more beyond its anchor on one side at least. So two contexts with a
    string in common agree on the anchor and HALF bytes before it, or on the anchor and HALF bytes after it.
    """
    anchor, found = begins + lead, np.zeros(len(begins), bool)
    before = (-HALF, 8 - HALF, 16 - HALF, 0)
    after = (0, 8, 16, HALF)
    for fits, offsets in ((lead >= HALF, before), (lead - strings < HALF, after)):
        own = np.flatnonzero(fits)
        keys = np.zeros(len(own), np.uint64)
        for offset in offsets:
            keys = _mixed(keys ^ eight[anchor[own] + offset])
        found[own[_repeated(keys)]] = True
    return found


def earlier_matches(
    doc: np.ndarray, start: np.ndarray, strings: np.ndarray, lead: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Spans of strings that also start in a smaller document, among contexts laid one after another."""
    size = strings + LENGTH - 1
    begins = np.cumsum(size) - size
    likely = _may_match(begins, strings, lead, _eight_bytes(text))
    if not likely.any():
        return np.empty((0, 3), np.int64)
    text = text[_ranges(begins[likely], size[likely])]
    doc, start, strings, size = doc[likely], start[likely], strings[likely], size[likely]
    begins = np.cumsum(size) - size
    place, owner = _ranges(begins, strings), np.repeat(np.arange(len(strings)), strings)
    hashes = _mixed(RollingHash(text, _FACTORS[0]).of(place, place + LENGTH))
    # Strings without a partner need no sorting. The few that share FILTER_BITS with a pair are sorted in vain.
    in_order, low = np.sort(hashes), np.uint64((1 << FILTER_BITS) - 1)
    paired = np.zeros(1 << FILTER_BITS, bool)
    paired[in_order[1:][in_order[1:] == in_order[:-1]] & low] = True
    repeated = np.flatnonzero(paired[hashes & low])
    place, owner = place[repeated], owner[repeated]
    if not len(place):
        return np.empty((0, 3), np.int64)
    eight = _eight_bytes(text)
    offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    # Ranks of ever longer prefixes; in the end, equal ranks mean that all LENGTH bytes agree.
    rank = _ranks(eight[place].astype(np.uint64))
    for k in offsets[1:]:
        rank = _ranks(rank << np.uint64(32) | _ranks(eight[place + k].astype(np.uint64)))
    suffixes = np.argsort(rank << np.uint64(32) | _ranks(doc)[owner])
    in_order, rank = doc[owner][suffixes], rank[suffixes]
    first, end = _runs(np.concatenate(([True], rank[1:] != rank[:-1])))
    later = suffixes[in_order > np.repeat(in_order[first], end - first)]
    begin = start[owner[later]] + place[later] - begins[owner[later]]
    return merged(np.stack([doc[owner[later]], begin, begin + LENGTH], axis=1))


def _span_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in spans.astype(np.int64).T], ["doc", "start", "end"])


def _deal(n_buckets: int):
    """Documents to packed contexts: one row for each bucket that a batch of texts has anchors in."""

    def packed(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        docs, offsets, texts = zip(*pieces, strict=True)
        found, spans = contexts_of(np.array(docs, np.int64), np.array(offsets, np.int64), texts)
        data = np.frombuffer(b"".join(texts), np.uint8)
        cell = (found["anchor"] % np.uint64(n_buckets * PARTS)).astype(np.int64)
        bucket, order = cell // PARTS, np.argsort(cell, kind="stable")
        first, end = _runs(np.concatenate(([True], bucket[order][1:] != bucket[order][:-1]))[: len(order)])
        compress, rows = zstandard.ZstdCompressor(level=5).compress, []
        for a, b in zip(first, end):
            own = order[a:b]
            count = found["strings"][own]
            text = data[_ranges(found["place"][own], count + LENGTH - 1)]
            # Steps between neighbours are small numbers; with their high bytes side by side they compress well.
            steps = np.diff([found["doc"][own], found["start"][own]], prepend=0).astype("<i8")
            head = [steps.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes()]
            head += [found[c][own].astype(np.uint8).tobytes() for c in ("strings", "lead")]
            head.append(np.bincount(cell[own] % PARTS, minlength=PARTS).astype("<i4").tobytes())
            rows.append((int(bucket[own[0]]), len(own), compress(b"".join([*head, text.tobytes()])), b""))
        if len(spans):
            rows.append((int(docs[0] % n_buckets), 0, b"", spans.astype("<i8").tobytes()))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [()] * 4
        names = ["bucket", "n", "contexts", "spans"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                raw = text.as_buffer().to_pybytes()
                # A very long text goes in pieces; every string lies whole in one of them.
                for start in range(0, len(raw) - LENGTH + 1, BATCH_BYTES):
                    piece = raw[start : start + BATCH_BYTES + LENGTH - 1]
                    if pieces and size + len(piece) > BATCH_BYTES:
                        yield packed(pieces)
                        pieces, size = [], 0
                    pieces.append((doc.as_py(), start, piece))
                    size += len(piece)
        if pieces:
            yield packed(pieces)

    return deal


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by bucket; spans settled earlier pass through."""

    def matched(rows: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        parts = [[] for _ in range(PARTS)]
        for n, packed in rows:
            raw = zstandard.ZstdDecompressor().decompress(packed)
            steps = np.frombuffer(raw, np.uint8, 16 * n).reshape(2, 8, n).transpose(0, 2, 1).copy().view("<i8")[..., 0]
            sizes = np.frombuffer(raw, np.uint8, 2 * n, offset=16 * n).astype(np.int64).reshape(2, n)
            head = np.concatenate([np.cumsum(steps, axis=1), sizes])
            ends = np.cumsum([0, *np.frombuffer(raw, "<i4", PARTS, offset=18 * n)])
            text = np.frombuffer(raw, np.uint8, offset=18 * n + 4 * PARTS)
            places = np.concatenate(([0], np.cumsum(sizes[0] + LENGTH - 1)))[ends]
            for k, part in enumerate(parts):
                part.append((head[:, ends[k] : ends[k + 1]], text[places[k] : places[k + 1]]))
        for part in parts:
            heads, texts = zip(*part, strict=True)
            if sum(map(len, texts)):
                yield _span_batch(earlier_matches(*np.concatenate(heads, axis=1), np.concatenate(texts)))

    held, bucket = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["spans"]:
                yield _span_batch(np.frombuffer(row["spans"], "<i8").reshape(-1, 3))
                continue
            if held and row["bucket"] != bucket:
                yield from matched(held)
                held = []
            bucket = row["bucket"]
            held.append((row["n"], row["contexts"]))
    if held:
        yield from matched(held)


def remove_repeated_text(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", into: str = "deduplicated") -> DataFrame:
    """Add a struct of ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``spans`` (start and end in bytes).

    Strings are judged on the input; spans are maximal. Null and empty texts, and texts under LENGTH
    bytes, lose nothing. Ids are whole numbers; a null id comes before all others, and rows that
    repeat an id must be copies of one document. A column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_buckets = max(1, -(-n_bytes // BUCKET_BYTES))
    dealt = docs.select(key.alias("doc"), body.alias("body")).mapInArrow(
        _deal(n_buckets), "bucket int, n int, contexts binary, spans binary"
    )
    spans = dealt.repartition(n_buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _match, "doc long, start long, end long"
    )
    own, owner, found = (free_name(docs, name) for name in ("own_id", "owner", "found_spans"))
    by_doc = spans.groupBy(F.col("doc").alias(owner)).agg(F.collect_list(F.struct("start", "end")).alias(found))
    names = ["kept", "n_bytes", "n_removed", "spans"]

    @F.arrow_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, spans: array<struct<start: bigint, end: bigint>>>")
    def cut(bodies: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for raw, own in zip(bodies, found, strict=True):
            raw, own = raw.as_py(), own.as_py() or []
            rows = merged(np.array([(0, s["start"], s["end"]) for s in own], np.int64)).tolist()
            kept, at = [], 0
            for _, start, end in rows:
                kept.append(raw[at:start])
                at = end
            kept = b"".join([*kept, raw[at:]])
            out.append((kept, len(raw), len(raw) - len(kept), [{"start": s, "end": e} for _, s, e in rows]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = zip(*out, strict=True) if out else [()] * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), span)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    joined = docs.withColumn(own, key).join(by_doc, F.col(own) == F.col(owner), "left")
    return joined.withColumn(into, cut(body, F.col(found))).drop(own, owner, found)
