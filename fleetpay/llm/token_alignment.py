"""Which tokens of one vocabulary stand for which tokens of another.

A text is encoded by a byte-level BPE vocabulary (A) and by a SentencePiece vocabulary (B). Byte offsets
where tokens of both end cut it into groups; the two tokens that end there are linked. The offsets follow
from the bytes that each token stands for.

Neither vocabulary merges across a single space between two words. Words repeat, so each different
stretch between such spaces is aligned once and remembered while memory lasts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.llm.word_table import ByteLevelWords, WordTable, bounds, content, cut_words, groups, joined

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
ROWS = 200  # texts whose alignments are held at once; they take several times the room of the texts
GROUP, MEMORY = 2 << 20, 16 << 20  # bytes of text whose words are looked up at once, and of remembered words


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sums of runs of values: from each place in ``firsts`` to the next."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[firsts])


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


class Aligner:
    """Aligns texts for one pair of vocabularies."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteLevelWords(byte_level), SentencePieceProcessor(model_proto=pieces)
        written = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        if any("▁" in piece.lstrip("▁") for piece in written):
            raise ValueError("pieces that span several words can't be aligned word by word")
        self.b_bytes = _binary(
            [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(written)]
        )
        self.b_sizes = np.diff(bounds(self.b_bytes))
        # Every id as it is written within a group, at the end of its A tokens and at the end of the group.
        self.written = _binary([b"%d%c" % (i, mark) for i in range(max(len(written), len(self.a.sizes))) for mark in b",|;"])
        self.table = WordTable(self._align, MEMORY)

    def _align(self, words: pa.Array) -> pa.Array:
        """Align words that each start with a space. ``kept`` is false, and all else empty, where B doesn't keep the bytes."""
        coded = self.a(words)
        a, n_a = np.frombuffer(content(coded), "<u4").astype(np.int64), np.diff(bounds(coded)) // 4
        found = self.b.encode([w[1:].decode() for w in words.to_pylist()], num_threads=1) if len(words) else []
        n_b = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter(chain.from_iterable(found), np.int64, int(n_b.sum()))
        kept = pc.equal(joined(self.b_bytes.take(pa.array(b)), np.append(0, np.cumsum(n_b))), words).to_numpy(zero_copy_only=False)
        a, b = a[np.repeat(kept, n_a)], b[np.repeat(kept, n_b)]
        n_a, n_b = n_a * kept, n_b * kept
        firsts_a, firsts_b = (np.append(0, np.cumsum(n)) for n in (n_a, n_b))

        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b_sizes[b])
        last_a, last_b = np.isin(ends_a, ends_b, kind="table"), np.isin(ends_b, ends_a, kind="table")  # tokens that end a group
        links = np.stack([a[last_a], b[last_b]], axis=1).astype("<u4")
        groups_before = np.append(0, np.cumsum(last_a))[firsts_a]
        # A group is written as its A tokens, then its B tokens.
        before_a, before_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 3 * a + last_a
        order[np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]] = 3 * b + 2 * last_b
        told = joined(self.written.take(pa.array(order)), firsts_a + firsts_b)
        pairs = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer((8 * groups_before).astype(np.int32)), pa.py_buffer(links)])
        return pa.StructArray.from_arrays(
            [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), told, pairs, pa.array(kept, pa.bool_())], ["n_a", "n_b", "groups", "links", "kept"]
        )

    def align(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The alignments of whole texts, some at a time. A text has no tokens if it is empty or B doesn't keep its bytes."""
        for some in groups(texts, GROUP):
            words, firsts = cut_words(pc.binary_join_element_wise("", some, " "), after_space=False)
            places, known = self.table.look_up(words)
            for start in range(0, len(some), ROWS):
                part = firsts[start : start + ROWS + 1]
                found, runs = known.take(pa.array(places[part[0] : part[-1]])), part - part[0]
                n_a, n_b, told, links, kept = found.flatten()
                whole = _sums(~kept.to_numpy(zero_copy_only=False), runs) == 0
                whole &= pc.binary_length(some.slice(start, ROWS)).to_numpy(zero_copy_only=False) > 0
                counts = [pa.array(_sums(n.to_numpy(), runs) * whole) for n in (n_a, n_b)]
                told, links = (pc.if_else(pa.array(whole), joined(x, runs), b"") for x in (told, links))
                told = pc.binary_slice(told, 0, -1).cast(pa.string())  # without the mark after the last group
                yield pa.StructArray.from_arrays([*counts, told, links], ["n_a", "n_b", "groups", "links"])


_aligners: dict[int, Aligner] = {}


def _aligner(files) -> Aligner:
    """One aligner per Python worker."""
    key, byte_level, pieces = files.value
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_level, pieces)
    return _aligners[key]


def align_tokens(df: DataFrame, text: str = "text", into: str = "alignment", tokenizer_dir: str | None = None) -> DataFrame:
    """Put ``struct<n_a, n_b, groups, links>`` in place of a text: both vocabularies' tokens, group by group.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the pairs of tokens that end together (A and B
    in turn, little-endian uint32). Both vocabularies read the text with a space before it. Null and empty
    texts, and those whose bytes a vocabulary doesn't keep (such as U+2581, which stands for a space), have no
    tokens. Another column with the name ``into`` is replaced; all rows and other columns stay.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        contents = a.read(), b.read()  # some MB, whatever the corpus
    files = df.sparkSession.sparkContext.broadcast((hash(contents), *contents))
    others = df.drop(text, into)
    names = others.columns

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        for batch in batches:
            start = 0
            for aligned in aligner.align(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, len(aligned))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], aligned], [*names, into])
                start += len(aligned)

    schema = T.StructType(list(others.schema.fields)).add(
        into, T.StructType().add("n_a", "long").add("n_b", "long").add("groups", "string").add("links", "binary")
    )
    return df.select(*names, F.col(text).alias("text")).mapInArrow(align, schema)


def _codes(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of a column of texts as numbers that sort by A and B id, and the number of links before each text."""
    pairs = np.frombuffer(b"".join(x or b"" for x in links.to_pylist()), "<u4").reshape(-1, 2).astype(np.uint64)
    ends = np.cumsum([0] + [(n or 0) // 8 for n in pc.binary_length(links).to_pylist()])
    return pairs[:, 0] << np.uint64(32) | pairs[:, 1], ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for part in (batch.slice(start, 10 * ROWS) for batch in batches for start in range(0, batch.num_rows, 10 * ROWS)):
        new, n = np.unique(_codes(part.column(0))[0], return_counts=True)
        codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(codes)).astype(np.int64)
    ids = [pa.array((x & np.uint64(0xFFFFFFFF)).astype(np.int64)) for x in (codes >> np.uint64(32), codes)]
    yield pa.RecordBatch.from_arrays([*ids, pa.array(counts)], ["a", "b", "n"])


def count_links(df: DataFrame, links: str = "links") -> DataFrame:
    """``a``, ``b``, ``n``: how often each pair of ids is linked in the whole table; null links count as none."""
    counted = df.select(links).mapInArrow(_count, "a long, b long, n long")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(df: DataFrame, counts: DataFrame, links: str = "links", into: str = "scores") -> DataFrame:
    """Add ``struct<n_best, count_sum>``: links that are the most frequent of their B id, ties included, and the sum of all counts.

    ``counts`` is broadcast. Its size has a bound that no corpus exceeds: of two tokens that end together,
    one ends in all the bytes of the other, so a pair is a token and one of its endings.
    """
    table = counts.orderBy("a", "b").toArrow()
    a, b, n = (table.column(c).to_numpy() for c in ("a", "b", "n"))
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, n)
    shared = df.sparkSession.sparkContext.broadcast((a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), n, n == highest[b]))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def score(column: pa.Array) -> pa.Array:
        known, counts, best = shared.value
        found = [np.empty((2, 0), np.int64)]
        for start in range(0, len(column), ROWS):  # links take many times the room of their sums
            codes, ends = _codes(column.slice(start, ROWS))
            place = np.searchsorted(known, codes)
            found.append(np.array([np.diff(np.append(0, np.cumsum(x[place], dtype=np.int64))[ends]) for x in (best, counts)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["n_best", "count_sum"])

    return df.withColumn(into, score(F.col(links)))
