"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the vocabulary's pattern; inside each piece the adjacent pair of lowest rank is
merged, leftmost first, until no pair has a rank.

Short pieces, which nearly all are, lie side by side as the columns of a table, and each step merges
one pair in every column. Some hundred long pieces share one queue: buckets per merge rank hold
positions in a linked list of tokens, a two-level bitmap finds the lowest non-empty bucket, and
positions whose pair has changed since are skipped. There the cost per merge does not depend on the
length of a piece, so a text without any space is as cheap as ordinary prose.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.llm.pieces import PieceCache

RANK_FILE = "byte_bpe_50k.tiktoken"
GROUP = 500  # pieces merged through one queue: enough to share its cost, few enough to stay in cache
COLUMNS = 4096  # short pieces merged side by side
ROW_BITS = 6  # a rank and a row of the table make one number, which sorts by rank and then from left to right
SHORT = (1 << ROW_BITS) - 2  # bytes of the longest piece that the table takes, between two empty rows
NEVER = np.iinfo(np.int64).max  # stands for a pair without a rank


class RankQueue:
    """Positions by merge rank; ``pop`` returns the lowest rank and its positions."""

    def __init__(self):
        self.top, self.words, self.buckets = 0, {}, {}

    def open(self, rank: int, position: int) -> None:
        """Start the bucket of a rank that has none. To an open bucket, callers append."""
        self.buckets[rank] = [position]
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        if bits == low:
            self.top ^= 1 << word
        self.words[word] = bits ^ low
        rank = (word << 8) + low.bit_length() - 1
        return rank, self.buckets.pop(rank)


class BytePairCoder:
    """Encodes and decodes with one rank table (token bytes to rank, which is also the id)."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = [self.ranks[bytes([b])] for b in range(256)]
        # Every way to join two known tokens into a third.
        self.merged = {
            (self.ranks[t[:i]], self.ranks[t[i:]]): rank
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.nothing = len(self.tokens)  # an id that no token has, for places without one
        pairs = np.array([(a * (self.nothing + 1) + b, rank) for (a, b), rank in self.merged.items()], np.int64).reshape(-1, 2)
        pairs = np.append(pairs[np.argsort(pairs[:, 0])], [[NEVER, NEVER]], axis=0)
        self.pairs, self.pair_ranks = pairs[:, 0].copy(), pairs[:, 1].copy()
        self.cache = PieceCache(self.encode_pieces)

    def order(self, left: np.ndarray, right: np.ndarray, row: np.ndarray) -> np.ndarray:
        """When to merge pairs of ids whose left ones are in the given rows: lower numbers first, NEVER if at all."""
        pair = left * (self.nothing + 1) + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.pair_ranks[place] << ROW_BITS | row, NEVER)

    def merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has. No piece exceeds SHORT bytes."""
        n, sizes = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = max(1, int(sizes.max(initial=0)))
        table = np.full((width + 2, n), self.nothing)
        table[1:-1] = np.array(self.byte_ids)[np.array(pieces, f"S{width}").view(np.uint8).reshape(n, width).T]
        table[1:-1][np.arange(width)[:, None] >= sizes] = self.nothing
        turns = np.full(table.shape, NEVER)
        turns[:-1] = self.order(table[:-1], table[1:], np.arange(width + 1)[:, None])
        ids, turn = table.reshape(-1), turns.reshape(-1)
        after, before = np.arange(n, len(ids) + n), np.arange(-n, len(ids) - n)
        while True:
            first = turns.min(axis=0)
            column = np.flatnonzero(first != NEVER)
            if not len(column):
                break
            rank, row = first[column] >> ROW_BITS, first[column] & (1 << ROW_BITS) - 1
            left = row * n + column
            right, leader = after[left], before[left]
            follower = after[right]
            ids[left], ids[right], turn[right] = rank, self.nothing, NEVER
            after[left], before[follower] = follower, left
            turn[left] = self.order(rank, ids[follower], row)
            turn[leader] = self.order(ids[leader], rank, leader // n)
        found = table.T != self.nothing
        return table.T[found], found.sum(axis=1)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece. Pieces are separated in the linked list by the id -1."""
        ids, starts = [-1], []
        for piece in pieces:
            starts.append(len(ids))
            ids.extend([self.byte_ids[b] for b in piece])
            ids.append(-1)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged, queue = self.merged.get, RankQueue()
        buckets = queue.buckets
        for position, rank in enumerate(map(merged, zip(ids, ids[1:]))):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(position)
                else:
                    queue.open(rank, position)
        while queue.top:
            rank, positions = queue.pop()
            if len(positions) > 1:
                positions.sort()
            for k, left in enumerate(positions):
                right = after[left]
                if ids[left] < 0 or merged((ids[left], ids[right])) != rank:
                    continue  # stale: one of the two tokens has been merged since
                ids[left], ids[right] = rank, -2
                follower, leader = after[right], before[left]
                after[left], before[follower] = follower, left
                urgent = False
                for position, pair in ((left, (rank, ids[follower])), (leader, (ids[leader], rank))):
                    new = merged(pair)
                    if new is not None:
                        if new in buckets:
                            buckets[new].append(position)
                        else:
                            queue.open(new, position)
                        if new <= rank:
                            urgent = True
                if urgent and k + 1 < len(positions):  # a new pair comes before the rest of this bucket
                    if rank not in buckets:
                        queue.open(rank, positions[k + 1])
                    buckets[rank] += positions[k + 1 :]
                    break
        return [
            [i for i in ids[start : start + len(piece)] if i >= 0]
            for start, piece in zip(starts, pieces, strict=True)
        ]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian uint32 bytes."""
        raw = [p.encode() for p in pieces]
        places, out = sorted(range(len(raw)), key=lambda i: len(raw[i])), [b""] * len(raw)
        n_short = bisect_right(places, SHORT, key=lambda i: len(raw[i]))
        for start in range(0, n_short, COLUMNS):
            group = places[start : min(start + COLUMNS, n_short)]
            ids, counts = self.merge_short([raw[i] for i in group])
            ids, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            for i, first, last in zip(group, [0, *ends], ends):
                out[i] = ids[first:last]
        for start in range(n_short, len(raw), GROUP):
            group = places[start : start + GROUP]
            for i, ids in zip(group, self.merge([raw[i] for i in group]), strict=True):
                out[i] = array("I", ids).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b, "<u4") for b in self.cache.encode_texts(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_coders: dict[int, BytePairCoder] = {}


def _coder(rank_file) -> BytePairCoder:
    """One coder per Python worker, so that its cache outlives a task."""
    if rank_file.value[0] not in _coders:
        _coders.clear()
        _coders[rank_file.value[0]] = BytePairCoder(rank_file.value[1])
    return _coders[rank_file.value[0]]


def _share_ranks(df: DataFrame, tokenizer_dir: str | None):
    """The rank file (under 1 MB, whatever the corpus) for every executor."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        content = f.read()
    return df.sparkSession.sparkContext.broadcast((hash(content), content))


def encode_text(df: DataFrame, text: str = "text", into: str = "token_ids", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the token ids of a text column as ``array<int>``.

    A null or empty text has no ids. Control strings in a text are ordinary text. A column that
    already has the name ``into`` is replaced; other columns and repeated rows stay as they are.
    """
    ranks = _share_ranks(df, tokenizer_dir)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, out = _coder(ranks), []
        for start in range(0, len(texts), 500):
            out += coder.encode([t or "" for t in texts.slice(start, 500).to_pylist()])
        ends = np.cumsum([0] + [len(ids) for ids in out])
        values = np.concatenate(out) if out else np.empty(0, "<u4")
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype("<i4")))

    return df.withColumn(into, encode(F.col(text)))


def decode_ids(df: DataFrame, ids: str = "token_ids", into: str = "decoded", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the bytes that a column of token ids stands for, as ``binary``; null ids give none."""
    ranks = _share_ranks(df, tokenizer_dir)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        coder, ends = _coder(ranks), np.cumsum([0] + lists.value_lengths().fill_null(0).to_pylist())
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return pa.array([coder.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return df.withColumn(into, decode(F.col(ids)))
