"""SentencePiece encoding that keeps track of the original text, and decoding.

A SentencePiece model normalises a text before it looks for pieces. Its compiled character map is a
trie of replacements; at each position the longest matching entry applies. ``Normalizer`` replays this
and records for every normalised byte the original byte that it stems from. The sentencepiece library
finds the ids; their lengths in the normalised text then lead back to byte spans of the original.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁".encode()  # stands for a space inside pieces
BATCH = 500  # texts encoded at once


class CharacterMap:
    """Longest-prefix replacements from a compiled map: a double-array trie, then the replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]
        # Byte pairs that can begin an entry; every other place of a text is passed over at once.
        self.begins = np.zeros((256, 256), bool)
        for first in range(1, 256 if self.units else 0):
            node = self._step(self._children(0), first)
            if node is not None:
                if self.units[node] >> 8 & 1:
                    self.begins[first] = True
                for second in range(1, 256):
                    self.begins[first, second] |= self._step(self._children(node), second) is not None

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10) << ((unit & 1 << 9) >> 6)

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that the text has at ``start``."""
        node, found = 0, None
        for end in range(start, len(text)):
            node = self._step(self._children(node), text[end])
            if node is None:
                break
            if self.units[node] >> 8 & 1:
                found = end + 1 - start, self.units[self._children(node)] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])])

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The replaced text as bytes, and for each of them its place in ``text``."""
        raw = np.frombuffer(text, np.uint8)
        out, origin, done = [], [], 0
        for start in np.flatnonzero(self.begins[raw, np.append(raw[1:], 0)]).tolist():
            match = self.longest(text, start) if start >= done else None
            if match:
                length, new = match
                out += raw[done:start], np.frombuffer(new, np.uint8)
                origin += np.arange(done, start), np.full(len(new), start)
                done = start + length
        return np.concatenate([*out, raw[done:]]), np.concatenate([*origin, np.arange(done, len(raw))])


class Normalizer:
    """Normalises as a model's settings say, keeping the original place of every byte."""

    def __init__(self, settings):
        self.map = CharacterMap(settings.precompiled_charsmap) if settings.precompiled_charsmap else None
        self.prefix, self.trim = settings.add_dummy_prefix, settings.remove_extra_whitespaces
        self.space = np.frombuffer(SPACE if settings.escape_whitespaces else b" ", np.uint8)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the original place of each of its bytes and of its end."""
        end = len(text)
        if self.map and text:
            out, origin = self.map.apply(text)
        else:
            out, origin = np.frombuffer(text, np.uint8), np.arange(end)
        blank = out == 32
        if self.trim:  # one space between words, none around them
            kept = out.tobytes().rstrip(b" ")
            while len(self.space) > 1 and kept.endswith(SPACE):  # at the end, the sign for a space counts as one
                kept = kept.removesuffix(SPACE).rstrip(b" ")
            last = len(kept)
            if last < len(out):
                end = int(origin[last])
            keep = ~(blank & np.append(True, blank[:-1]))[:last]
            out, origin, blank = out[:last][keep], origin[:last][keep], blank[:last][keep]
        if len(out) and self.prefix:
            out, origin, blank = np.append(32, out), np.append(origin[0], origin), np.append(True, blank)
        width = np.where(blank, len(self.space), 1)
        written = np.repeat(out.astype(np.uint8), width)
        if len(self.space) > 1:
            written[np.repeat(blank, width)] = np.tile(self.space, int(blank.sum()))
        return written.tobytes(), np.append(np.repeat(origin, width), end)


class PieceEncoder:
    """Ids with original byte spans for one model. It must have byte pieces, so that no character is unknown."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalize = Normalizer(parsed.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        # Bytes that each id takes of a normalised text: byte pieces one, begin and end ids none.
        fixed = {kinds.BYTE: 1, kinds.CONTROL: 0}
        self.width = np.array([fixed.get(p.type, len(p.piece.encode())) for p in parsed.pieces])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every text its ids, begin and end ids included, and their bounds: id k stands for the bytes from bound k to k + 1."""
        out = []
        for text, ids in zip(texts, self.library.encode(texts, add_bos=True, add_eos=True, num_threads=1), strict=True):
            ids = np.array(ids, "<u4")
            written, origin = self.normalize(text.encode())
            bounds = np.append(0, np.cumsum(self.width[ids]))
            if bounds[-1] != len(written):
                raise ValueError("the pieces of a text don't add up to its normalised form")
            out.append((ids, origin[bounds].astype("<i4")))
        return out


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model) -> PieceEncoder:
    """One encoder per Python worker."""
    key, content = model.value
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(content)
    return _encoders[key]


def _share_model(df: DataFrame, tokenizer_dir: str | None):
    """The model file (under 1 MB, whatever the corpus) for every executor."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        content = f.read()
    return df.sparkSession.sparkContext.broadcast((hash(content), content))


def encode_pieces(df: DataFrame, text: str = "text", into: str = "pieces", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``struct<ids: binary, bounds: array<int>>``: the ids of a text and where they lie in it.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end ids; the id at place k stands for
    the bytes of the original text from ``bounds[k]`` up to ``bounds[k + 1]``. A null text is encoded like an
    empty one: begin and end id alone. A column that already has the name ``into`` is replaced; other
    columns and repeated rows stay as they are.
    """
    model = _share_model(df, tokenizer_dir)

    @F.arrow_udf("struct<ids: binary, bounds: array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, bounds = _encoder(model), [], []
        for start in range(0, len(texts), BATCH):
            for found, places in encoder.encode([t or "" for t in texts.slice(start, BATCH).to_pylist()]):
                ids.append(found.tobytes())
                bounds.append(places)
        ends = np.cumsum([0] + [len(b) for b in bounds])
        flat = pa.array(np.concatenate([np.empty(0, "<i4"), *bounds]), pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), lists], ["ids", "bounds"])

    return df.withColumn(into, encode(F.col(text)))


def decode_pieces(df: DataFrame, ids: str = "ids", into: str = "decoded", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the text that a column of ids (little-endian uint32 bytes) stands for; null ids give an empty text."""
    model = _share_model(df, tokenizer_dir)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decode_ids = _encoder(model).library.decode
        return pa.array([decode_ids(np.frombuffer(b or b"", "<u4").tolist()) for b in column.to_pylist()], pa.string())

    return df.withColumn(into, decode(F.col(ids)))
