"""Looking up every word of many texts at once.

Words repeat, so what is costly to tell about a word is told once for each different word. The words of
a batch of texts are numbered by Arrow, which also puts the results back in place; Python and the
tokenizers only see words that are not remembered. A word here is what stands between single spaces,
with the space before it and whatever punctuation and other white space it holds.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fleetpay.llm.pieces import PATTERN, byte_letters

GROUP = 16 << 20  # bytes of text looked up at once
# White space of two and three bytes in UTF-8, as numbers.
_WIDE = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in _WIDE], np.uint32)


def groups(texts: pa.Array, size: int = GROUP) -> Iterator[pa.Array]:
    """The texts in runs of at least one and, beyond that, at most ``size`` bytes; null texts are empty."""
    texts = texts.fill_null("")
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def bounds(values: pa.Array) -> np.ndarray:
    """Where each string or binary value of an array starts in its buffer, and where the last ends."""
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset) if len(values) else np.zeros(1, np.int32)


def content(values: pa.Array) -> pa.Buffer:
    """The bytes of all values, one after the other."""
    first, last = (int(x) for x in bounds(values)[[0, -1]])
    return values.buffers()[2].slice(first, last - first) if last > first else pa.py_buffer(b"")


def joined(values: pa.Array, firsts: np.ndarray) -> pa.Array:
    """Binary values joined in runs: from each place in ``firsts`` to the next."""
    ends = bounds(values)[firsts]
    return pa.Array.from_buffers(pa.binary(), len(firsts) - 1, [None, pa.py_buffer(ends), values.buffers()[2]])


def _wide_space(data: np.ndarray, two: np.ndarray, three: np.ndarray) -> np.ndarray:
    """Whether white space of two bytes starts at ``two``, or one of three bytes at ``three``."""
    pair = data[two].astype(np.uint32) << 8 | data[two + 1]
    triple = data[three].astype(np.uint32) << 16 | data[three + 1].astype(np.uint32) << 8 | data[three + 2]
    return np.isin(pair, WIDE_SPACES) | np.isin(triple, WIDE_SPACES)


def cut_words(texts: pa.Array, after_space: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts as ``binary``, and the number of words before each text and after the last.

    A word starts at each space that something other than white space follows; unless ``after_space``,
    only where none comes before it either. Control characters count as white space.
    """
    ends, data = bounds(texts), content(texts)
    ends = ends - ends[0]
    padded = np.zeros(len(data) + 6, np.uint8)  # so that each space has neighbours
    padded[3:-3] = np.frombuffer(data, np.uint8)
    starts = np.zeros(len(data) + 1, bool)
    starts[ends] = True
    at = np.flatnonzero(padded == 32)
    at = at[(padded[at + 1] > 32) & ~starts[at - 2]]  # not at the end of a text
    wide = np.flatnonzero(padded[at + 1] >= 0xC2)
    at = np.delete(at, wide[_wide_space(padded, at[wide] + 1, at[wide] + 1)])
    if not after_space:
        at = at[padded[at - 1] > 32]
        wide = np.flatnonzero(padded[at - 1] >= 0x80)
        at = np.delete(at, wide[_wide_space(padded, at[wide] - 2, at[wide] - 3)])
    starts[at - 3] = True
    starts = np.flatnonzero(starts).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return words, np.searchsorted(starts, ends)


class ByteLevelWords:
    """The ids of words by a byte-level BPE vocabulary of the tokenizers library, many words at a time.

    Words are split into pieces by the published pattern. The library merges some hundred pieces at once,
    parted by a byte that no UTF-8 text has and no merge takes.
    """

    PIECES = 150  # merged at once

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        whole = Tokenizer.from_str(vocabulary)
        self.letters, known = byte_letters(), whole.get_vocab(with_added_tokens=False)
        between = self.letters[255]
        if any(between in token for token in known if token != between):
            raise ValueError("the vocabulary merges bytes that UTF-8 texts don't have")
        self.merges, self.between = Tokenizer(whole.model), known[between]
        self.sizes = np.zeros(max(known.values()) + 1, np.int64)  # bytes of each token
        for token, i in known.items():
            self.sizes[i] = len(token)
        self.split = regex.compile(PATTERN).findall

    def _ids(self, pieces: list[str]) -> np.ndarray:
        written = (
            "\udcff".join([*pieces[i : i + self.PIECES], ""]).encode("utf-8", "surrogateescape").decode("latin-1").translate(self.letters)
            for i in range(0, len(pieces), self.PIECES)
        )
        found = [np.empty(0, "<u4")]
        while some := list(islice(written, 1000)):
            found += [np.array(x.ids, "<u4") for x in self.merges.encode_batch_fast(some, add_special_tokens=False)]
        ids = np.concatenate(found)
        return ids[ids != self.between]

    def __call__(self, words: pa.Array) -> pa.Array:
        """The ids of each word as little-endian uint32 bytes."""
        # Words that surely start with a space and no further white space can be split in one go.
        data = np.frombuffer(content(words), np.uint8)
        starts = bounds(words)[:-1] - bounds(words)[0]
        follower = data[np.minimum(starts + 1, len(data) - 1)] if len(words) else data
        plain = (data[starts] == 32) & (follower > 32) & ~np.isin(follower, (0xC2, 0xE1, 0xE2, 0xE3))
        plain &= np.diff(bounds(words)) > 1
        order = np.argsort(~plain, kind="stable")
        words = words.take(pa.array(order))
        n = int(plain.sum())
        pieces = self.split(content(words.slice(0, n)).to_pybytes().decode())
        for word in words.slice(n).to_pylist():
            pieces += self.split(word.decode())
        ids = self._ids(pieces)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), bounds(words)[1:] - bounds(words)[0], "right")
        ends = np.append(0, 4 * ends).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        return found.take(pa.array(np.argsort(order)))


class WordTable:
    """What ``learn`` tells about words (an array for an array), asked once for each while memory lasts."""

    def __init__(self, learn: Callable[[pa.Array], pa.Array], limit: int = 48 << 20):
        self.learn, self.limit = learn, limit
        self.words, self.values = pa.array([], pa.binary()), learn(pa.array([], pa.binary()))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """A place for each word, and the values at these places."""
        coded = words.dictionary_encode()
        different, codes = coded.dictionary, coded.indices.to_numpy()
        place = pc.index_in(different, value_set=self.words)
        new = different.filter(place.is_null())
        known = self.values
        if len(new):
            known = pa.concat_arrays([known, self.learn(new)])
            place = place.to_numpy(zero_copy_only=False)
            unknown = np.isnan(place)
            place[unknown] = np.arange(len(self.words), len(known))
            place = pa.array(place.astype(np.int32))
        values = known.take(place)
        if self.words.nbytes + known.nbytes + new.nbytes > self.limit:
            self.words, self.values = different, values
        elif len(new):
            self.words, self.values = pa.concat_arrays([self.words, new]), known
        return codes, values
