"""Splitting a text as byte-level BPE vocabularies do, and remembering the ids of its parts.

No merge crosses a piece of the split pattern. A space followed by anything but white space always
starts a new piece, so a text is first cut into chunks at such spaces, which is cheap. Only chunks not
met before are split by the pattern, and only pieces not met before are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import regex

# The split pattern published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1 << 20  # characters split at once

_CHUNK_START = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?=\s|\Z)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


def chunks(text: str) -> list[str]:
    """The chunks of a text: the first as it stands, each later one without its leading space."""
    return _CHUNK_START.split(text) if _ODD_SPACE.search(text) else text.split(" ")


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """A long text in parts that each start a new piece."""
    start = 0
    while len(text) - start > size:
        cut = _CHUNK_START.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Memory:
    """A dict that forgets: entries since the last turn-over stay, older ones only while still in use."""

    def __init__(self):
        self.known, self.past = {}, {}

    def missing(self, keys: set[str]) -> set[str]:
        new = keys.difference(self.known)
        again = {k: self.past[k] for k in new if k in self.past}
        self.known.update(again)
        return new.difference(again)

    def turn_over(self) -> None:
        self.known, self.past = {}, self.known


class PieceCache:
    """The ids of texts, each different piece encoded once while memory lasts.

    ``encode`` turns a list of pieces into a list of byte strings (ids as little-endian uint32).
    """

    ENTRY = 200  # bytes that Python needs for an entry besides its characters and ids

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 80 << 20):
        self.encode, self.limit, self.used = encode, limit, 0
        self.spaced, self.bare = Memory(), Memory()  # strings that follow a space, and those that don't
        self.split = regex.compile(PATTERN).findall

    def _learn(self, firsts: set[str], others: set[str]) -> None:
        if 2 * self.used > self.limit:
            self.spaced.turn_over()
            self.bare.turn_over()
            self.used = 0
        spaced, bare = self.spaced.known, self.bare.known
        mixed, words, alone = [], set(), set()  # chunks of several pieces; pieces after a space, and those without
        for memory, new, space in ((bare, self.bare.missing(firsts), ""), (spaced, self.spaced.missing(others), " ")):
            letters = {c for c in new if c.isascii() and c.isalpha()} if space else set()  # certainly one piece
            words |= letters
            for chunk in new - letters:
                found = self.split(space + chunk)
                mixed.append((memory, chunk, found))
                for piece in found:
                    if piece[0] == " ":
                        words.add(piece[1:])
                    else:
                        alone.add(piece)
        for memory, new, space in ((self.bare, list(self.bare.missing(alone)), ""), (self.spaced, list(self.spaced.missing(words)), " ")):
            memory.known.update(zip(new, self.encode([space + p for p in new] if space else new), strict=True))
            self.used += self.ENTRY * len(new) + 3 * sum(map(len, new))
        for memory, chunk, found in mixed:
            if chunk not in memory:
                memory[chunk] = b"".join([spaced[p[1:]] if p[0] == " " else bare[p] for p in found])
                self.used += self.ENTRY + 3 * len(chunk)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as little-endian uint32 bytes."""
        out, held, size = [[] for _ in texts], [], 0

        def look_up() -> None:
            self._learn({first for _, first, _ in held}, set().union(*[others for _, _, others in held]))
            spaced, bare = self.spaced.known.__getitem__, self.bare.known
            for owner, first, others in held:
                out[owner].append(bare[first] + b"".join(map(spaced, others)))
            held.clear()

        for owner, text in enumerate(texts):
            for part in slices(text):
                others = chunks(part)
                held.append((owner, others.pop(0), others))
                size += len(part)
                if size > SLICE:
                    look_up()
                    size = 0
        look_up()
        return [b"".join(parts) for parts in out]
