"""Finding benchmark questions and answers inside a corpus.

Benchmark items are cut into windows of consecutive words, and one Aho-Corasick automaton over all
windows reads each document once. Normalising maps every byte of the text to one byte, so a match
leads back to its place in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpay.llm.columns import free_name
from fleetpay.session import run_folder

WINDOW = 13
MAX_BENCHMARK_CHARS = 20_000_000
SHARE = 20  # contaminated from one word in so many

# Words are runs of digits, letters a-z and all beyond ASCII; A-Z count as a-z.
_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
FOUND = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
    "spans: array<struct<start: bigint, end: bigint>>, contaminated: boolean>"
)
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("contaminated", pa.bool_()),
    ]
)
HITS = "struct<runs: array<struct<first: bigint, last: bigint>>, items: array<string>>"
_HITS_ARROW = pa.struct(
    [("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_BYTES).split()


def windows_of(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> dict[str, set]:
    """Item ids by window. An item with fewer words than a window, but not none, is one window."""
    found: dict[str, set] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            # Latin-1 turns bytes into as many characters, so that offsets stay those of bytes.
            window = b" " + b" ".join(words[i : i + size]) + b" "
            found.setdefault(window.decode("latin-1"), set()).add(item)
    return found


def automaton_of(windows: dict[str, set]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, items in windows.items():
        automaton.add_word(window, (len(window), items))
    automaton.make_automaton()
    return automaton


def hit_runs(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """Runs of words (first, behind the last) inside occurring windows, and the items of these windows."""
    if not words or not len(automaton):
        return [], set()
    hits = list(automaton.iter(" " + b" ".join(words).decode("latin-1") + " "))
    if not hits:
        return [], set()
    starts = np.cumsum([0] + [len(w) + 1 for w in words])  # of the space before each word
    ends = np.array([end for end, _ in hits])
    sizes = np.array([size for _, (size, _) in hits])
    first, last = np.searchsorted(starts, ends - sizes + 1), np.searchsorted(starts, ends)
    items = {item for _, (_, found) in hits for item in found if item is not None}
    return united(zip(first.tolist(), last.tolist())), items


def united(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def summed_up(text: str | None, n_words: int, runs: list[tuple[int, int]], items: Iterable[str]) -> dict:
    """Words, hit words, items, hit spans in code points of the text, and whether it is contaminated."""
    n_hit = sum(last - first for first, last in runs)
    spans = []
    if runs:
        raw = text.encode("utf-8", "replace")
        places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_BYTES))]
        at, chars = 0, 0
        for first, last in runs:
            start, end = places[first][0], places[last - 1][1]
            chars += len(raw[at:start].decode("utf-8"))
            length = len(raw[start:end].decode("utf-8"))
            spans.append({"start": chars, "end": chars + length})
            at, chars = end, chars + length
    contaminated = n_hit > 0 and SHARE * n_hit >= n_words
    return {"n_words": n_words, "n_hit": n_hit, "items": sorted(items), "spans": spans, "contaminated": contaminated}


def scan(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """What one automaton finds in a text."""
    words = words_of(text)
    return summed_up(text, len(words), *hit_runs(words, automaton))


_automata: dict[int, ahocorasick.Automaton] = {}


def _automaton(shared) -> ahocorasick.Automaton:
    """One automaton per Python worker, built when it is first needed."""
    key, items = shared.value
    if key not in _automata:
        _automata.clear()
        _automata[key] = automaton_of(windows_of(items))
    return _automata[key]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "contamination",
    max_chars: int = MAX_BENCHMARK_CHARS,
) -> DataFrame:
    """Add a struct of FOUND fields to a column ``into``.

    A document is contaminated if benchmark windows cover at least one in SHARE of its words. Null
    or empty texts have no words and are clean, as is everything if the benchmark is empty. Rows
    that repeat an item id are parts of one item; an item without an id hits without being listed.
    A column named ``into`` is replaced; the others and repeated rows stay.

    The benchmark goes to every executor, about ``max_chars`` characters of it at a time. A larger one takes
    several passes over the texts; their hits are united before anything is counted, so the result is the same.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("words")).where("words <> ''")
    n_parts = -(-(items.agg(F.sum(F.length("words"))).first()[0] or 0) // max_chars)

    def part(number: int):
        chosen = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(n_parts)) == number) if n_parts > 1 else items
        rows = [tuple(r) for r in chosen.collect()]
        return spark.sparkContext.broadcast((hash(tuple(rows)), rows))

    if n_parts <= 1:
        shared = part(0)

        @F.arrow_udf(FOUND)
        def find(texts: pa.Array) -> pa.Array:
            return pa.array([scan(t.as_py(), _automaton(shared)) for t in texts], _ARROW)

        return docs.withColumn(into, find(F.col(text)))

    path = run_folder(spark, "benchmark-hits")
    same_text = [F.xxhash64(text), F.xxhash64(F.lit(1), text)]  # the hits of a text don't depend on its document
    for number in range(n_parts):
        hits = docs.select(*[h.alias(n) for h, n in zip(same_text, ("h1", "h2"))], _hits_udf(part(number))(F.col(text)).alias("hits"))
        hits.where("hits IS NOT NULL").groupBy("h1", "h2").agg(F.first("hits").alias("hits")).write.parquet(f"{path}/part={number}")
    every, h1, h2 = (free_name(docs, name) for name in ("every_hit", "hash_1", "hash_2"))
    together = spark.read.schema("h1 long, h2 long, hits " + HITS).parquet(path).groupBy(F.col("h1").alias(h1), F.col("h2").alias(h2))
    united_hits = together.agg(F.collect_list("hits").alias(every))  # one entry a pass at most
    marked = docs.withColumns(dict(zip((h1, h2), same_text))).join(united_hits, [h1, h2], "left").drop(h1, h2)
    return marked.withColumn(into, F.arrow_udf(_sum_up, FOUND)(F.col(text), F.col(every))).drop(every).select(*[c for c in docs.columns if c != into], into)


def _hits_udf(shared):
    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            runs, items = hit_runs(words_of(t.as_py()), _automaton(shared))
            out.append({"runs": [{"first": a, "last": b} for a, b in runs], "items": sorted(items)} if runs else None)
        return pa.array(out, _HITS_ARROW)

    return hits


def _sum_up(texts: pa.Array, hits: pa.Array) -> pa.Array:
    out = []
    for t, found in zip(texts, hits):
        t, found = t.as_py(), found.as_py() or []
        runs = united((r["first"], r["last"]) for f in found for r in f["runs"])
        out.append(summed_up(t, len(words_of(t)), runs, {i for f in found for i in f["items"]}))
    return pa.array(out, _ARROW)
