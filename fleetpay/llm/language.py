"""Language of texts, word by word, by a linear-chain conditional random field.

Each word is described by its affixes, character trigrams and itself (the lexicon). Weights of
these features and of the transitions between languages are learned together. Forward-backward gives
every word its probabilities in the light of its neighbours, so passages in another language stand out;
their mean over a text names its main language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCS = 1500
UNKNOWN = "und"
RUN = 32  # words in a training sequence
_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    words = _LETTERS.findall((text or "").lower())
    return [w for w in words if w.isalpha() or any(c.isalpha() for c in w)]


def features_of(word: str) -> list[str]:
    marked = f"^{word}$"
    trigrams = {marked[i : i + 3] for i in range(len(marked) - 2)}
    return [f"={word}", marked[:3], marked[:4], marked[-3:], marked[-4:], *trigrams]


@dataclass
class LanguageChain:
    """The learned field: feature rows, their weights by language, and transition weights."""

    languages: list[str]
    index: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    emissions: np.ndarray | None = None

    def rows(self, words: list[str]) -> np.ndarray:
        """The row of each word in ``emissions``, which holds exp(weights) scaled to a largest value of 1."""
        if len(self.known) > 500_000:
            self.known, self.emissions = {}, None
        new = list(set(words).difference(self.known))
        if new:
            found = [[r for r in map(self.index.get, features_of(w)) if r is not None] for w in new]
            flat = np.array([r for f in found for r in f], np.int64)
            owner = np.repeat(np.arange(len(new)), [len(f) for f in found])
            scores = np.stack([np.bincount(owner, w[flat], len(new)) for w in self.weights.T], axis=1)
            scores = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.emissions = scores if self.emissions is None else np.concatenate([self.emissions, scores])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The probability of each language for every word of each text."""
        sizes = np.array([len(t) for t in texts])
        rows = self.rows([w for t in texts for w in t])
        if not len(rows):
            return [np.empty((0, len(self.languages)))] * len(texts)
        forward, backward = marginals(self.emissions[rows], sizes, np.exp(self.transitions))
        both = forward * backward
        return np.split(both / both.sum(1, keepdims=True), np.cumsum(sizes)[:-1])


def marginals(emissions: np.ndarray, sizes: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward values of sequences that lie one after another.

    All sequences advance together; the longest come first, so those still running are a prefix.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    ends = starts + sizes[order] - 1
    running = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right")
    forward, backward = emissions.copy(), np.ones_like(emissions)
    for t, n in enumerate(running):
        at = starts[:n] + t
        values = forward[at] if t == 0 else (forward[at - 1] @ step) * emissions[at]
        forward[at] = values / values.sum(1, keepdims=True)
        if t:
            at = ends[:n] - t
            values = (backward[at + 1] * emissions[at + 1]) @ step.T
            backward[at] = values / values.sum(1, keepdims=True)
    return forward, backward


def fit_chain(texts: list[tuple[str, str]], rounds: int = 6) -> LanguageChain | None:
    """Learn from (text, language) pairs by adaptive gradient steps; None without any word."""
    pairs = [(words_of(t), lang) for t, lang in texts]
    languages = sorted({lang for words, lang in pairs if words})
    if not languages:
        return None
    seen: dict[str, int] = {}
    for word in {w for words, _ in pairs for w in words}:
        for f in features_of(word):
            seen[f] = seen.get(f, 0) + 1
    index = {f: k for k, f in enumerate(sorted(seen))}
    vocabulary: dict[str, np.ndarray] = {}
    for words, _ in pairs:
        for w in words:
            if w not in vocabulary:
                vocabulary[w] = np.array([index[f] for f in features_of(w)])
    runs = [(words[i : i + RUN], languages.index(lang)) for words, lang in pairs for i in range(0, len(words), RUN)]
    k = len(languages)
    weights, transitions = np.zeros((len(index), k)), np.zeros((k, k))
    past, past_transitions = np.full_like(weights, 1e-2), np.full_like(transitions, 1.0)
    random = np.random.default_rng(7)
    for batch in (b for _ in range(rounds) for b in np.array_split(random.permutation(len(runs)), -(-len(runs) // 128))):
        words = [w for r in batch for w in runs[r][0]]
        sizes = np.array([len(runs[r][0]) for r in batch])
        gold = np.repeat([runs[r][1] for r in batch], sizes)
        flat = np.concatenate([vocabulary[w] for w in words])
        owner = np.repeat(np.arange(len(words)), [len(vocabulary[w]) for w in words])
        scores = np.stack([np.bincount(owner, weights[flat, c], len(words)) for c in range(k)], axis=1)
        emissions = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50))
        step = np.exp(transitions)
        forward, backward = marginals(emissions, sizes, step)
        error = forward * backward
        error = -error / error.sum(1, keepdims=True)
        error[np.arange(len(words)), gold] += 1
        rows, where = np.unique(flat, return_inverse=True)
        gradient = np.stack([np.bincount(where, error[owner, c], len(rows)) for c in range(k)], axis=1) - 1e-3 * weights[rows]
        past[rows] += gradient**2
        weights[rows] += 0.2 * gradient / np.sqrt(past[rows])
        later = np.ones(len(words), bool)
        later[np.cumsum(sizes) - sizes] = False
        later = np.flatnonzero(later)
        joint = forward[later - 1][:, :, None] * step * (emissions[later] * backward[later])[:, None, :]
        gradient = -(joint / joint.sum((1, 2), keepdims=True)).sum(0) - 1e-2 * transitions
        np.add.at(gradient, (gold[later - 1], gold[later]), 1)
        past_transitions += gradient**2
        transitions += 0.2 * gradient / np.sqrt(past_transitions)
    return LanguageChain(languages, index, weights, transitions)


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", max_docs: int = MAX_TRAINING_DOCS
) -> LanguageChain | None:
    """Fit on the whole texts of at most ``max_docs`` documents with a language, chosen by a hash of their id."""
    known = docs.where(F.col(lang).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    chosen = known.select(F.col("id").alias("chosen")).orderBy(F.xxhash64("chosen"), "chosen").limit(max_docs)
    rows = known.join(F.broadcast(chosen), F.col("id") == F.col("chosen"), "left_semi")
    return fit_chain([tuple(r) for r in rows.select("text", "lang").collect()])


_chains: dict[str, LanguageChain | None] = {}


def identify_language(docs: DataFrame, chain: LanguageChain | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of ``lang``, ``score`` and ``shares`` (language to share of words) to a column ``into``.

    ``score`` is the mean probability of ``lang`` over the words. A null text, one without letters,
    and every text if nothing was learned, is UNKNOWN with score 0. A column named ``into`` is
    replaced; others and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((uuid4().hex, chain))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))])

    @F.arrow_udf("struct<lang: string, score: double, shares: map<string, double>>")
    def identify(texts: pa.Array) -> pa.Array:
        key, learned = shared.value
        if key not in _chains:  # one per Python worker, so that its known words outlive a task
            _chains.clear()
            _chains[key] = learned
        learned = _chains[key]
        out = []
        for start in range(0, len(texts), 2000):
            words = [words_of(t.as_py()) for t in texts.slice(start, 2000)]
            for p in learned.label(words) if learned else [()] * len(words):
                if not len(p):
                    out.append({"lang": UNKNOWN, "score": 0.0, "shares": []})
                    continue
                mean = p.mean(0)
                shares = np.bincount(p.argmax(1), minlength=len(mean)) / len(p)
                shares = [(x, float(s)) for x, s in zip(learned.languages, shares, strict=True) if s]
                best = int(mean.argmax())
                out.append({"lang": learned.languages[best], "score": float(min(1.0, mean[best])), "shares": shares})
        return pa.array(out, kind)

    return docs.withColumn(into, identify(F.col(text)))
