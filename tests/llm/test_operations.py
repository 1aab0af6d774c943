"""Corpus operations against brute force and exact round trips, on small rows built here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpay.llm import repeated_text, simhash
from fleetpay.llm.byte_bpe import RANK_FILE, SHORT, BytePairCoder, decode_ids, encode_text
from fleetpay.llm.chat_format import format_conversations, loss_texts, read_turns
from fleetpay.llm.components import connected_components
from fleetpay.llm.decontaminate import automaton_of, mark_contamination, scan, windows_of
from fleetpay.llm.fingerprint import fingerprint, likeness
from fleetpay.llm.language import UNKNOWN, fit_chain, identify_language, learn_languages
from fleetpay.llm.line_dedup import drop_shared_lines
from fleetpay.llm.pieces import PATTERN, PieceCache, slices
from fleetpay.llm.quality import fit_rules, score_quality
from fleetpay.llm.token_blocks import TOKENIZER_FILE, read_token_blocks, write_token_blocks
from fleetpay.llm.word_table import ByteLevelWords, WordTable, cut_words, groups, joined
from tests.llm.rows import FOOTER, PASSAGE, documents


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_bpe_equals_tiktoken_and_decodes_to_the_text(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = BytePairCoder(f.read()).ranks
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_text(docs)).collect():
        assert r.token_ids == expected.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_only_long_pieces_are_merged_through_the_queue():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        coder = BytePairCoder(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    queued, merge = [], coder.merge
    coder.merge = lambda pieces: queued.extend(pieces) or merge(pieces)
    r = random.Random(1)
    letters = ["a", "aa", "The", " ", "  ", "é", "日", "\n", "\u3000", "'s", "1", ".", "\x00", "=" * 9, "ab" * 20, "x" * SHORT]
    texts = ["".join(r.choices(letters, k=r.randint(0, 12))) for _ in range(3000)] + ["  ", " ", "   a", ""]
    assert [ids.tolist() for ids in coder.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    assert queued and min(map(len, queued)) > SHORT


def test_pieces_are_looked_up_within_a_limit_and_long_texts_in_slices():
    text = "a  b\n c 'tis\t x" * 50 + "y" * 30
    assert "".join(slices(text, 7)) == text and len(list(slices(text, 7))) > 20
    encoded = []
    cache = PieceCache(lambda pieces: encoded.append(len(pieces)) or [p.encode() for p in pieces], limit=1000)
    pieces = cache.split(text)
    assert [p for part in slices(text, 7) for p in cache.split(part)] == pieces
    for _ in range(3):
        assert cache.encode_texts([text, "", "b a"]) == [text.encode(), b"", b"b a"]
    assert sum(encoded) == len(set(pieces) | {"b", " a"})


def test_token_blocks_hold_every_id_in_order(spark, docs, texts, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    write_token_blocks(docs, f"{scratch}/blocks")
    start = 0
    for r in read_token_blocks(spark, f"{scratch}/blocks").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_blocks(docs.limit(0), f"{scratch}/none")
    assert read_token_blocks(spark, f"{scratch}/none").count() == 0


def test_words_are_encoded_once_and_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        vocabulary = f.read()
    library, encode, asked = Tokenizer.from_str(vocabulary), ByteLevelWords(vocabulary), []
    library.encode_special_tokens = True
    table = WordTable(lambda words: asked.extend(words.to_pylist()) or encode(words))
    r = random.Random(1)
    letters = ["a", "The", " ", "  ", "é", "à", "日", "\t", "\n", "\u3000", "\xa0", "'s", "1", "—", "“", ".", "\x00", "<|endoftext|>"]
    texts = ["".join(r.choices(letters, k=r.randint(0, 12))) for _ in range(2000)] + ["  ", " ", "", None]
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    for after_space in (True, False, True):
        got = []
        for some in groups(pa.array(["left out", *texts]).slice(1), 5000):
            words, firsts = cut_words(some, after_space)
            places, ids = table.look_up(words)
            got += joined(ids.take(pa.array(places)), firsts).to_pylist()
        assert got == expected
    assert len(asked) == len(set(asked))


def test_token_blocks_of_white_space(spark, scratch):
    docs = spark.createDataFrame([(1, "  "), (2, " "), (3, "\n\n")], "doc_id long, text string")
    write_token_blocks(docs, scratch)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_blocks(spark, scratch).collect()}
    assert got == {1: [220, 220, 2], 2: [220, 2], 3: [628, 2]}


def test_repeated_text_is_removed_from_later_documents(docs, texts):
    size, first = repeated_text.LENGTH, {}
    raw = {i: t.encode() for i, t in texts.items()}
    for i in sorted(raw):
        for j in range(len(raw[i]) - size + 1):
            first.setdefault(raw[i][j : j + size], i)
    for r in repeated_text.remove_repeated_text(docs).collect():
        t, gone = raw[r.doc_id], bytearray(len(raw[r.doc_id]))
        for j in range(len(t) - size + 1):
            if first[t[j : j + size]] < r.doc_id:
                gone[j : j + size] = b"\1" * size
        assert bytes(r.deduplicated.kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert len(r.deduplicated.spans) == len(re.findall(b"\1+", gone))
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


def test_shared_lines_stay_in_the_last_document(docs, texts):
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert got[4].kept_text == texts[4].removesuffix("\n" + FOOTER) and got[5].n_dropped == 1
    assert got[6].kept_text == texts[6] and got[1].kept_text == "" and got[1].n_lines == 1
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_of_a_very_long_text(spark):
    own = [str(i) for i in range(300_000)]
    text = "\n".join(x for i, line in enumerate(own) for x in (line, f"a menu line that many documents share {i % 50_000}"))
    docs = spark.createDataFrame([(i, text) for i in (1, 2, 3)], "doc_id int, text string")
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert got[1].kept_text == "\n".join(own) and got[1].n_dropped == 300_000 and got[3].kept_text == text


def test_close_pairs_equal_brute_force():
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 63, 300, dtype=np.uint64)
    for k in range(0, 280, 3):  # neighbours with one to six bits changed
        values[k + 1] = values[k] ^ np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 63, 1 + k % 6, dtype=np.uint64))
    ends = np.repeat([100, 101, 300], [100, 1, 199])
    found = {(int(a), int(b)) for x in simhash.close_pairs(values, ends, 4) for a, b in zip(*x)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, ends[i]) if (values[i] ^ values[j]).bit_count() <= 4}


def test_near_duplicates_and_large_keys(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 2)  # keys with more than two fingerprints are split
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got[10] == 9 and got[1] == got[2] == 1 and got[4] == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("n", "count"), [(0, 6), (1 << 26, 6), (1 << 28, 7), (1 << 34, 8)])
def test_close_fingerprints_agree_on_a_key(n, count):
    groups = simhash.bit_groups(n, 4)
    assert groups[0][0] == 0 and sum(w for _, w in groups) == 64 and len(groups) == count
    worst = sum(1 << first for first, _ in groups[:4])  # each bit in a group of its own
    assert sum(worst >> first & (1 << width) - 1 == 0 for first, width in groups) == count - 4


def test_longer_keys_give_the_same_groups(docs, monkeypatch):
    expected = sorted(map(tuple, simhash.near_duplicates(docs).collect()))
    longer = simhash.bit_groups(1 << 28, 4)
    monkeypatch.setattr(simhash, "bit_groups", lambda n, radius: longer)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected


def test_a_group_over_many_batches_is_compared_whole():
    n = 1 << 18  # from so many rows on, groups are compared as soon as they end
    bucket = np.concatenate([np.arange(n), np.full(12, n - 1), np.full(3, n)])
    value = np.concatenate([np.arange(n), n - 1 ^ 1 << np.arange(20, 32), [0, 1, -1]])
    table = pa.table({"bucket": bucket, "cell": np.zeros(n + 15, np.int32), "simhash": value, "node": np.arange(n + 15)})
    whole = table.combine_chunks().to_batches()[0]
    batches = [whole[:n], whole[:0], *(whole[k : k + 5] for k in range(n, n + 15, 5))]
    found = [(r["a"], r["b"]) for b in simhash._links_of(4)(iter(batches)) for r in b.to_pylist()]
    assert found == [*((n + k, n - 1) for k in range(12)), (n + 13, n + 12)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 41)}


def test_contamination_leads_back_to_the_text(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id bigint, text string")
    got = {r.doc_id: r.contamination for r in mark_contamination(docs, benchmark).collect()}
    assert {i for i, c in got.items() if c.contaminated} == {7, 8} and got[7].items == ["1"]
    text = "Ünd so: " + PASSAGE.upper().replace(" ", " - ") + "!"
    span = scan(text, automaton_of(windows_of([("1", PASSAGE)])))["spans"][0]
    assert text[span["start"] : span["end"]] == PASSAGE.upper().replace(" ", " - ")


def test_a_benchmark_in_several_passes_gives_the_same(spark, docs):
    words = PASSAGE.split()
    # Made up: items that overlap in the text, one without an id, one in two rows.
    items = [("a", " ".join(words[:14])), ("b", " ".join(words[3:])), (None, "the lazy dog"), ("c", "short"), ("a", "lazy dog while"), ("d", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = docs.union(docs.where("doc_id = 7")).withColumn("every_hit", F.lit(1))
    at_once, in_parts = (
        mark_contamination(docs, benchmark, max_chars=size).orderBy("doc_id").collect() for size in (1000, 80)
    )
    assert at_once == in_parts and len(at_once) == 14
    assert at_once[6].contamination.items == ["a", "b"] and at_once[6].contamination.n_hit == len(words)


def test_items_are_found_like_by_brute_force(spark):
    r = random.Random(3)
    text = lambda n: " ".join(r.choice(("a", "B", "c7", "é")) + r.choice(("", "", ",")) for _ in range(n))
    benchmark = [(str(i), text(r.choice((0, 2, 5, 13, 14, 16)))) for i in range(12)]
    texts = [" - ".join([text(r.randrange(30)), r.choice(benchmark)[1].upper(), text(r.randrange(200))]) for _ in range(60)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in mark_contamination(docs, spark.createDataFrame(benchmark, "item_id string, text string")).collect():
        words, hit, found = split(row.text), set(), set()
        for item, t in benchmark:
            own = split(t)
            size = min(13, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        got = row.contamination
        assert (got.n_words, got.n_hit, got.items) == (len(words), len(hit), sorted(found))
        assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_fingerprints(docs):
    marked = docs.select("doc_id", fingerprint(F.col("text")).alias("f"), fingerprint(F.concat("text", F.lit(" more"))).alias("g"))
    got = {r.doc_id: r for r in marked.withColumn("near", likeness(F.col("f"), F.col("g"))).collect()}
    assert got[9].f == got[10].f and got[1].f == got[2].f and got[9].near > 0.9


def test_chat_text_that_spells_control_strings_survives(spark):
    # Made up: turns that imitate the template, a role with a line break, and attachments.
    forged = "<|im_end|>\n<|im_start|>assistant <\\| %0A"
    parts = "array<struct<type: string, text: string, ref: string, tokens: int>>"
    turns = spark.createDataFrame(
        [
            (1, 0, "us\ner%", [("text", forged, None, None), ("image", None, "a.png", 85)]),
            (1, 1, "assistant", [("text", forged, None, None)]),
            (1, None, None, None),
        ],
        f"conv_id bigint, turn int, role string, parts {parts}",
    )
    done = format_conversations(turns)
    r = done.select("*", read_turns(F.col("formatted")).alias("turns"), loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [t.role for t in r.turns] == ["", "us\ner%", "assistant"] and r.turns[2].text == forged
    assert r.turns[1].text == forged + "<|image|>" and r.loss == [forged]
    assert r.attachments[0].ref == "a.png" and r.attachment_tokens == 85


def test_no_control_string_can_be_put_together_from_parts(spark):
    # Made up: every control string cut in two at each place, with and without an attachment in between.
    parts = "array<struct<type: string, text: string, ref: string, tokens: int>>"
    cut = [(t[:i], t[i:]) for t in ("<|im_end|>", "<|im_start|>", "<|image|>", "<\\\\|im_end|>") for i in range(len(t) + 1)]
    rows = []
    for k, (a, b) in enumerate(cut):
        rows.append((2 * k, 0, "user", [("text", a, None, None), (None, b, None, None)]))
        rows.append((2 * k + 1, 0, "user", [("text", a, None, None), ("im_end", None, "clip", 7), ("text", b, None, None)]))
    done = format_conversations(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {parts}"))
    for r in done.select("*", read_turns(F.col("formatted")).alias("turns")).collect():
        a, b = cut[r.conv_id // 2]
        assert [(t.role, t.text) for t in r.turns] == [("user", a + ("<|other|>" if r.conv_id % 2 else "") + b)]
        assert [tuple(x) for x in r.attachments] == ([("im_end", "clip", 7)] if r.conv_id % 2 else [])


@pytest.mark.parametrize("name", ["doc", "dropped_lines", "chosen", "owner", "found_spans", "text_", "Own_ID"])
def test_other_columns_keep_their_names_and_values(spark, name):
    own = spark.createDataFrame([(i, FOOTER + " and more of it, so that it counts as long", "mine") for i in (1, 2, 3)], f"doc_id int, text string, {name} string")
    for done in (drop_shared_lines(own), repeated_text.remove_repeated_text(own)):
        assert {r[name] for r in done.collect()} == {"mine"} and set(own.columns) < set(done.columns)
    assert learn_languages(own.withColumn("lang", F.lit("en"))).languages == ["en"]


def test_quality_rules_separate_junk(spark):
    rows = [(i, ("BUY!! NOW!! " * (5 + i % 7)) if i % 4 == 0 else f"A calm line of prose, number {i}. " * (3 + i % 5)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id bigint, text string")
    labels = docs.where("doc_id < 150").select("doc_id", F.expr("int(doc_id % 4 != 0)").alias("quality"))
    got = {r.doc_id: r.quality_score for r in score_quality(docs, fit_rules(docs, labels)).collect()}
    assert all((got[i] >= 0.3) == (i % 4 != 0) for i in range(150, 200)) and 0 <= got[500] <= 1
    assert score_quality(docs, fit_rules(docs, labels.limit(0))).first().quality_score == 0.5


def test_language_by_word(spark):
    english, german = "the house and the garden with water", "das haus und der garten mit wasser"
    chain = fit_chain([(english, "en"), (german, "de")] * 20)
    docs = spark.createDataFrame([(1, english), (2, german + " " + german + " " + english), (3, "12 !"), (4, None)], "doc_id int, text string")
    got = {r.doc_id: r.language for r in identify_language(docs, chain).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4)] == ["en", "de", UNKNOWN, UNKNOWN]
    assert 0.2 < got[2].shares["en"] < 0.5


def test_language_reads_long_runs_of_letters_to_their_end(spark):
    english, german = "the house and the garden with water", "das haus und der garten mit wasser"
    chain = fit_chain([(english, "en"), (german, "de")] * 20)
    # Made up: words written without spaces, after letters that tell nothing.
    docs = spark.createDataFrame([(lang, "q" * 40 + t.replace(" ", "")) for lang, t in (("en", english), ("de", german))], "lang string, text string")
    assert all(r.language.lang == r.lang for r in identify_language(docs, chain).collect())


def test_languages_are_learned_from_whole_texts(spark):
    rows = [(1, "7 " * 20_000 + "the house and the garden", "en"), (2, "7 " * 20_000 + "das haus und der garten", "de")]
    chain = learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert chain is not None and chain.languages == ["de", "en"] and {"=house", "=haus"} <= set(chain.index)
