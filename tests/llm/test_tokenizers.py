"""SentencePiece spans and token alignment against the libraries themselves and brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from fleetpay.llm.pieces import byte_letters
from fleetpay.llm.sentence_pieces import MODEL_FILE, Normalizer, PieceEncoder, decode_pieces, encode_pieces
from fleetpay.llm.token_alignment import BYTE_LEVEL_FILE, Aligner, align_tokens, count_links, score_links
from tests.llm.rows import documents

ODD = [
    " a", "  a  b ", "héllo 𝒳日本 ½", "a▁b", "x \n y\t z", "<|endoftext|> <s> </s>", "\x00 \x1c a", "\xa0 a \xa0b",
    "日 本 語", " ", "\n", "a \n", "é ffi ①", "the house the house the",
]


@pytest.fixture(scope="module")
def docs(spark):
    odd = spark.createDataFrame([(100 + i, t, None) for i, t in enumerate(ODD)], "doc_id bigint, text string, pieces string")
    return documents(spark, extra="pieces").unionByName(odd)  # the column that the results are named for is taken


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("options", [{}, {"add_dummy_prefix": False}, {"remove_extra_whitespaces": False}])
def test_normalising_equals_the_library_with_every_offset(rule, options):
    library = SentencePieceNormalizer(rule_name=rule, **options)
    model = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    normalize, r = Normalizer(model.normalizer_spec), random.Random(1)
    letters = ["a", "b", " ", "  ", "①", "Ａ", "ﷺ", "é", "́", "\t", "\n", "日", "𝒳", "ｶﾞ", "　", "¨", "▁", "\x00", "ᄀ", "ᅡ"]
    for _ in range(500):
        text = "".join(r.choices(letters, k=r.randint(0, 12)))
        expected, places = library.normalize(text, with_offsets=True)
        written, origin = normalize(text.encode())
        assert written.decode() == expected
        if expected:  # the library counts characters, we count bytes
            starts = np.cumsum([0] + [len(c.encode()) for c in expected])
            assert [len(text.encode()[:b].decode()) for b in origin[starts]] == places


def test_pieces_equal_the_library_and_lead_back_to_the_text(docs):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    got = decode_pieces(encode_pieces(docs).select("doc_id", "text", "pieces.*")).collect()
    assert len(got) == docs.count()
    for r in got:
        text = r.text or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True) and r.decoded == library.decode(ids)
        assert r.bounds[0] == 0 and r.bounds[-1] == len(text.encode()) and r.bounds == sorted(r.bounds)
        spans = zip(r.bounds[1:-2], r.bounds[2:-1])
        for piece, span in zip(library.encode(text, return_type="proto").pieces, spans, strict=True):
            assert span == (piece.begin, piece.end) or library.is_byte(piece.id) and span[1] - span[0] == 1
    assert encode_pieces(docs.limit(0)).count() == 0


def test_a_model_that_changes_characters_keeps_their_places():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    other = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(other).normalizer_spec)
    encoder = PieceEncoder(model.SerializeToString())
    text = "  ＴＨＥ  house ㎞ "
    [(ids, bounds)] = encoder.encode([text])
    words = [(encoder.library.id_to_piece(int(i)), text.encode()[a:b].decode()) for i, a, b in zip(ids, bounds, bounds[1:])]
    assert "".join(p for p, _ in words[1:-1]) == "▁THE▁house▁km"
    assert ("▁house", "  house") in words and words[-2] == ("▁km", " ㎞")


def _brute(a: Tokenizer, b: SentencePieceProcessor, text: str):
    """Ids of both vocabularies and the groups between common ends, from whole texts; None without tokens."""
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    of_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]]
    of_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
    if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
        return None
    ends = [np.cumsum([len(t) for t in tokens]) for tokens in (of_a, of_b)]
    cuts = np.intersect1d(*ends)
    parts = [np.split(np.array(i), np.searchsorted(e, cuts[:-1], "right")) for i, e in zip(ids, ends)]
    return len(ids[0]), len(ids[1]), [(x.tolist(), y.tolist()) for x, y in zip(*parts, strict=True)]


def test_alignment_equals_brute_force(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, MODEL_FILE))
    expected = {r.doc_id: _brute(a, b, r.text or "") for r in docs.collect()}
    counts = Counter((x[-1], y[-1]) for e in expected.values() if e for x, y in e[2])
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))

    aligned = align_tokens(docs).select("doc_id", "alignment.*")
    assert {(r.a, r.b): r.n for r in count_links(aligned).collect()} == counts
    got = score_links(aligned, count_links(aligned)).collect()
    assert len(got) == len(expected) and sum(r.n_a == 0 for r in got) >= 3
    for r in got:
        if expected[r.doc_id] is None:
            assert (r.n_a, r.n_b, r.groups, r.links, *r.scores) == (0, 0, "", b"", 0, 0)
            continue
        n_a, n_b, groups = expected[r.doc_id]
        links = [(x[-1], y[-1]) for x, y in groups]
        assert (r.n_a, r.n_b) == (n_a, n_b)
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert np.frombuffer(r.links, "<u4").reshape(-1, 2).tolist() == [list(p) for p in links]
        assert r.scores.count_sum == sum(counts[p] for p in links)
        assert r.scores.n_best == sum(counts[p] == highest[p[1]] for p in links)


def test_words_are_aligned_once_and_many_at_a_time():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, MODEL_FILE), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    learn, asked = aligner.table.learn, []
    aligner.table.learn = lambda words: asked.append(words.to_pylist()) or learn(words)
    texts = [f"the house {i % 50}" for i in range(1000)]
    for _ in range(2):
        found = [r for part in aligner.align(pa.array(texts)) for r in part.to_pylist()]
        assert len(found) == 1000 and found[:50] * 20 == found
    assert len(asked) == 1 and sorted(asked[0]) == sorted({b" the", b" house", *(b" %d" % i for i in range(50))})


def test_nothing_to_align(docs):
    none = align_tokens(docs.where(F.col("text").isNull())).select("doc_id", "alignment.*")
    assert score_links(none, count_links(none)).first().scores.count_sum == 0
    assert score_links(none.limit(0), count_links(none.limit(0))).count() == 0
