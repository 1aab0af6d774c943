"""Small made-up documents with odd rows: nulls, empty and very long texts, ties and clashing columns."""

from __future__ import annotations

import random

PASSAGE = "the quick brown fox jumps over the lazy dog while nine grey owls watch from the old oak tree"
FOOTER = "All rights reserved by the Example Press"


def documents(spark, extra: str = "kept_text"):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeiorst") for _ in range(r.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    long_text = prose(30_000)
    rows = [
        (1, None), (2, ""), (3, "short"), (4, prose(60) + "\n" + FOOTER), (5, prose(60) + "\n  " + FOOTER.upper()),
        (6, prose(50) + "\n" + FOOTER + "\n" + FOOTER), (7, PASSAGE + " " + prose(40)), (8, prose(30) + " " + PASSAGE),
        (9, long_text), (10, long_text), (11, "é" * 300), (12, "x" * 5000), (13, "<|endoftext|> I'll  go\t\n 12½ 日本 語"),
    ]
    return spark.createDataFrame([(i, t, "own") for i, t in rows], f"doc_id bigint, text string, {extra} string")
