"""Token counts against the tokenizer itself, on made-up texts with odd white space and characters."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from matchwright.llm.token_counts import PreTokenLengths, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_tokenizer(spark, tokenizer):
    draw = random.Random(1)
    parts = ["a", "Word", "'s", "'", " ", "  ", "\n", "\t", "!", "42", "é", "ж", "字", " ", "　", "\x1c", "\x85", "՘", "<|endoftext|>", "’"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(20))) for _ in range(2000)]
    texts += [None, "", " " * 300_000, "\n" * 300_000 + "x", "a" * 200_000, "a1" * 100_000, "word " * 900_000]
    rows = [(i % 1990 or None, t, 1, "x") for i, t in enumerate(texts)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, token string").repartition(3)).collect()
    want = sorted((i or -1, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == want


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_full_cache_keeps_frequent_lengths(monkeypatch):
    monkeypatch.setattr("matchwright.llm.token_counts.HELD", 3)
    with open(PATH, encoding="utf-8") as file:
        lengths = PreTokenLengths(file.read(), {" the": 1})
    assert lengths.count("Over the hills and far away, over the sea.") == 11
    assert " the" in lengths and len(lengths) <= 4
