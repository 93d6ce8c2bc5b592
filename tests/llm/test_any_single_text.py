"""No single text stops a job: made-up documents with very long runs and words."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchwright.llm.packing import load_encoder, packed_documents
from matchwright.llm.pii import surrogate_texts

LONG = {"spaces": " " * 2_000_000, "breaks": "one\n" + "\n" * 2_000_000 + "two", "name": "Mr. A" + "b" * 100_000 + " left",
        "letters": "a" * 1_000_000, "letters and digits": "a1" * 500_000, "address": "a." * 200_000 + "b@" + "c." * 200_000 + "de"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(LONG.values())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(6)


def test_long_white_space_is_encoded_like_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = load_encoder(file.read())
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    long = " \n" * 6000
    for text in (long, f"a{long}b", f"a {long}\nb", f"{long}<|endoftext|>{long}x<|endoftext|>", f"é{long}'s  {long}"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_takes_any_text(docs):
    got = packed_documents(docs).toPandas()
    assert set(got.doc_id) == set(range(len(LONG)))
    assert got[got.doc_id == 0].length.sum() == 2_000_001


def test_surrogates_take_any_text(docs):
    got = {r.doc_id: r.text for r in surrogate_texts(docs, "k").collect()}
    same = [i for i, kind in enumerate(LONG) if kind in ("spaces", "breaks", "letters")]
    assert all(got[i] == list(LONG.values())[i] for i in same)
    assert re.fullmatch(r"Mr\. [A-Z][a-z]{5,15} left", got[2])
    assert len(got[4]) == 1_000_000 and got[4] != LONG["letters and digits"] and np.unique(list(got[4][1::2])).size == 10


def test_pipeline_takes_any_text(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[0] == "doc_id"
    packed = corpus_pipeline.packed_sequences(spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len(LONG)
