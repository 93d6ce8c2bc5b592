"""Stages of the corpus pipeline on documents whose ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import mixed_sources, one_of_each_group, without_repeated_lines

SCHEMA = "doc_id long, text string, source string, n_chars long"


def text(name):
    return " ".join(f"{name}{i}" for i in range(30))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", len(t)) for i, t in rows], SCHEMA)


def test_one_row_of_repeated_ones_and_all_without_id(spark):
    rows = [(7, text("x")), (7, text("x")), (7, text("x")), (3, text("x")), (5, text("e")), (5, text("e")), (None, text("b")), (None, text("c"))]
    got = one_of_each_group(spark, table(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(3, text("x")), (5, text("e")), (None, text("b")), (None, text("c"))])


def test_mix_takes_each_row_as_planned(spark):
    rows = [(1, text("a"))] * 4 + [(None, text("b")), (None, text("c"))]
    got = Counter(r.text for r in mixed_sources(spark, table(spark, rows), "").collect())
    assert got == {text("a"): 4, text("b"): 1, text("c"): 1}


def test_lines_go_only_where_they_repeat(spark):
    rows = [(1, text("a")), (None, text("a") + "\n" + text("b")), (None, text("c") + "\n" + text("d"))]
    got = {r.text for r in without_repeated_lines(spark, table(spark, rows), "").collect()}
    assert got == {text("a"), text("b"), text("c") + "\n" + text("d")}
