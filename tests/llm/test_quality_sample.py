"""The rows a quality model is fitted on, and its fit when one text is copied very often."""

from __future__ import annotations

from matchwright.llm.quality_model import fit_quality_model, labelled_texts, score_quality

GOOD = "The boats came home late in the evening, number {} before all the others."
BAD = "### $$ click {} click || click ## $$"


def test_labelled_texts_are_bounded_and_keep_texts_in_place(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(300)] + [(None, "none", "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(0, 600)] + [(None, 1)], "doc_id long, label int")
    got = labelled_texts(docs, labels).collect()
    assert sorted((r.text, r.label) for r in got) == sorted((f"text {i}", i % 3) for i in range(300) if i % 3 < 2)
    few = labelled_texts(docs, labels, max_rows=50)
    assert 0 < few.count() <= 50
    assert "BroadcastHashJoin" in few._jdf.queryExecution().executedPlan().toString()


def test_copies_do_not_crowd_out_other_rows(spark):
    rows = [(GOOD.format(i), 1) for i in range(60)] + [(BAD.format(i), 0) for i in range(60)] + [(GOOD.format("one"), 1)] * 3000
    model = fit_quality_model(spark.createDataFrame(rows, "text string, label int"), max_rows=400)
    tests = spark.createDataFrame([(1, GOOD.format(999)), (2, BAD.format(999)), (3, ""), (4, None), (5, "w" * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(tests, model).collect()}
    assert got[1] > 0.5 > got[2] and all(0 <= s <= 1 for s in got.values()) and got[3] == got[4]


def test_without_rows_of_both_classes(spark):
    nothing = spark.createDataFrame([], "text string, label int")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert abs(score_quality(docs, fit_quality_model(nothing)).first().score - 0.5) < 1e-6
    assert score_quality(docs.limit(0), fit_quality_model(nothing)).count() == 0
