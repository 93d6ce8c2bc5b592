"""Cosines of pairs whose vectors stay out of the pair table."""

from __future__ import annotations

import pytest

from matchwright.operators.features import attach_similarity


def test_pairs_meet_their_vectors_in_blocks(spark):
    pairs = spark.createDataFrame([("a", "x", 1), ("a", "x", 0), ("a", "y", 1), ("b", "x", 1), ("c", "x", 1), ("a", "none", 1)],
                                  "applicant_id string, job_id string, label int")
    people = spark.createDataFrame([("a", [3.0, 4.0]), ("b", [0.0, 0.0])], "applicant_id string, embedding array<float>")
    jobs = spark.createDataFrame([("x", [4.0, 3.0]), ("y", [1.0, None])], "job_id string, embedding array<float>")
    got = attach_similarity(pairs, jobs, people)
    assert sorted((r.applicant_id, r.job_id, r.label, r.has_both_embeds, round(r.embedding_similarity, 12)) for r in got.collect()) == [
        ("a", "none", 1, 0, 0.0), ("a", "x", 0, 1, 0.96), ("a", "x", 1, 1, 0.96), ("a", "y", 1, 1, 0.0), ("b", "x", 1, 1, 0.0), ("c", "x", 1, 0, 0.0)]
    assert "Join" not in got.select("label", "embedding_similarity")._jdf.queryExecution().optimizedPlan().toString().split("FlatMapCoGroupsInArrow")[0]
    with pytest.raises(Exception, match="vector widths differ"):
        attach_similarity(pairs, spark.createDataFrame([("x", [1.0])], "job_id string, embedding array<float>"), people).collect()
