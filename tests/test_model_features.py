"""The features that the match model reads, against the full feature table."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from matchwright.operators import features, labels
from matchwright.plans import jobs


def test_model_features_equal_the_feature_table(spark, data_dir, monkeypatch):
    monkeypatch.setattr(features, "LEAST_SIDE", 100)  # several blocks
    base = str(data_dir / "sf0.001")
    # Unknown ids, made up for the test, and pairs that are there twice.
    unknown = spark.createDataFrame([("-1", "-2", 0), ("-1", "-2", 0)], "applicant_id string, job_id string, label int")
    pairs = jobs.positives(spark, base).unionByName(unknown).persist()
    columns = [*labels.PAIR, "label", "row_key", "has_both_embeds", *features.FEATURE_ORDER]
    want = jobs.feature_rows(spark, base, pairs=pairs, keep_row_key=True).select(columns).persist()
    for few in (False, True):
        got = features.with_row_key(jobs.model_feature_rows(spark, base, pairs, few=few)).select(columns).persist()
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert want.where(F.col("location_match") == 1).count() > 0


def test_pairs_of_both_sources_are_shuffled_once(spark):
    views = spark.createDataFrame([(1, 1), (1, 1)], "applicant_id bigint, job_id bigint")
    interests = spark.createDataFrame([(1, "Nurse"), (2, "nurse ")], "applicant_id bigint, position_of_interest string")
    postings = spark.createDataFrame([(1, "nurse"), (2, "NURSE")], "job_id bigint, title string")
    out = labels.ground_truth_pairs(views, interests, postings)
    plan = out._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert len(re.findall(r"Exchange hashpartitioning\(applicant_id#\d+, job_id#\d+", plan)) == 1
    assert sorted(map(tuple, out.collect())) == [("1", "1", 1), ("1", "2", 1), ("2", "1", 1), ("2", "2", 1)]
