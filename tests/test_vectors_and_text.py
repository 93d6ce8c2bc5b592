"""Encoders, vector tables and encoder input text."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from matchwright.plans import jobs


def test_embedding_input_text_counts(spark, data_dir):
    base = str(data_dir / "sf0.01")
    t = jobs.embedding_input_text(spark, base)
    n_jobs = spark.read.parquet(f"{base}/jobs.parquet").count()
    n_apps = spark.read.parquet(f"{base}/experience.parquet").select("applicant_id").distinct().count()
    counts = {r["entity"]: r["count"] for r in t.groupBy("entity").count().collect()}
    assert counts == {"job": n_jobs, "applicant": n_apps}


def test_labeled_pairs_by_views_shape(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.01")
    wide = jobs.labeled_pairs_by_views(spark, base, out_root=str(tmp_path / "lbv"))
    pairs = wide.select("applicant_id", "job_id", "label").distinct()
    views = spark.read.parquet(f"{base}/job_views.parquet")
    n_pos = views.select("applicant_id", "job_id").distinct().count()
    assert pairs.where("label = 1").count() == n_pos
    assert pairs.where("label = 0").groupBy("applicant_id").count().where("count > 5").count() == 0
    assert "unnamed_0" not in wide.columns and "job_text_city" in wide.columns
    assert spark.read.parquet(str(tmp_path / "lbv" / "input_profiles")).count() > 0


def test_latest_row_scoring_context(spark, data_dir):
    base = str(data_dir / "sf0.001")
    out = jobs.candidate_pair_scoring(spark, base, context="latest_row")
    assert out.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0
    assert out.count() == jobs.scoring_features_latest_row(spark, base).count()
