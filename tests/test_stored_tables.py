"""Stored tables: small updates, erasure without traces, and jobs that stop half way."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchwright.plans import jobs


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(path):
    return {str(f): f.stat().st_mtime_ns for f in path.rglob("*.parquet")}


def largest(rows):
    return rows.groupBy("id").agg(F.max("n").alias("n"))


def test_applicants_are_erased_from_all_tables(spark, data_dir, tmp_path):
    base, root = str(data_dir / "sf0.001"), str(tmp_path / "stored")
    jobs.store_applicant_tables(spark, base, root)
    asked = spark.read.parquet(f"{base}/job_views.parquet").select("applicant_id").where("applicant_id % 5 = 0")
    first = {r.table_name: tuple(r)[1:] for r in jobs.applicant_erasure(spark, root, asked).collect()}
    ids = {r[0] for r in asked.collect()}
    for name in jobs.APPLICANT_TABLES:
        table = pd.read_parquet(data_dir / "sf0.001" / f"{name}.parquet")
        gone = int(table.applicant_id.astype(str).str.strip().isin(map(str, ids)).sum())
        assert first[name] == (len(table), gone, len(table) - gone) and (gone or name == "candidate_pairs")
    assert all(r.rows_removed == 0 for r in jobs.applicant_erasure(spark, root, asked).collect())
