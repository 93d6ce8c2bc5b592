"""Streaming restarts, upserts, sinks and approximate summaries.

Stream inputs are slices of the sf0.01 view table written as separate files,
to model arrivals; the small tables are invented for the tests.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from matchwright.plans import jobs


def split_views(spark, data_dir, folder, parts=3):
    """Write the view table as ``parts`` files in file order; returns their paths."""
    pdf = pd.read_parquet(data_dir / "sf0.01" / "job_views.parquet")
    size = -(-len(pdf) // parts)
    paths = []
    for i in range(parts):
        p = folder / f"views-{i:03d}.parquet"
        pdf.iloc[i * size:(i + 1) * size].to_parquet(p, index=False)
        paths.append(p)
    return pdf, paths


def test_postings_upsert_batches_and_rerun(spark, data_dir, tmp_path):
    base = data_dir / "sf0.01"
    once = jobs.job_postings_latest(spark, str(base), str(tmp_path / "once"))
    want = sorted(map(tuple, once.collect()))
    assert once.select("job_id").distinct().count() == once.count()
    # The same export applied again changes nothing.
    again = jobs.job_postings_latest(spark, str(base), str(tmp_path / "once"))
    assert sorted(map(tuple, again.collect())) == want
    # The export applied in two halves gives the same table.
    pdf = pd.read_parquet(base / "jobs.parquet")
    for i, part in enumerate([pdf.iloc[: len(pdf) // 2], pdf.iloc[len(pdf) // 2:]]):
        d = tmp_path / f"half{i}"
        d.mkdir()
        part.to_parquet(d / "jobs.parquet", index=False)
        halves = jobs.job_postings_latest(spark, str(d), str(tmp_path / "halves"))
    assert sorted(map(tuple, halves.collect())) == want
    # Applying the older half again changes nothing either.
    replayed = jobs.job_postings_latest(spark, str(tmp_path / "half0"), str(tmp_path / "halves"))
    assert sorted(map(tuple, replayed.collect())) == want


def test_csv_export_round_trip(spark, data_dir):
    base = str(data_dir / "sf0.01")
    back = jobs.csv_export(spark, base)
    src = spark.read.parquet(f"{base}/jobs.parquet")
    as_text = src.select(*[(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if c == "updated_at"
                            else F.col(c).cast("string")).alias(c) for c in src.columns])
    def norm(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.collect())
    assert norm(back) == norm(as_text)


def test_wide_sink_round_trip(spark, data_dir):
    base = str(data_dir / "sf0.01")
    long = jobs.wide_vector_sink(spark, base)
    vec = jobs.applicant_vectors(spark, base)
    exploded = vec.select("applicant_id", F.posexplode("embedding").alias("dim", "value"))
    assert long.exceptAll(exploded.select("applicant_id", F.col("dim").cast("int"), "value")).count() == 0
    assert long.count() == exploded.count()
