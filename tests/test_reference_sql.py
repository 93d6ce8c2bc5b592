"""Jobs compared with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from matchwright.plans import jobs
from matchwright.plans.reference_sql import  sql_text
from tests.frames import diff, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidate_feature_rows_match_reference_sql(spark, data_dir, folder):
    base = data_dir / folder if (data_dir / folder).exists() else data_dir.parent / folder
    if not base.exists():
        pytest.skip(f"no {folder} tables")
    pairs = spark.read.parquet(str(base / "candidate_pairs.parquet"))
    df = jobs.feature_rows(spark, str(base), pairs=pairs)
    cols, expected = rows_of_sql(duck(base), sql_text("candidate_feature_rows_ordered.sql"))
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
