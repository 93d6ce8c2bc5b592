"""Hot postings, tied postings and viewer counts at their edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from matchwright.operators.features import feature_table
from matchwright.sources.tables import MissingColumnsError
from matchwright.sources.vectors import wide_to_vectors

JOBS = "job_id long, title string, position string, company string, industry string, city string, state_code string, job_description string, requirements string, src_order long"


@pytest.fixture
def low_skew_limits(spark):
    """Settings under which a small table's hot key already counts as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4096",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _hot_pairs(spark):
    """Pairs of which nine tenths name one posting, over several input partitions."""
    return spark.range(0, 20_000, 1, 8).select(
        F.col("id").alias("applicant_id"), F.when(F.col("id") % 10 > 0, 107).otherwise(F.col("id") % 97).cast("long").alias("job_id"))


def test_vectors_without_their_id_column_fail(spark):
    with pytest.raises(MissingColumnsError, match="job_id"):
        wide_to_vectors(spark.createDataFrame([(1.0, 0)], "dim_0 float, src_order long"), "job_id")
