"""CSV exports of the raw tables become typed tables with the same rows in the same order."""

from __future__ import annotations

import pytest
from matchwright.plans import jobs
from matchwright.sources.tables import RAW_TABLES, read_table


@pytest.fixture
def odd_lines(tmp_path):
    """A made-up export whose over-long lines end in empty fields, and one short line."""
    path = tmp_path / "odd.csv"
    path.write_text('Job.ID,Title\n1,"Cook, Senior"\n3,4,\n5\n7,"x\n,""y",\n8,9,,\n10,NA\n', encoding="utf-8")
    return str(path)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_several_files_stay_where_they_are(spark, tmp_path):
    spark.range(300).repartition(3).write.parquet(str(tmp_path / "jobs.parquet"))
    table = read_table(spark, str(tmp_path), "jobs", with_order=True)
    assert table.select("src_order").distinct().count() == 300
    # A list given to Spark would need Python workers.
    assert "hashpartitioning" not in plan_of(table) and "ExistingRDD" not in plan_of(table)
