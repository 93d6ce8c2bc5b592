"""No row is lost: positions over many partitions, very late views, and near-dates that are no dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchwright.functions.dates import _DATE_SHAPE


def test_a_date_with_a_line_break_is_none(spark):
    rows = spark.createDataFrame([("2000-01-01",), ("2000-01-01\n",)], "d string")
    assert [r[0] for r in rows.select(F.col("d").rlike(_DATE_SHAPE)).collect()] == [True, False]
