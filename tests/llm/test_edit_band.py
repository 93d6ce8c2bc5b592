"""The bit-parallel edit check against Spark's edit distance, on texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from matchwright.llm.line_dedup import within_edits


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_edit_check_equals_edit_distance(spark, edits):
    draw = random.Random(edits)
    rows = [("a", "b"), ("a", "a"), ("ab", "ba"), ("x" * 50_000, "x" * 49_999 + "y"), ("é😀" * 9, "é😀" * 9 + "é")]
    for _ in range(600):
        a = [draw.choice("ab😀é") for _ in range(draw.randrange(1, 14))]
        b = list(a)
        for _ in range(draw.randrange(7)):
            at = draw.randrange(len(b) + 1)
            b[at:at + draw.randrange(2)] = draw.choice(["", "a", "b", "é"])
        rows.append(("".join(a), "".join(b) or "a"))
    table = spark.createDataFrame(rows, "a string, b string").select("*", within_edits("a", "b", edits).alias("near"))
    wrong = table.where(F.col("near") != (F.when(F.length("a") < 1000, F.levenshtein("a", "b")).otherwise(1) <= edits))
    assert wrong.collect() == [] and table.where("near is null").count() == 0
    assert table.where("near").count() > 50
