"""Feature drift against a count over all values, and its whole job on the test tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from matchwright.operators.drift import monthly_drift, monthly_value_counts

CUTOFF = dt.datetime(2024, 3, 1)


def test_drift_equals_a_count_over_all_values(spark):
    draw = random.Random(1)
    rows = [(dt.datetime(2024, draw.randrange(1, 6), draw.randrange(1, 28)), draw.choice([0.0, 1.0, draw.random()]), draw.randrange(9)) for _ in range(500)]
    rows = [(at, x + (at.month == 5), y) for at, x, y in rows] + [(CUTOFF, 0.1234564, 3), (CUTOFF, 0.1234561, 3)]
    table = spark.createDataFrame(rows, "at timestamp_ntz, x double, y int")
    cutoff = F.lit(str(CUTOFF)).cast("timestamp_ntz")
    got = {(r.month.month, r.feature): tuple(r)[2:] for r in monthly_drift(monthly_value_counts(table, ["x", "y"], "at", cutoff)).collect()}
    assert set(got) == {(m, f) for m in (3, 4, 5) for f in "xy"}
    for (month, feature), (n_base, n_month, distance) in got.items():
        at = 1 + "xy".index(feature)
        base = [round(r[at], 6) for r in rows if r[0] < CUTOFF]
        new = [round(r[at], 6) for r in rows if r[0] >= CUTOFF and r[0].month == month]
        want = max(abs(sum(v <= x for v in base) / len(base) - sum(v <= x for v in new) / len(new)) for x in base + new)
        assert (n_base, n_month) == (len(base), len(new)) and abs(distance - want) < 1e-12
    alone = monthly_drift(monthly_value_counts(table.where(F.col("at") >= cutoff), ["x"], "at", cutoff)).collect()
    assert len(alone) == 3 and all(r.baseline_rows == 0 and r.distance is None for r in alone)
    assert monthly_drift(monthly_value_counts(table.limit(0), ["x"], "at", cutoff)).count() == 0
