"""Point-in-time features and co-viewed postings on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from matchwright.operators.as_of import Total, known_by

START = dt.datetime(2024, 3, 1)


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


def test_totals_equal_a_look_back_from_every_moment(spark):
    draw = random.Random(1)
    facts = [(draw.choice([1, 1, 1, 2, None]), at(draw.choice([None, *range(90)])), draw.randrange(50)) for _ in range(300)]
    moments = [(i, draw.choice([1, 2, 3]), at(draw.randrange(-5, 100))) for i in range(200)]
    got = known_by(spark.createDataFrame(moments, "id int, k int, t timestamp_ntz"),
                   spark.createDataFrame(facts, "k int, made timestamp_ntz, v int"), "k", "t", F.col("made"),
                   {"n": Total("sum", F.lit(1)), "top": Total("max", F.col("v")), "all": Total("list", F.col("v"))}).collect()
    assert len(got) == len(moments)
    for r in got:
        known = [v for k, made, v in facts if k == r.k and made is not None and made <= r.t]
        assert (r.n, r.top, sorted(r.all)) == (len(known), max(known, default=None), sorted(known))


EXPERIENCE = ("applicant_id long, city string, state_code string, start_date string, end_date string, created_at timestamp_ntz, "
              "src_order long")
INTERESTS = "applicant_id long, position_of_interest string, created_at timestamp_ntz, src_order long"
JOBS = ("job_id long, title string, position string, industry string, job_description string, requirements string, "
        "updated_at timestamp_ntz, src_order long")


def history(spark, later=False):
    experience = [(1, "Lormoor", "LM", "2024-02-28 18:00:00", None, at(0), 0), (1, "NA", "XX", "2020-01-01", "2021-01-01", at(5), 1),
                  (1, "Elfield", None, "2024-03-03", "junk", at(1), 2), (1, "Never", "NV", "2001-01-01", None, None, 3)]
    interests = [(1, "Cook", at(2), 0), (1, "NA", at(0), 1), (1, "Baker", at(1), 2), (1, "Cook", at(3), 3)]
    jobs = [(7, "Cook in Elfield", None, None, "old", None, at(0), 0), (7, "Cook", None, None, "new", None, at(4), 1)]
    if later:
        experience += [(1, "Later", "LT", "1990-01-01", None, at(60), 9)]
        interests += [(1, "Later", at(60), 9)]
        jobs += [(7, "Later", None, None, None, None, at(60), 9)]
    return (spark.createDataFrame(experience, EXPERIENCE), spark.createDataFrame(interests, INTERESTS), spark.createDataFrame(jobs, JOBS))


def together(seen, k):
    viewers = {}
    for a, j in set(seen):
        viewers.setdefault(j, set()).add(a)
    rows = []
    for j in viewers:
        others = [(-len(viewers[j] & v) / len(viewers[j] | v), -len(viewers[j] & v), o) for o, v in viewers.items() if o != j and viewers[j] & v]
        rows += [(j, o, -n, -s, rank) for rank, (s, n, o) in enumerate(sorted(others)[:k], 1)]
    return sorted(rows)
