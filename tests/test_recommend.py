"""Recommendations from views: exact choice of the best unseen postings, and use on held-out views."""

from __future__ import annotations

import random

from matchwright.operators.recommend import best_unseen, recommend_most_viewed


def test_best_unseen_equals_all_products(spark):
    draw = random.Random(1)
    # Small whole numbers give many ties; applicant 0 has seen everything, applicant 1 all but three.
    people = {a: [float(draw.randrange(3)) for _ in range(2)] for a in range(25)}
    jobs = {10 * j: [float(draw.randrange(3)) for _ in range(2)] for j in range(60)}
    seen = {(a, j) for a in people for j in jobs if a == 0 or (a == 1 and j > 20) or draw.random() < 0.2 and a > 1}
    tables = (spark.createDataFrame(list(people.items()), "applicant_id long, v array<float>"),
              spark.createDataFrame(list(jobs.items()), "job_id long, v array<float>"),
              spark.createDataFrame(sorted(seen), "applicant_id long, job_id long"))
    want = []
    for a, v in people.items():
        scores = sorted((-sum(x * y for x, y in zip(v, w)), j) for j, w in jobs.items() if (a, j) not in seen)
        want += [(a, j, -s, rank) for rank, (s, j) in enumerate(scores[:4], 1)]
    for block in (4096, 7):
        assert sorted(tuple(r) for r in best_unseen(*tables, k=4, block_size=block).collect()) == sorted(want)


def test_most_viewed_leaves_out_what_was_seen(spark):
    seen = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (1, 6), (2, 6), (3, 7)], "applicant_id long, job_id long")
    got = {(r.applicant_id, r.rank): (r.job_id, r.score) for r in recommend_most_viewed(seen, 1).collect()}
    assert got == {(1, 1): (7, 1.0), (2, 1): (7, 1.0), (3, 1): (6, 2.0)}


def test_most_viewed_lists_need_no_scores_of_all_pairs(spark):
    draw = random.Random(2)
    seen = {(a, j) for a in range(30) for j in range(40) if a == 0 or draw.random() < (0.9 if a < 5 else 0.1)}
    viewers = {j: sum((a, j) in seen for a in range(30)) for j in range(40)}
    want = [(a, j, float(viewers[j]), rank) for a in {a for a, _ in seen}
            for rank, j in enumerate(sorted((j for j in viewers if (a, j) not in seen), key=lambda j: (-viewers[j], j))[:4], 1)]
    got = recommend_most_viewed(spark.createDataFrame(sorted(seen), "applicant_id long, job_id long"), 4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert "CoGroup" not in got._jdf.queryExecution().toString()
