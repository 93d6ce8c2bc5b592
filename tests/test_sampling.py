"""Sampler invariants: exact sizes, distinctness, exclusions, seeds, partitioning.

Small pools here are invented for the tests; the larger checks use the
sf0.01 tables.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from matchwright.operators import labels, sampling
from matchwright.plans import jobs


def ids(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], f"{name} bigint")


def test_global_negatives_empty_when_nothing_eligible(spark):
    pos = spark.createDataFrame([("1", "1", 1)], "applicant_id string, job_id string, label int")
    out = sampling.negatives_global(pos, ids(spark, "applicant_id", [1]), ids(spark, "job_id", [1]))
    assert out.count() == 0


def test_global_negatives_dense_space_takes_everything_eligible(spark):
    pos = spark.createDataFrame([("1", "1", 1), ("2", "2", 1)], "applicant_id string, job_id string, label int")
    out = sampling.negatives_global(pos, ids(spark, "applicant_id", [1, 2, 2]), ids(spark, "job_id", [1, 2, 3]))
    got = sorted((r["applicant_id"], r["job_id"]) for r in out.collect())
    assert got == [("1", "2"), ("1", "3"), ("2", "1"), ("2", "3")]


def test_global_negatives_exact_distinct_and_disjoint(spark, data_dir):
    base = str(data_dir / "sf0.01")
    pos = jobs.positives(spark, base).persist()
    exp = spark.read.parquet(f"{base}/experience.parquet")
    jb = spark.read.parquet(f"{base}/jobs.parquet")
    neg = sampling.negatives_global(pos, exp, jb, 3, 42).persist()
    n_pos = pos.count()
    assert neg.count() == 3 * n_pos
    assert neg.select("applicant_id", "job_id").distinct().count() == 3 * n_pos
    assert neg.join(pos, labels.PAIR, "left_semi").count() == 0
    assert neg.join(exp.select(F.col("applicant_id").cast("string").alias("applicant_id")).distinct(),
                    "applicant_id", "left_anti").count() == 0
    again = sampling.negatives_global(pos.repartition(5), exp.repartition(3), jb.repartition(7), 3, 42)
    assert sorted(map(tuple, neg.select(*labels.PAIR).collect())) == sorted(map(tuple, again.select(*labels.PAIR).collect()))
    other = sampling.negatives_global(pos, exp, jb, 3, 7)
    assert sorted(map(tuple, other.select(*labels.PAIR).collect())) != sorted(map(tuple, neg.select(*labels.PAIR).collect()))


def test_global_negatives_are_not_shuffled(spark, monkeypatch):
    # Made-up pools over several cells, of which most pairs are wanted.
    monkeypatch.setattr(sampling, "SIDE", 20)
    pos = spark.createDataFrame([(str(i), str(i), 1) for i in range(40)], "applicant_id string, job_id string, label int")
    out = sampling.negatives_global(pos, ids(spark, "applicant_id", range(50)), ids(spark, "job_id", range(60)), wanted=2900)
    above = out._jdf.queryExecution().toString().split("== Physical Plan ==")[1].split("FlatMapGroupsInArrow")
    assert len(above) > 1 and "Exchange" not in above[0]
    rows = {(r["applicant_id"], r["job_id"]) for r in out.collect()}
    assert len(rows) == out.count() == 2900 and all(a != j or int(a) >= 40 for a, j in rows)


def test_per_applicant_negatives_example(spark):
    views = spark.createDataFrame([(1, 1), (1, 99)], "applicant_id bigint, job_id bigint")
    out = sampling.negatives_per_applicant(views, ids(spark, "job_id", [1, 2, 3]), k=5)
    assert sorted((r["applicant_id"], r["job_id"], r["label"]) for r in out.collect()) == [("1", "2", 0), ("1", "3", 0)]


def test_per_applicant_negatives_dense_and_sparse_viewers(spark):
    pool = list(range(1, 21))
    views = [(1, j) for j in range(1, 19)] + [(2, 5), (3, 1), (3, 2)] + [(4, j) for j in range(1, 21)]
    v = spark.createDataFrame(views, "applicant_id bigint, job_id bigint")
    out = sampling.negatives_per_applicant(v, ids(spark, "job_id", pool), k=5, seed=3).collect()
    by_app = {}
    for r in out:
        by_app.setdefault(r["applicant_id"], []).append(int(r["job_id"]))
    viewed = {}
    for a, j in views:
        viewed.setdefault(str(a), set()).add(j)
    assert len(by_app["1"]) == 2 and set(by_app["1"]) == {19, 20}
    assert len(by_app["2"]) == 5 and len(set(by_app["2"])) == 5
    assert len(by_app["3"]) == 5
    assert "4" not in by_app
    for a, js in by_app.items():
        assert not (set(js) & viewed[a])


def test_per_applicant_negatives_on_tables(spark, data_dir):
    base = str(data_dir / "sf0.01")
    out = jobs.negatives_per_applicant(spark, base).persist()
    views = spark.read.parquet(f"{base}/job_views.parquet")
    viewers = views.select("applicant_id").distinct().count()
    per = out.groupBy("applicant_id").count()
    assert per.count() == viewers
    assert per.where("count != 5").count() == 0
    assert out.select("applicant_id", "job_id").distinct().count() == out.count()
    seen = views.select(F.col("applicant_id").cast("string"), F.col("job_id").cast("string")).distinct()
    assert out.join(seen, ["applicant_id", "job_id"], "left_semi").count() == 0


def test_split_sizes_and_partition_independence(spark):
    df = spark.createDataFrame([(str(i), str(i % 3), 1) for i in range(11)], "applicant_id string, job_id string, label int")
    out = sampling.train_test_split(df, ["applicant_id", "job_id"], 0.2, 42)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 3}
    again = sampling.train_test_split(df.repartition(4), ["applicant_id", "job_id"], 0.2, 42)
    a = sorted((r["applicant_id"], r["split"]) for r in out.collect())
    b = sorted((r["applicant_id"], r["split"]) for r in again.collect())
    assert a == b


def test_split_can_be_read_again_at_little_cost(spark):
    out = sampling.train_test_split(spark.range(1000), ["id"], 0.2, 42)
    plan = out._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert "Exchange" not in plan and "Window" not in plan
    assert out.where("split = 'test'").count() == 200


def test_split_exact_size_on_tables(spark, data_dir):
    out = jobs.train_test_split(spark, str(data_dir / "sf0.01")).persist()
    n = out.count()
    assert out.where("split = 'test'").count() == -(-n * 2 // 10)


def test_smallest_k_matches_sort(spark):
    df = spark.range(5000).select(F.col("id"), F.xxhash64(F.col("id")).alias("key"))
    got = {r["id"] for r in sampling.smallest_k(df, ["key", "id"], 137).collect()}
    want = {r["id"] for r in df.orderBy("key", "id").limit(137).collect()}
    assert got == want


def test_dense_index_is_a_permutation(spark):
    df = spark.createDataFrame([(str(i % 700),) for i in range(2000)], "id string")
    idx = sorted(r["idx"] for r in sampling.dense_index(df, "id").collect())
    assert idx == list(range(700))


def test_global_negatives_spread_evenly(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    # Invented pools and positives: 200 applicants x 100 postings, 500 positive pairs.
    pos_pairs = {(int(a), int(j)) for a, j in zip(rng.integers(0, 200, 700), rng.integers(0, 100, 700))}
    pos_pairs = sorted(pos_pairs)[:500]
    pos = spark.createDataFrame([(str(a), str(j), 1) for a, j in pos_pairs], "applicant_id string, job_id string, label int")
    out = sampling.negatives_global(pos, ids(spark, "applicant_id", range(200)), ids(spark, "job_id", range(100)),
                                    3, 11).toPandas()
    assert len(out) == 1500 and not out.duplicated().any()
    eligible_per_job = {j: 200 - sum(1 for _, pj in pos_pairs if pj == j) for j in range(100)}
    total = sum(eligible_per_job.values())
    counts = out["job_id"].astype(int).value_counts().reindex(range(100), fill_value=0)
    expected = np.array([1500 * eligible_per_job[j] / total for j in range(100)])
    chi2 = float((((counts.to_numpy() - expected) ** 2) / expected).sum())
    # 99 degrees of freedom: a uniform draw stays far below 160 (p < 1e-4).
    assert chi2 < 160


def test_per_applicant_negatives_spread_evenly(spark):
    import numpy as np

    # Invented views: 400 applicants who all viewed postings 0-9 of a 40-posting pool.
    views = spark.createDataFrame([(a, j) for a in range(400) for j in range(10)], "applicant_id bigint, job_id bigint")
    out = sampling.negatives_per_applicant(views, ids(spark, "job_id", range(40)), k=5, seed=9).toPandas()
    assert len(out) == 2000
    counts = out["job_id"].astype(int).value_counts().reindex(range(10, 40), fill_value=0).to_numpy()
    assert out["job_id"].astype(int).min() >= 10
    expected = 2000 / 30
    chi2 = float(((counts - expected) ** 2 / expected).sum())
    # 29 degrees of freedom: a uniform draw stays far below 70 (p < 1e-4).
    assert chi2 < 70
