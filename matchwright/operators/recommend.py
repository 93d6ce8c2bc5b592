"""Recommendations learned from views alone, by factorising the table of applicants and viewed postings."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchwright.operators.ranking import CELLS, LEAST_BLOCK, best_products
from matchwright.operators.sampling import dense_index

# The block kernel runs in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def numbered(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers from 0 for the applicants and for the postings of ``pairs``, as the factorisation needs them."""
    return tuple(dense_index(pairs, name, "id").withColumn("id", F.col("id").cast("int")) for name in ("applicant_id", "job_id"))


def fit_views(pairs: DataFrame, applicants: DataFrame, postings: DataFrame, rank: int = 16, seed: int = 42) -> ALSModel:
    """Factorise the distinct viewed ``pairs`` by alternating least squares for implicit feedback."""
    rows = (pairs.join(applicants.withColumnRenamed("id", "applicant"), "applicant_id")
            .join(postings.withColumnRenamed("id", "posting"), "job_id").select("applicant", "posting", F.lit(1.0).alias("viewed")))
    return ALS(rank=rank, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="applicant", itemCol="posting",
               ratingCol="viewed", seed=seed).fit(rows)


def _best_in_block(k: int):
    """(applicants with what they saw of a block, postings of the block): the k best unseen postings of each applicant."""
    def fn(applicants: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        if applicants.empty or postings.empty:
            return pd.DataFrame({"applicant_id": [], "job_id": [], "score": []})
        postings = postings.sort_values("job_id")
        jobs = postings["job_id"].to_numpy()
        left_out = [None if seen is None else np.searchsorted(jobs, seen) for seen in applicants["seen"]]
        rows, columns, scores = best_products(np.stack(applicants["v"]).astype(np.float64), np.stack(postings["v"]).astype(np.float64),
                                              k, left_out)
        return pd.DataFrame({"applicant_id": applicants["applicant_id"].to_numpy()[rows], "job_id": jobs[columns], "score": scores})
    return fn


def best_unseen(applicants: DataFrame, postings: DataFrame, seen: DataFrame, k: int = 10, block_size: int = 65536) -> DataFrame:
    """For each applicant the ``k`` postings with the greatest product of vectors, without those in ``seen``.

    ``applicants`` and ``postings`` have an id and a vector ``v``; ``seen`` has
    distinct pairs of known ids.  Blocks of both sides meet as matrix products, and
    each block gets only the part of an applicant's views that lies in it, so
    memory is bounded by ``block_size`` however much an applicant has seen.  Ties
    go to the smaller ``job_id``.
    """
    sizes = applicants.count(), postings.count()
    block_size = min(block_size, max(LEAST_BLOCK, math.sqrt(sizes[0] * sizes[1] / CELLS)))
    chunks, blocks = (max(1, math.ceil(n / block_size)) for n in sizes)
    cell = ["chunk", "block"]

    def part(column: str, n: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    known = seen.groupBy("applicant_id", part("job_id", blocks).alias("block")).agg(F.collect_list("job_id").alias("seen"))
    left = (applicants.select("applicant_id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .join(known, ["applicant_id", "block"], "left").withColumn("chunk", part("applicant_id", chunks)))
    right = (postings.select("job_id", "v", part("job_id", blocks).alias("block"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    found = (left.groupBy(*cell).cogroup(right.groupBy(*cell))
             .applyInPandas(_best_in_block(k), "applicant_id bigint, job_id bigint, score double"))
    order = Window.partitionBy("applicant_id").orderBy(F.desc("score"), "job_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_by_views(pairs: DataFrame, model: ALSModel, applicants: DataFrame, postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postings that each applicant of ``pairs`` is likeliest to view next, by a model fitted to these pairs."""
    return best_unseen(applicants.join(model.userFactors.withColumnRenamed("features", "v"), "id"),
                       postings.join(model.itemFactors.withColumnRenamed("features", "v"), "id"), pairs, k)


def recommend_most_viewed(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` postings with most viewers that each applicant hasn't viewed: what a model has to beat.

    An applicant's list ends at most as many places down the common order as they
    have viewed postings above its end, so only those places are looked at.
    """
    longest = pairs.groupBy("applicant_id").count().agg(F.max("count")).first()[0] or 0
    top = pairs.groupBy("job_id").agg(F.count(F.lit(1)).cast("double").alias("score")).orderBy(F.desc("score"), "job_id").limit(longest + k)
    top = top.withColumn("place", F.row_number().over(Window.orderBy(F.desc("score"), "job_id"))).persist()
    order = Window.partitionBy("applicant_id").orderBy("place")
    seen = pairs.join(top, "job_id").select("applicant_id", "place")
    # Viewed postings with fewer than k others above them; the list reaches one place further for each.
    passed = (seen.withColumn("above", F.col("place") - F.row_number().over(order)).where(F.col("above") < k)
              .groupBy("applicant_id").agg(F.count(F.lit(1)).alias("passed")))
    places = (pairs.select("applicant_id").distinct().join(passed, "applicant_id", "left")
              .withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("passed", F.lit(0)).cast("int")))))
    return (places.join(seen, ["applicant_id", "place"], "left_anti").join(top, "place")
            .withColumn("rank", F.row_number().over(order)).select("applicant_id", "job_id", "score", "rank"))
