"""Seeded, exact-size sampling without a global sort or a single partition.

Every random choice is a hash of (seed, key), so the same seed and input give
the same rows however the input is partitioned.  Two building blocks:

* ``smallest_k`` keeps the k rows with the smallest key exactly.  Rows are
  bucketed by the high bits of the key; a bounded table of bucket counts (at
  most 2**16 rows, broadcast) tells which buckets are wholly in, and only the
  one cut bucket is ranked.
* ``dense_index`` numbers distinct ids 0..n-1 the same way, so a drawn
  integer can be turned back into an id by an equi-join.

Negatives for all pairs are drawn cell by cell, each where its ids are; those per
applicant by hashing draw numbers to postings.  Neither enumerates the applicant x
posting space unless most of it is asked for.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchwright.functions.text import id_text
from matchwright.operators.labels import PAIR

BUCKET_BITS = 16

#: Negatives that one task draws at a time, and the most ids that either side of their pairs has.
PAIRS_PER_CELL, SIDE = 1_000_000, 262_144

# Negatives are drawn in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(key: Column | str, bits: int = BUCKET_BITS) -> Column:
    """High bits of a signed 64-bit key; monotone in the key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftright(key, 64 - bits)


def _bucket_offsets(df: DataFrame, bucket: str) -> DataFrame:
    """Per bucket: row count, rows in lower buckets and the total (bounded table)."""
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("_before", F.sum("_cnt").over(w) - F.col("_cnt"))
                  .withColumn("_total", F.sum("_cnt").over(Window.partitionBy())))


def smallest_k(df: DataFrame, order_cols: list[str], k: int | Column,
               bucket_col: Column | None = None) -> DataFrame:
    """Rows with the k smallest ``order_cols`` (lexicographic), exactly.

    ``bucket_col`` must be monotone in the ordering; the default takes the high
    bits of the first order column, which suits uniform 64-bit hashes.  ``k``
    may be a Column over ``_total`` (the row count), e.g. a fraction of it.
    """
    bucket = hash_bucket(order_cols[0]) if bucket_col is None else bucket_col
    b = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(b, "_bucket")
    kk = k if isinstance(k, Column) else F.lit(int(k))
    offsets = offsets.withColumn("_k", kk.cast("bigint"))
    j = b.join(F.broadcast(offsets), "_bucket")
    whole = j.where(F.col("_before") + F.col("_cnt") <= F.col("_k"))
    cut = j.where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_cnt") > F.col("_k")))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    cut = cut.withColumn("_rank", rank).where(F.col("_before") + F.col("_rank") <= F.col("_k")).drop("_rank")
    return whole.unionByName(cut).drop("_bucket", "_cnt", "_before", "_total", "_k")


def flag_smallest_k(df: DataFrame, order_cols: list[str], k: int | Column, flag: str) -> DataFrame:
    """All rows, with boolean ``flag`` true on the k smallest (exact)."""
    b = df.withColumn("_bucket", hash_bucket(order_cols[0]))
    offsets = _bucket_offsets(b, "_bucket")
    kk = k if isinstance(k, Column) else F.lit(int(k))
    offsets = offsets.withColumn("_k", kk.cast("bigint"))
    j = b.join(F.broadcast(offsets), "_bucket")
    in_whole = F.col("_before") + F.col("_cnt") <= F.col("_k")
    is_cut = (F.col("_before") < F.col("_k")) & ~in_whole
    rest = j.where(~is_cut).withColumn(flag, in_whole)
    cut = j.where(is_cut)
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    cut = cut.withColumn(flag, F.col("_before") + rank <= F.col("_k"))
    return rest.unionByName(cut).drop("_bucket", "_cnt", "_before", "_total", "_k")


def dense_index(ids: DataFrame, id_col: str, index_col: str = "idx", seed: int = 0) -> DataFrame:
    """Number the distinct values of ``id_col`` 0..n-1 (order given by a hash).

    Each hash bucket is ranked separately (about n / 65536 rows each) and
    shifted by the count of lower buckets from a bounded, broadcast table.
    """
    d = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    d = d.withColumn("_key", seeded_hash(seed, id_col)).withColumn("_bucket", hash_bucket("_key"))
    offsets = _bucket_offsets(d, "_bucket").select("_bucket", "_before")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", id_col))
    return (d.join(F.broadcast(offsets), "_bucket")
             .select(id_col, (F.col("_before") + rank - 1).cast("bigint").alias(index_col)))


def _draw_index(seed: int, tag: str, n: int, *cols) -> Column:
    return F.pmod(seeded_hash(seed, F.lit(tag), *cols), F.lit(int(n))).cast("bigint")


def _cell_sampler(seed: int, quotas: dict[tuple[int, int], int]):
    """A function that draws the negative pairs of one cell: as many as its quota, none of them positive."""
    def draw(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        chunk, block = (k.as_py() for k in key)
        wanted = quotas.get((chunk, block), 0)
        both = pc.and_(pc.is_valid(rows["applicant_id"]), pc.is_valid(rows["job_id"]))
        sides = []
        for name, other in (PAIR, PAIR[::-1]):
            ids = rows.filter(pc.is_null(rows[other]))[name].combine_chunks()
            sides.append(ids.take(pc.array_sort_indices(ids)))
        positives = rows.filter(both)
        width = len(sides[1])
        a, j = (pc.index_in(positives[name], value_set=ids).to_numpy().astype(np.int64) for name, ids in zip(PAIR, sides))
        taken = np.sort(a * width + j)
        eligible = len(sides[0]) * width - len(taken)
        # Distinct places among the eligible pairs; of a cell taken for the most part, those left out are drawn.
        rng = np.random.default_rng([seed & (2**63 - 1), chunk, block])
        fewer = min(wanted, eligible - wanted)
        places = np.empty(0, np.int64)
        while len(places) < fewer:
            places = np.unique(np.concatenate([places, rng.integers(0, eligible, int((fewer - len(places)) * 1.1) + 16)]))
        places = np.delete(places, rng.choice(len(places), len(places) - fewer, replace=False, shuffle=False))
        if fewer < wanted:
            places = np.delete(np.arange(eligible), places)
        # The place among eligible pairs becomes the place among all by adding the positives before it.
        codes = places + np.searchsorted(taken - np.arange(len(taken)), places, side="right")
        return pa.table({"applicant_id": sides[0].take(pa.array(codes // max(1, width))), "job_id": sides[1].take(pa.array(codes % max(1, width))),
                         "label": pa.array(np.zeros(len(codes), np.int32))})
    return draw


def negatives_global(positives: DataFrame, applicant_pool: DataFrame, job_pool: DataFrame,
                     neg_per_pos: int = 3, seed: int = 42, wanted: int | None = None) -> DataFrame:
    """Exactly min(neg_per_pos x |P|, E) distinct eligible pairs, label 0, or min(wanted, E) if ``wanted`` is given.

    ``applicant_pool``/``job_pool`` hold ``applicant_id``/``job_id`` (repeats
    allowed); ``positives`` holds pairs with ``label`` (only label 1 counts).
    Eligible pairs are pool pairs that are not positives; each is equally likely.

    Applicants are hashed into chunks and postings into blocks.  A cell, the pairs
    of a chunk and a block, gets its share of the negatives by its number of
    eligible pairs, rounded by chance.  It receives its ids and its positives and
    draws its negatives itself, so that these, which are far more than the ids, are
    never shuffled.
    """
    spark = positives.sparkSession
    pos = (positives.where(F.col("label") == 1)
                    .select(id_text("applicant_id").alias("applicant_id"), id_text("job_id").alias("job_id"))
                    .distinct())
    apps, jobs = (pool.select(id_text(name).alias(name)).where(F.col(name).isNotNull()).distinct().persist()
                  for pool, name in zip((applicant_pool, job_pool), PAIR))
    n_a, n_j, n_pos = _counts(apps, jobs, pos)
    most = neg_per_pos * n_pos if wanted is None else wanted
    if min(most, n_a, n_j) <= 0:
        return spark.createDataFrame([], "applicant_id string, job_id string, label int")

    # A cell has about PAIRS_PER_CELL negatives, and a part of either side at most SIDE ids.
    cells = min(most, n_a * n_j) / PAIRS_PER_CELL
    side = min(SIDE, max(1.0, math.sqrt(n_a * n_j / max(1.0, cells))))
    chunks, blocks = (math.ceil(n / side) for n in (n_a, n_j))
    chunk, block = (F.pmod(seeded_hash(seed, name), F.lit(n)).cast("int") for name, n in zip(PAIR, (chunks, blocks)))
    apps, jobs = apps.withColumn("chunk", chunk), jobs.withColumn("block", block)
    in_space = pos.join(apps, "applicant_id", "left_semi").join(jobs, "job_id", "left_semi").withColumns({"chunk": chunk, "block": block})
    sizes = [dict(side.groupBy(name).count().collect()) for side, name in ((apps, "chunk"), (jobs, "block"))]
    taken = {(r["chunk"], r["block"]): r["count"] for r in in_space.groupBy("chunk", "block").count().collect()}
    eligible = {(c, b): n * m - taken.get((c, b), 0) for c, n in sorted(sizes[0].items()) for b, m in sorted(sizes[1].items())}
    quotas = _shares(eligible, min(most, sum(eligible.values())), seed)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    nothing = F.lit(None).cast("string")
    rows = (apps.select("chunk", every(blocks).alias("block"), "applicant_id", nothing.alias("job_id"))
            .unionByName(jobs.select(every(chunks).alias("chunk"), "block", nothing.alias("applicant_id"), "job_id"))
            .unionByName(in_space.select("chunk", "block", *PAIR)))
    return rows.groupBy("chunk", "block").applyInArrow(_cell_sampler(seed, quotas), "applicant_id string, job_id string, label int")


def _shares(sizes: dict, total: int, seed: int) -> dict:
    """``total`` shared out in proportion to ``sizes``, none above its size; each share is rounded up or down by chance."""
    everything, before, shares = sum(sizes.values()), 0, {}
    start = int(np.random.default_rng(seed & (2**63 - 1)).integers(0, 2**62)) * everything >> 62
    for key, n in sizes.items():
        shares[key] = ((before + n) * total + start) // everything - (before * total + start) // everything if everything else 0
        before += n
    return shares


def _counts(*frames: DataFrame) -> list[int]:
    """Row counts of several frames in one Spark job."""
    parts = [f.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, f in enumerate(frames)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    got = dict((r["i"], r["n"]) for r in out.collect())
    return [int(got[i]) for i in range(len(frames))]


def negatives_per_applicant(views: DataFrame, job_pool: DataFrame, k: int = 5, seed: int = 42,
                            max_rounds: int = 20) -> DataFrame:
    """For each viewer, min(k, m) distinct never-viewed postings, label 0.

    m = postings in the pool the applicant never viewed (views of unknown
    postings are ignored).  No per-applicant lists are collected:

    * applicants who viewed at most half the pool draw posting indexes by hash
      of (seed, applicant, draw) and reject viewed ones; the first draws that
      give distinct unviewed postings are kept.  Those still short after a
      round get more draws.
    * applicants who viewed more than half the pool have fewer unviewed than
      viewed postings, so their unviewed postings are enumerated (in chunks,
      spread over tasks) and the k with the smallest hash are kept; the
      ``row_number`` filter is trimmed map-side before its shuffle.
    """
    spark = views.sparkSession
    jobs = dense_index(job_pool.select(id_text("job_id").alias("job_id")), "job_id", "j_idx", seed).persist()
    n_j = jobs.count()
    schema = "applicant_id string, job_id string, label int"
    viewed = (views.select(id_text("applicant_id").alias("applicant_id"), id_text("job_id").alias("job_id"))
                   .distinct())
    known = viewed.join(jobs.select("job_id"), "job_id", "left_semi")
    viewers = viewed.select("applicant_id").distinct()
    per_app = (viewers.join(known.groupBy("applicant_id").agg(F.count(F.lit(1)).alias("v")),
                            "applicant_id", "left")
                      .select("applicant_id", F.coalesce("v", F.lit(0)).alias("v"))
                      .withColumn("want", F.least(F.lit(k), F.lit(n_j) - F.col("v")))
                      .where(F.col("want") > 0))
    if n_j == 0:
        return spark.createDataFrame([], schema)
    per_app = per_app.persist()
    dense = per_app.where(F.col("v") * 2 > F.lit(n_j))
    sparse = per_app.where(F.col("v") * 2 <= F.lit(n_j))

    # Dense: enumerate unviewed postings, keep the k smallest hashes.
    n_chunks = max(1, math.ceil(n_j / 4096))
    grid = (dense.select("applicant_id", "want",
                         F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"))
                 .repartition("applicant_id", "_chunk")
                 .select("applicant_id", "want", F.explode(F.sequence(
                     F.col("_chunk") * 4096, F.least(F.lit(n_j), (F.col("_chunk") + 1) * 4096) - 1)).alias("j_idx"))
                 .join(jobs, "j_idx")
                 .join(known, PAIR, "left_anti")
                 .withColumn("_key", seeded_hash(seed, "applicant_id", "job_id")))
    rank = F.row_number().over(Window.partitionBy("applicant_id").orderBy("_key", "job_id"))
    dense_out = grid.withColumn("_r", rank).where(F.col("_r") <= F.col("want")).select(*PAIR)

    # Sparse: rejection draws, extended for applicants still short.  The first
    # round gives each applicant about 1.5x the draws its unviewed share needs.
    first = F.ceil(F.col("want") * F.lit(float(n_j)) / (F.lit(n_j) - F.col("v")) * 1.5) + 4
    chosen = None
    pending = sparse.select("applicant_id", "want", F.lit(0).cast("bigint").alias("start"),
                            first.cast("bigint").alias("n_draws"))
    for _ in range(max_rounds):
        cand = (pending.select("applicant_id", "want",
                               F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n_draws") - 1))
                               .alias("draw"))
                       .withColumn("j_idx", _draw_index(seed, "v", n_j, "applicant_id", "draw"))
                       .join(jobs, "j_idx")
                       .join(known, PAIR, "left_anti")
                       .select("applicant_id", "job_id", "want", "draw"))
        merged = cand if chosen is None else chosen.unionByName(cand)
        firsts = merged.groupBy("applicant_id", "job_id", "want").agg(F.min("draw").alias("draw")).persist()
        have = firsts.groupBy("applicant_id", "want").agg(F.count(F.lit(1)).alias("n"))
        short = (have.where(F.col("n") < F.col("want")).select("applicant_id")
                     .unionByName(pending.join(have, "applicant_id", "left_anti").select("applicant_id")))
        chosen = firsts
        if short.count() == 0:
            break
        # Those still short continue the same draw sequence with twice the draws.
        pending = (pending.join(short, "applicant_id", "left_semi")
                          .select("applicant_id", "want", (F.col("start") + F.col("n_draws")).alias("start"),
                                  (F.col("n_draws") * 2).alias("n_draws"))
                          .persist())
    else:
        raise RuntimeError("per-applicant sampling did not finish; raise max_rounds")
    rank = F.row_number().over(Window.partitionBy("applicant_id").orderBy("draw"))
    sparse_out = chosen.withColumn("_r", rank).where(F.col("_r") <= F.col("want")).select(*PAIR)
    return dense_out.unionByName(sparse_out).select(*PAIR, F.lit(0).cast("int").alias("label"))


def train_test_split(df: DataFrame, key_cols: list[str], test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction x n) rows 'test', the rest 'train'.

    Rows are ranked by a seeded hash of their (unique) key, so every subset of
    that size is equally likely and repartitioning the input changes nothing.  The
    last test row is looked up at once.  Comparing with it costs little, so that
    the result can be read repeatedly without being kept.
    """
    key = seeded_hash(seed, *key_cols)
    order = ["_key", *key_cols]
    keyed = df.select(key.alias("_key"), *key_cols).withColumn("_bucket", hash_bucket("_key"))
    k = F.ceil(F.col("_total").cast("decimal(38,0)") * F.lit(Decimal(str(test_fraction)))).cast("bigint")
    cut = (_bucket_offsets(keyed, "_bucket").withColumn("_k", k)
           .where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_cnt") >= F.col("_k"))).first())
    if cut is None:
        return df.withColumn("split", F.lit("train"))
    last = (keyed.where(F.col("_bucket") == cut["_bucket"]).select(*order).orderBy(*order)
            .limit(cut["_k"] - cut["_before"]).agg(F.max(F.struct(*order)).alias("last")).first()["last"])
    bound = F.struct(*[F.lit(value).cast(keyed.schema[name].dataType).alias(name) for name, value in zip(order, last)])
    is_test = F.struct(key.alias("_key"), *key_cols) <= bound
    return df.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
