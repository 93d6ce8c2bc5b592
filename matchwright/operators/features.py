"""Match features for applicant-job pairs.

Per entity work (vector norms, experience profile, interest text, posting
text) is computed once per id *before* it is joined to the pairs, so a pair
row only pays for a dot product and a few comparisons.  Vectors never travel
with pairs, which are far more numerous: a block of pairs meets the vectors of
its ids.  Everything else known of an applicant is joined to one table first, and
everything known of a posting to another.  The pairs then join each of them once:
adaptive execution can split a hot key in such a join, but not in several joins
on the key in a row.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchwright.functions.text import id_text, is_missing, job_full_text, missing_to_empty
from matchwright.functions.vectors import norm
from matchwright.operators.profiles import experience_profile, interest_text, latest_by_created_at
from matchwright.sources.tables import SRC_ORDER

FEATURE_ORDER = ["embedding_similarity", "location_match", "exp_years_total", "exp_recency_days"]

# The block kernel runs in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs are dealt to about this many blocks; a side of a block has at least and at most so many vectors.
#: Each vector is sent to all blocks of its row or column, so more blocks mean more copies.
BLOCKS, LEAST_SIDE, MOST_SIDE = 24, 4096, 98304

DEFAULT_YEARS = 0.0
DEFAULT_RECENCY_DAYS = 9999


def pair_ids(pairs: DataFrame) -> DataFrame:
    """Pairs with ids as decimal text; other columns kept."""
    return (pairs.withColumn("applicant_id", id_text("applicant_id"))
                 .withColumn("job_id", id_text("job_id")))


def _cosines(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """The pairs of a block with their cosine, 0 when a vector is missing or all zero, and whether both have a vector."""
    pairs = pairs.drop_columns(["chunk", "block"])
    places, matrices, norms, widths = [], [], [], []
    for side, name in enumerate(("applicant_id", "job_id")):
        rows = vectors.filter(pc.equal(vectors["side"], side)).combine_chunks()
        place = pc.index_in(pairs[name], value_set=rows["id"])
        places.append(pc.fill_null(place, -1).to_numpy())
        width = pc.list_value_length(rows["v"]).to_numpy()
        matrix = np.zeros((len(width), width.max(initial=0)), np.float32)
        matrix[np.arange(matrix.shape[1]) < width[:, None]] = pc.list_flatten(rows["v"]).to_numpy()
        matrices.append(matrix)
        norms.append(rows["norm"].to_numpy())
        widths.append(width)
    both = (places[0] >= 0) & (places[1] >= 0)
    rows = np.flatnonzero(both)
    a, j = (place[rows] for place in places)
    unequal = np.flatnonzero(widths[0][a] != widths[1][j])
    if len(unequal):
        raise ValueError(f"vector widths differ: {widths[1][j[unequal[0]]]} vs {widths[0][a[unequal[0]]]}")
    cosine = np.zeros(len(both))
    for start in range(0, len(rows), 1 << 14):
        part = slice(start, start + (1 << 14))
        length = norms[0][a[part]] * norms[1][j[part]]
        cosine[rows[part]] = np.divide(np.einsum("ij,ij->i", *(m[at[part]].astype(float) for m, at in zip(matrices, (a, j)))), length,
                                       out=np.zeros(len(length)), where=length != 0)
    return pairs.append_column("has_both_embeds", pa.array(both.astype(np.int32))).append_column("embedding_similarity", pa.array(cosine))


def _model_features(pairs: pa.Table, sides: pa.Table) -> pa.Table:
    """The pairs of a block with their cosine, the experience of their applicant and each row of their posting."""
    # Pairs of an applicant lie side by side, so that they take little room when stored.
    pairs = _cosines(pairs.take(pc.sort_indices(pairs, sort_keys=[("applicant_id", "ascending"), ("job_id", "ascending")])), sides)
    profiles, postings = (sides.filter(pc.equal(sides["side"], side)).combine_chunks() for side in (2, 3))
    # The rows of a posting lie side by side; a pair is repeated for each, and stays once without any.
    postings = postings.take(pc.sort_indices(postings, sort_keys=[("id", "ascending"), ("row", "ascending")]))
    ids = pc.unique(postings["id"])
    n_rows = np.bincount(pc.index_in(postings["id"], value_set=ids).to_numpy(), minlength=len(ids)).astype(np.int64)
    place = pc.fill_null(pc.index_in(pairs["job_id"], value_set=ids), len(ids)).to_numpy()
    times = np.append(n_rows, 1)[place]
    pair = np.repeat(np.arange(len(place)), times)
    row = np.append(np.cumsum(n_rows) - n_rows, len(postings))[place][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
    pairs = pairs.take(pa.array(pair))

    applicant = pc.index_in(pairs["applicant_id"], value_set=profiles["id"].combine_chunks())
    city = pc.dictionary_encode(profiles["text"].combine_chunks())
    city_of = pc.fill_null(pc.take(city.indices, applicant), -1).to_numpy().astype(np.int64)
    # Each city is looked for once in each text.
    texts, cities = postings["text"].to_pylist(), city.dictionary.to_pylist()
    codes, back = np.unique(np.where((city_of >= 0) & (row < len(texts)), city_of * len(texts) + row, -1), return_inverse=True)
    found = np.array([code >= 0 and cities[code // len(texts)] in texts[code % len(texts)] for code in codes.tolist()], dtype=np.int32)
    return (pairs.append_column("job_row", pc.take(postings["row"], pa.array(row, mask=row >= len(texts))))
            .append_column("location_match", pa.array(found[back]))
            .append_column("exp_years_total", pc.take(profiles["years"], applicant))
            .append_column("exp_recency_days", pc.take(profiles["days"], applicant)))


def _dealt_with_vectors(pairs: DataFrame, job_vectors: DataFrame, applicant_vectors: DataFrame, kernel: Callable, added: StructType,
                        profiles: DataFrame | None = None, postings: DataFrame | None = None, few: bool = False) -> DataFrame:
    """``kernel`` over each block of pairs and the vectors that it needs; it adds the columns ``added``.

    Applicants are hashed into chunks and postings into blocks.  Each vector is sent
    once to every block of pairs that may need it, however many pairs it is in.  So
    are the rows of ``profiles`` (by applicant) and ``postings``, with their ``id``.
    With ``few`` pairs an id is in, it is first looked up which blocks need it.
    """
    def side(vectors: DataFrame, name: str, number: int) -> DataFrame:
        # A vector with a missing number has no length, and so a cosine of 0.
        return vectors.where(F.col("embedding").isNotNull()).select(
            F.col(name).alias("id"), F.coalesce(norm("embedding"), F.lit(0.0)).alias("norm"), F.lit(number).alias("side"),
            F.transform("embedding", lambda x: F.coalesce(x, F.lit(0).cast("float"))).alias("v"))

    def part(name: str, n: str) -> Column:
        return F.pmod(F.xxhash64(name), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))

    def needed(rows: DataFrame, name: str) -> DataFrame:
        # Columns of their own, as the pairs' are grouped together with these rows.
        places = dealt.select(F.col(name).alias("id"), *[F.col(c).alias(c) for c in ("chunk", "block")]).distinct()
        return rows.join(places, "id").select("chunk", "block", *rows.columns)

    counts = (applicant_vectors.agg(F.count(F.lit(1)).alias("_a")).crossJoin(job_vectors.agg(F.count(F.lit(1)).alias("_j")))
              .withColumn("_side", F.least(F.lit(MOST_SIDE), F.greatest(F.lit(LEAST_SIDE), F.sqrt(F.col("_a") * F.col("_j") / BLOCKS)))))
    counts = F.broadcast(counts.select(*[F.greatest(F.lit(1), F.ceil(F.col(n) / F.col("_side"))).alias(f"{n}_parts") for n in ("_a", "_j")]))

    dealt = pairs.crossJoin(counts).select(*pairs.columns, part("applicant_id", "_a_parts").alias("chunk"), part("job_id", "_j_parts").alias("block"))

    def of_applicants(rows: DataFrame) -> DataFrame:
        return needed(rows, "applicant_id") if few else rows.crossJoin(counts).select(part("id", "_a_parts").alias("chunk"), every("_j_parts").alias("block"), *rows.columns)

    def of_postings(rows: DataFrame) -> DataFrame:
        return needed(rows, "job_id") if few else rows.crossJoin(counts).select(every("_a_parts").alias("chunk"), part("id", "_j_parts").alias("block"), *rows.columns)

    sides = of_applicants(side(applicant_vectors, "applicant_id", 0)).unionByName(of_postings(side(job_vectors, "job_id", 1)))
    if profiles is not None:
        sides = sides.unionByName(of_applicants(profiles.withColumn("side", F.lit(2))), allowMissingColumns=True)
    if postings is not None:
        sides = sides.unionByName(of_postings(postings.withColumn("side", F.lit(3))), allowMissingColumns=True)
    schema = StructType([*pairs.schema.fields, *added.fields])
    return dealt.groupBy("chunk", "block").cogroup(sides.groupBy("chunk", "block")).applyInArrow(kernel, schema)


COSINE = StructType().add("has_both_embeds", "integer").add("embedding_similarity", "double")


def _with_cosines(pairs: DataFrame, job_vectors: DataFrame, applicant_vectors: DataFrame) -> DataFrame:
    """The pairs with ``has_both_embeds`` and ``embedding_similarity``."""
    return _dealt_with_vectors(pairs, job_vectors, applicant_vectors, _cosines, COSINE)


def model_features(pairs: DataFrame, jobs: DataFrame, experience: DataFrame, job_vectors: DataFrame, applicant_vectors: DataFrame,
                   as_of: dt.datetime | str | None = None, few: bool = False) -> DataFrame:
    """The rows of ``feature_table`` with the features of the match model only, and the file position ``job_row`` of their jobs row.

    Pairs, which can be far more than the rows of the tables, are shuffled once:
    a block of them meets the vectors, the experience and the posting texts together.
    ``jobs`` and ``experience`` need ``src_order``.  ``few`` suits pairs that hardly
    outnumber the ids, such as those to score.
    """
    p = pair_ids(pairs).select("applicant_id", "job_id", F.col("label").cast("int") if "label" in pairs.columns else F.lit(None).cast("int").alias("label"))
    profiles = experience_profile(experience, as_of).select(
        F.col("applicant_id").alias("id"), F.when(~is_missing("exp_last_city"), F.lower("exp_last_city")).alias("text"),
        F.col("exp_years_total").alias("years"), F.col("exp_recency_days").alias("days"))
    postings = posting_context(jobs, with_row_key=True).where(F.col("job_id").isNotNull()).select(
        F.col("job_id").alias("id"), F.col("_text_lc").alias("text"), F.col("_job_row").alias("row"))
    added = StructType([*COSINE.fields]).add("job_row", "string").add("location_match", "integer").add("exp_years_total", "double").add("exp_recency_days", "long")
    out = _dealt_with_vectors(p, job_vectors, applicant_vectors, _model_features, added, profiles, postings, few)
    return out.select("applicant_id", "job_id", "label", "job_row", "has_both_embeds", "embedding_similarity", "location_match",
                      F.coalesce("exp_years_total", F.lit(DEFAULT_YEARS)).alias("exp_years_total"),
                      F.coalesce("exp_recency_days", F.lit(DEFAULT_RECENCY_DAYS).cast("bigint")).alias("exp_recency_days"))


def attach_similarity(pairs: DataFrame, job_vectors: DataFrame, applicant_vectors: DataFrame,
                      drop_missing: bool = False, job_side: DataFrame | None = None,
                      applicant_side: DataFrame | None = None) -> DataFrame:
    """Add ``embedding_similarity`` and ``has_both_embeds``; row count unchanged.

    ``job_vectors``/``applicant_vectors`` hold one vector per trimmed id (see
    ``sources.vectors.wide_to_vectors``).  With ``drop_missing`` only pairs with
    both vectors are kept.  ``job_side`` and ``applicant_side`` hold other columns
    by job_id and by applicant_id, joined afterwards.  The applicant side comes
    first, so wide posting columns never travel through a shuffle by applicant.
    """
    out = _with_cosines(pairs, job_vectors, applicant_vectors)
    if drop_missing:
        out = out.where(F.col("has_both_embeds") == 1)
    if applicant_side is not None:
        out = out.join(applicant_side, "applicant_id", "left")
    if job_side is not None:
        # A merge join leaves the rows of a posting side by side, so that its repeated text takes little room when stored.
        out = out.join(job_side.hint("merge"), "job_id", "left")
    return out


def pair_embedding_similarity(pairs: DataFrame, job_vectors: DataFrame,
                              applicant_vectors: DataFrame, drop_missing: bool = False) -> DataFrame:
    """Candidate pairs with cosine similarity and the both-vectors flag."""
    return (attach_similarity(pair_ids(pairs).select("applicant_id", "job_id"),
                              job_vectors, applicant_vectors, drop_missing)
            .select("applicant_id", "job_id", "embedding_similarity", "has_both_embeds"))


def vector_pair_cosine(pairs: DataFrame, job_vectors: DataFrame, applicant_vectors: DataFrame) -> DataFrame:
    """Cosine of the two vectors for each distinct pair that has both."""
    p = pair_ids(pairs).select("applicant_id", "job_id").distinct()
    return (attach_similarity(p, job_vectors, applicant_vectors, drop_missing=True)
            .select("applicant_id", "job_id", F.col("embedding_similarity").alias("cosine")))


def with_row_key(rows: DataFrame, job_row: str = "job_row") -> DataFrame:
    """Add ``row_key``, the pair and the file position of its jobs row; it is worked out when read, as it takes much room when stored."""
    return rows.withColumn("row_key", F.concat_ws("|", "applicant_id", "job_id", F.coalesce(job_row, F.lit(""))))


def posting_context(jobs: DataFrame, with_row_key: bool = False) -> DataFrame:
    """Per jobs row: job_id as text, city, state_code and the full posting text.

    With ``with_row_key`` the row's file position is kept as text (``_job_row``).
    """
    text = job_full_text()
    cols = [id_text("job_id").alias("job_id"), "city", "state_code", text.alias("text"),
            F.lower(missing_to_empty(text)).alias("_text_lc")]
    if with_row_key:
        cols.append(F.col(SRC_ORDER).cast("string").alias("_job_row"))
    return jobs.select(*cols)


def city_in_text(app_city: str, haystack: Column) -> Column:
    """1 if the lower-cased text ``haystack`` names the applicant's city, else 0, also when the city is missing."""
    return F.when(is_missing(app_city), F.lit(0)).otherwise(F.contains(haystack, F.lower(F.col(app_city))).cast("int"))


def location_flags(df: DataFrame, job_state="state_code", job_city="city", text="text",
                   app_state="exp_last_state", app_city="exp_last_city",
                   text_lower: str | None = None) -> DataFrame:
    """Add state_match, city_match and location_match.

    state/city: lower-cased equality with missing values read as '' and no
    trimming, so two missing values match.  location: 0 when the applicant city
    is missing, else whether it is a plain substring of the lower-cased text.
    """
    def low(c):
        return F.lower(missing_to_empty(c))

    haystack = low(text) if text_lower is None else F.coalesce(F.col(text_lower), F.lit(""))
    return (df.withColumn("state_match", (low(job_state) == low(app_state)).cast("int"))
              .withColumn("city_match", (low(job_city) == low(app_city)).cast("int"))
              .withColumn("location_match", city_in_text(app_city, haystack)))


def pair_location_flags(pairs: DataFrame, jobs: DataFrame, experience: DataFrame,
                        as_of: dt.datetime | str | None = None) -> DataFrame:
    """Location flags per candidate row and matching jobs row."""
    profile = experience_profile(experience, as_of).select("applicant_id", "exp_last_city", "exp_last_state")
    joined = (pair_ids(pairs).select("applicant_id", "job_id")
              .join(posting_context(jobs), "job_id", "left")
              .join(profile, "applicant_id", "left"))
    return location_flags(joined, text_lower="_text_lc").select(
        "applicant_id", "job_id", "state_match", "city_match", "location_match")


def feature_table(pairs: DataFrame, jobs: DataFrame, experience: DataFrame, interests: DataFrame,
                  job_vectors: DataFrame, applicant_vectors: DataFrame,
                  as_of: dt.datetime | str | None = None, keep_row_key: bool = False) -> DataFrame:
    """The full feature row for every pair (and every jobs row of its posting).

    ``pairs`` carries applicant_id, job_id and optionally label.  The profile
    and interest text are aggregated per applicant before joining.  With
    ``keep_row_key`` a ``row_key`` column identifies each output row (the pair
    plus the file position of its jobs row), for seeded row-level splits.
    """
    p = pair_ids(pairs)
    if "label" not in p.columns:
        p = p.withColumn("label", F.lit(None).cast("int"))
    p = p.select("applicant_id", "job_id", F.col("label").cast("int"))
    profile = experience_profile(experience, as_of)
    interest = interest_text(interests)
    posting = posting_context(jobs, with_row_key=keep_row_key)
    df = attach_similarity(p, job_vectors, applicant_vectors, job_side=posting,
                           applicant_side=profile.join(interest, "applicant_id", "full"))
    df = location_flags(df, text_lower="_text_lc")
    df = (df.withColumn("exp_years_total", F.coalesce("exp_years_total", F.lit(DEFAULT_YEARS)))
            .withColumn("exp_recency_days",
                        F.coalesce("exp_recency_days", F.lit(DEFAULT_RECENCY_DAYS).cast("bigint")))
            .withColumn("industry_match", F.col("location_match"))
            .withColumn("position_match", F.col("location_match")))
    cols = ["applicant_id", "job_id", "label", "exp_years_total", "exp_last_city", "exp_last_state",
            "exp_recency_days", "position_of_interest", "city", "state_code", "text",
            "embedding_similarity", "has_both_embeds", "state_match", "city_match",
            "location_match", "industry_match", "position_match"]
    if keep_row_key:
        df = with_row_key(df, "_job_row")
        cols.append("row_key")
    return df.select(*cols)


def _latest_row_sides(job_text: DataFrame, experience: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest-created location by applicant, and the rows of ``job_text`` by posting."""
    return (latest_by_created_at(experience).select("applicant_id", "exp_last_city", "exp_last_state"),
            job_text.select(id_text("job_id").alias("job_id"), "city", "state_code", "text"))


def scoring_context_latest_row(pairs: DataFrame, job_text: DataFrame, experience: DataFrame) -> DataFrame:
    """Pairs with job_text city/state/text and the latest-created location."""
    latest, jt = _latest_row_sides(job_text, experience)
    return (pair_ids(pairs).select("applicant_id", "job_id")
            .join(latest, "applicant_id", "left").join(jt, "job_id", "left")
            .select("applicant_id", "job_id", "city", "state_code", "text",
                    "exp_last_city", "exp_last_state"))


def scoring_features_latest_row(pairs: DataFrame, job_text: DataFrame, experience: DataFrame,
                                job_vectors: DataFrame, applicant_vectors: DataFrame) -> DataFrame:
    """The four model features as the row-based scorer builds them.

    Rows lacking a vector are dropped; experience years and recency take their
    defaults on every row because this scorer never derives them.
    """
    latest, texts = _latest_row_sides(job_text, experience)
    df = attach_similarity(pair_ids(pairs).select("applicant_id", "job_id"), job_vectors, applicant_vectors,
                           drop_missing=True, job_side=texts, applicant_side=latest)
    df = location_flags(df)
    return df.select("applicant_id", "job_id", "embedding_similarity", "state_match", "city_match",
                     "location_match", F.lit(DEFAULT_YEARS).alias("exp_years_total"),
                     F.lit(DEFAULT_RECENCY_DAYS).cast("bigint").alias("exp_recency_days"))
