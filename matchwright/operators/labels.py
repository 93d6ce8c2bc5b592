"""Positive applicant-job pairs: from views and from interest-title matches.

Ids leave these operators as decimal text, the form every downstream join
and vector lookup uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.functions.text import id_text, normalize_title
from matchwright.sources.storage import BucketedTable

PAIR = ["applicant_id", "job_id"]


def view_pairs(views: DataFrame) -> DataFrame:
    """Distinct (applicant_id, job_id) of the view events; unknown jobs included.

    The distinct is a hash aggregate on both ids with a map-side partial step,
    so repeated views and a hot posting are reduced before the shuffle.
    """
    return _viewed(views).distinct()


def _viewed(views: DataFrame) -> DataFrame:
    return (views.where(F.col("applicant_id").isNotNull() & F.col("job_id").isNotNull())
                 .select(id_text("applicant_id").alias("applicant_id"),
                         id_text("job_id").alias("job_id")))


def interest_title_matches(interests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every posting whose normalized title equals an applicant's normalized interest.

    Both sides are reduced to distinct (id, title_norm) before the equi-join, so
    repeated interests or posting rows do not multiply the output.  The join is
    many-to-many by design; a very common title is a skewed key that adaptive
    execution splits (the posting side per title is small and is replicated).
    """
    wanted = (interests.where(F.col("position_of_interest").isNotNull()
                              & F.col("applicant_id").isNotNull())
                       .select(id_text("applicant_id").alias("applicant_id"),
                               normalize_title("position_of_interest").alias("title_norm"))
                       .distinct())
    titles = (jobs.where(F.col("title").isNotNull() & F.col("job_id").isNotNull())
                  .select(id_text("job_id").alias("job_id"),
                          normalize_title("title").alias("title_norm"))
                  .distinct())
    return wanted.join(titles, "title_norm", "inner").select("applicant_id", "job_id", "title_norm")


def interest_pairs(interests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct (applicant_id, job_id) matched through interest titles."""
    return interest_title_matches(interests, jobs).select(*PAIR).distinct()


def tagged_sources(views: DataFrame, interests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct positive pairs with flags ``from_view`` / ``from_interest``."""
    return _tagged_sources(views, interests, jobs)


def counts_from_tagged(tagged: DataFrame) -> DataFrame:
    """``positive_source_counts`` from the output of ``tagged_sources``."""
    return tagged.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if("from_view").alias("from_views"),
                      F.count_if("from_interest").alias("from_interests"))


def _tagged_sources(views: DataFrame, interests: DataFrame, jobs: DataFrame) -> DataFrame:
    v = view_pairs(views).withColumn("from_view", F.lit(True)).withColumn("from_interest", F.lit(False))
    i = interest_pairs(interests, jobs).withColumn("from_view", F.lit(False)).withColumn("from_interest", F.lit(True))
    return (v.unionByName(i).groupBy(*PAIR)
             .agg(F.max("from_view").alias("from_view"), F.max("from_interest").alias("from_interest")))


def ground_truth_pairs(views: DataFrame, interests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct positive pairs from both sources, ``label`` = 1."""
    # One distinct over both sources: matches of interests can be far more than the rows of any table.
    pairs = _viewed(views).unionByName(interest_title_matches(interests, jobs).select(*PAIR)).distinct()
    return pairs.withColumn("label", F.lit(1).cast("int"))


def positive_source_counts(views: DataFrame, interests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct positives in total, from views and from interests (one row).

    One tagged union and one aggregation: a pair found by both sources counts
    once in the total and once in each source.
    """
    return counts_from_tagged(_tagged_sources(views, interests, jobs))


def merge_labels(pairs: DataFrame) -> DataFrame:
    """One row per pair: a pair that is positive anywhere has label 1."""
    return pairs.groupBy(*PAIR).agg(F.max(F.col("label").cast("int")).alias("label"))


def upsert_positive_pairs(spark: SparkSession, target_root: str, new_positives: DataFrame) -> DataFrame:
    """Merge ``new_positives`` into the labeled pair table stored at ``target_root``; return the table.

    A new pair is inserted with label 1, a stored 0 becomes 1, a stored 1 stays.
    Only the buckets of new pairs are rewritten, and repeating the merge changes
    nothing.
    """
    store = BucketedTable(spark, target_root, ["applicant_id"])
    store.upsert(new_positives.select(*PAIR, F.lit(1).cast("int").alias("label")), merge_labels)
    return store.read()
