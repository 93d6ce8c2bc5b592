"""Per-applicant and per-posting summaries of the raw history tables.

All "latest"/"last" picks are ``max_by``/``min_by`` aggregates over an explicit
ordering key rather than ranking windows: they aggregate partially on the map
side, so an applicant or posting holding a huge share of rows never has to be
sorted inside one task.  Three different meanings of "latest" exist and are
kept apart: last non-missing value in file order (profile location), greatest
parsed end date (encoder input row) and greatest creation time (scoring row).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.functions.dates import as_of_literal, floor_days, micros_between, parse_date
from matchwright.functions.text import id_text, is_missing
from matchwright.sources.tables import SRC_ORDER

DAYS_PER_YEAR = 365.25

EXPERIENCE_COLUMNS = ["applicant_id", "position_name", "employer_name", "city", "state_name",
                      "state_code", "start_date", "end_date", "job_description", "created_at"]

JOB_COLUMNS = ["job_id", "title", "position", "company", "industry", "city", "state_name",
               "state_code", "job_description", "requirements", "updated_at"]


def with_tenure(experience: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Add ``start_ts``, ``end_ts`` (open or unreadable end = as_of), ``row_days``.

    ``row_days`` is floor((end - start) / 24 h), negative clipped to 0 and null
    when the start does not parse.
    """
    days = floor_days("start_ts", "end_ts")
    return (experience
            .withColumn("start_ts", parse_date("start_date"))
            .withColumn("end_ts", F.coalesce(parse_date("end_date"), as_of_literal(as_of)))
            .withColumn("row_days", F.when(days < 0, F.lit(0).cast("bigint")).otherwise(days)))


def experience_tenure_years(experience: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per work-history row: parsed dates and tenure in years."""
    return (with_tenure(experience, as_of)
            .select("applicant_id", "start_date", "end_date", "start_ts", "end_ts",
                    (F.col("row_days") / F.lit(DAYS_PER_YEAR)).alias("tenure_years")))


def _last_present(col: str) -> F.Column:
    """Value of the last row in file order where ``col`` is not missing."""
    return F.max_by(F.col(col), F.when(~is_missing(col), F.col(SRC_ORDER)))


def experience_profile(experience: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One row per applicant: total years, last city/state, recency in days.

    Sums whole days (integers) before dividing, so the result does not depend on
    how rows are partitioned.  Needs ``src_order`` for "last in file order".
    """
    t = with_tenure(experience, as_of).withColumn("applicant_id", id_text("applicant_id"))
    return (t.groupBy("applicant_id")
             .agg(F.coalesce(F.sum("row_days"), F.lit(0)).alias("_days"),
                  _last_present("city").alias("exp_last_city"),
                  _last_present("state_code").alias("exp_last_state"),
                  F.max("end_ts").alias("_latest_end"))
             .select("applicant_id",
                     (F.col("_days") / F.lit(DAYS_PER_YEAR)).cast("double").alias("exp_years_total"),
                     "exp_last_city", "exp_last_state",
                     floor_days("_latest_end", as_of_literal(as_of)).alias("exp_recency_days")))


def interest_text(interests: DataFrame) -> DataFrame:
    """One row per applicant: distinct non-missing interests, first-seen order,
    joined by one space ('' when all are missing).

    Repeats are removed first by a (applicant, value) aggregate that keeps the
    first position, so only each applicant's distinct values are gathered.
    """
    present = ~is_missing("position_of_interest")
    firsts = (interests
              .select(id_text("applicant_id").alias("applicant_id"),
                      F.when(present, F.col("position_of_interest")).alias("v"), SRC_ORDER)
              .groupBy("applicant_id", "v")
              .agg(F.min(SRC_ORDER).alias("first")))
    ordered = F.array_sort(F.collect_list(F.when(F.col("v").isNotNull(),
                                                 F.struct(F.col("first"), F.col("v")))))
    return (firsts.groupBy("applicant_id")
                  .agg(F.array_join(F.transform(ordered, lambda s: s["v"]), " ").alias("position_of_interest")))


def latest_by_end_date(experience: DataFrame) -> DataFrame:
    """The row with the greatest parsed end date per applicant.

    Unparsed end dates (open positions, junk) rank below every parsed one; ties
    go to the earliest row in file order.  All original columns are returned.
    """
    cols = [c for c in experience.columns if c != SRC_ORDER]
    end_ts = parse_date("end_date")
    # Smallest key wins: parsed before unparsed, later end first, then file order.
    key = F.struct(end_ts.isNull().alias("unparsed"),
                   (-micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), end_ts)).alias("neg_end"),
                   F.col(SRC_ORDER).alias("order"))
    picked = (experience.groupBy("applicant_id")
                        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), key).alias("r")))
    return picked.select("r.*")


def latest_by_created_at(experience: DataFrame) -> DataFrame:
    """The most recently created row per applicant; a null creation time is newest.

    Ties (several nulls included) go to the last such row in file order.
    """
    key = F.struct(F.col("created_at").isNull().alias("is_null"),
                   F.col("created_at").alias("created"), F.col(SRC_ORDER).alias("order"))
    row = F.struct("position_name", "city", "state_code", "created_at")
    return (experience.withColumn("applicant_id", id_text("applicant_id")).groupBy("applicant_id")
                      .agg(F.max_by(row, key).alias("r"))
                      .select("applicant_id", F.col("r.position_name").alias("position_name"),
                              F.col("r.city").alias("exp_last_city"),
                              F.col("r.state_code").alias("exp_last_state"),
                              F.col("r.created_at").alias("created_at")))


def latest_postings(jobs: DataFrame, order_col: str = SRC_ORDER) -> DataFrame:
    """One current row per job_id: greatest ``updated_at`` (null loses), ties to
    the last row in ``order_col`` order.  Exact repeats collapse."""
    cols = [c for c in JOB_COLUMNS if c in jobs.columns]
    key = F.struct(F.col("updated_at").isNotNull().alias("has_time"),
                   F.col("updated_at").alias("t"), F.col(order_col).alias("order"))
    extra = [c for c in jobs.columns if c not in cols]
    row = F.struct(*[F.col(c) for c in cols + extra])
    return jobs.groupBy("job_id").agg(F.max_by(row, key).alias("r")).select("r.*")
