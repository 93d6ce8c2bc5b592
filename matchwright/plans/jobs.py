"""Runnable matching jobs over a folder of raw tables.

Each function takes a SparkSession and the folder holding the raw Parquet
tables (``jobs``, ``job_text``, ``experience``, ``job_views``, ``interests``,
``job_vectors``, ``applicant_vectors``, ``candidate_pairs``) and returns the
job's result as a lazy DataFrame; nothing is collected to the driver.
Intermediate tables that later stages reuse are written below the session's
checkpoint folder, which also cuts long lineages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.functions.text import embedding_text, id_text, job_full_text
from matchwright.operators import embedding
from matchwright.operators import features as feat
from matchwright.operators import approx, labels, model, profiles, quality, ranking, sampling
from matchwright.operators.similar_titles import similar_titles
from matchwright.operators.work_spells import years_worked
from matchwright.session import ensure_checkpoint_dir, table_path, work_path
from matchwright.sources import csv as csv_io
from matchwright.sources import storage
from matchwright.sources import tables as src
from matchwright.streaming import views as streams
from matchwright.sources.tables import SRC_ORDER
from matchwright.sources.vectors import (dimension_columns, vector_width, wide_to_long, wide_to_vectors,
                                         write_wide_vectors)


def _t(spark: SparkSession, base_dir: str, name: str, order: bool = False) -> DataFrame:
    return src.read_table(spark, base_dir, name, with_order=order)


def job_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored posting vectors, one per trimmed job id (last row wins)."""
    return wide_to_vectors(_t(spark, base_dir, "job_vectors", True), "job_id")


def applicant_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored applicant vectors, one per trimmed applicant id (last row wins)."""
    return wide_to_vectors(_t(spark, base_dir, "applicant_vectors", True), "applicant_id")


# ---------------------------------------------------------------- ingest

def raw_tables_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the five raw tables, check required columns, count rows and columns."""
    tables = src.load_raw_tables(spark, base_dir, with_order=False)
    return src.table_counts(tables)


def csv_exports_land(spark: SparkSession, exports: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Land CSV exports of the five raw tables as typed tables below ``out_dir``; return control totals per column.

    ``exports`` maps each table's name to its CSV file or folder.  The totals are
    counted in the landed tables.
    """
    landed = out_dir or work_path(spark, "landed")
    csv_io.land_csv_exports(spark, exports, landed)
    return quality.control_totals(src.load_raw_tables(spark, landed, with_order=False))


def required_columns_check(spark: SparkSession, base_dir: str, fail_on_missing: bool = True) -> DataFrame:
    """Presence of every required column, from the table schemas alone.

    With ``fail_on_missing`` the job fails naming every absent column.
    """
    tables = {n: _t(spark, base_dir, n) for n in src.RAW_TABLES}
    if fail_on_missing:
        src.check_required(tables)
    return src.required_columns_report(spark, tables)


def raw_table_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and null count per column, repeated rows per table."""
    names = ["jobs", "experience", "job_views", "interests", "job_text"]
    return quality.table_profiles({n: _t(spark, base_dir, n) for n in names})


def table_preview(spark: SparkSession, base_dir: str, table: str = "jobs", n: int = 5) -> DataFrame:
    """The first ``n`` rows of a raw table in file order."""
    return src.table_preview(_t(spark, base_dir, table, True), n)


def views_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """View events with posting attributes and posting text attached."""
    return quality.views_enriched(_t(spark, base_dir, "job_views"), _t(spark, base_dir, "jobs"),
                                  _t(spark, base_dir, "job_text"))


def wide_vector_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting vectors read from the wide table into one array per trimmed id."""
    return job_vectors(spark, base_dir)


def vectors_last_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant vectors with normalized ids, the last stored vector winning."""
    return applicant_vectors(spark, base_dir)


# ---------------------------------------------------------------- labels

def positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct positive pairs from views and interest-title matches (lazy)."""
    return labels.ground_truth_pairs(_t(spark, base_dir, "job_views"), _t(spark, base_dir, "interests"),
                                     _t(spark, base_dir, "jobs"))


def _write(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and read it back."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def ground_truth_pairs(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the positive pair table and its counts by source; return the pairs.

    ``out_root`` receives ``pairs`` and ``source_counts``.
    """
    root = out_root or work_path(spark, "ground_truth")
    tagged = labels.tagged_sources(_t(spark, base_dir, "job_views"), _t(spark, base_dir, "interests"),
                                   _t(spark, base_dir, "jobs")).persist()
    pairs = _write(tagged.select(*labels.PAIR, F.lit(1).cast("int").alias("label")), f"{root}/pairs")
    _write(labels.counts_from_tagged(tagged), f"{root}/source_counts")
    tagged.unpersist()
    return pairs


def positive_source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive pair counts: total, from views, from interests."""
    return labels.positive_source_counts(_t(spark, base_dir, "job_views"),
                                         _t(spark, base_dir, "interests"), _t(spark, base_dir, "jobs"))


def interest_title_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest-to-posting matches on normalized titles."""
    return labels.interest_title_matches(_t(spark, base_dir, "interests"), _t(spark, base_dir, "jobs"))


def negatives_global(spark: SparkSession, base_dir: str, neg_per_pos: int = 3, seed: int = 42) -> DataFrame:
    """Uniform negative pairs, ``neg_per_pos`` per positive, excluding positives."""
    ensure_checkpoint_dir(spark)
    return sampling.negatives_global(positives(spark, base_dir), _t(spark, base_dir, "experience"),
                                     _t(spark, base_dir, "jobs"), neg_per_pos, seed)


def labeled_pairs(spark: SparkSession, base_dir: str, neg_per_pos: int = 3, seed: int = 42) -> DataFrame:
    """Positives plus globally sampled negatives (lazy).

    The positives are kept in memory for the sampler's counts and the final
    union; they are deterministic, so a lost cached block is recomputed exactly.
    """
    ensure_checkpoint_dir(spark)
    pos = positives(spark, base_dir).persist()
    negatives = sampling.negatives_global(pos, _t(spark, base_dir, "experience"),
                                          _t(spark, base_dir, "jobs"), neg_per_pos, seed)
    return pos.select(*labels.PAIR, "label").unionByName(negatives)


def labeled_pairs_global(spark: SparkSession, base_dir: str, neg_per_pos: int = 3, seed: int = 42,
                         out_path: str | None = None) -> DataFrame:
    """The labeled training pairs (positives plus global negatives), written to
    their own table so the positives they were drawn against stay untouched."""
    return _write(labeled_pairs(spark, base_dir, neg_per_pos, seed), out_path or work_path(spark, "labeled_pairs"))


def negatives_per_applicant(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``k`` never-viewed postings per viewer, label 0."""
    ensure_checkpoint_dir(spark)
    return sampling.negatives_per_applicant(_t(spark, base_dir, "job_views"), _t(spark, base_dir, "jobs"),
                                            k, seed)


def labeled_pairs_by_views(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42,
                           out_root: str | None = None) -> DataFrame:
    """View positives plus per-viewer negatives, widened with posting, posting
    text and interest columns (a pair repeats per combination of matches).

    The inputs' profiles (types, nulls, repeats) and the wide table are written
    below ``out_root``; the written wide table is returned.
    """
    ensure_checkpoint_dir(spark)
    views = _t(spark, base_dir, "job_views")
    pos = labels.view_pairs(views).withColumn("label", F.lit(1).cast("int"))
    neg = sampling.negatives_per_applicant(views, _t(spark, base_dir, "jobs"), k, seed)
    pairs = pos.unionByName(neg)
    jobs = _t(spark, base_dir, "jobs").withColumn("job_id", id_text("job_id"))
    jt = _t(spark, base_dir, "job_text").select(id_text("job_id").alias("job_id"), "text",
                                                F.col("city").alias("job_text_city"),
                                                F.col("state_code").alias("job_text_state_code"))
    it = _t(spark, base_dir, "interests").select(id_text("applicant_id").alias("applicant_id"),
                                                 "position_of_interest", "created_at")
    # The pairs join the posting tables once, so a hot posting can be split.
    # A merge join leaves the rows of a posting side by side, so that its repeated texts take little room when stored.
    wide = pairs.join(it, "applicant_id", "left").join(jobs.join(jt, "job_id", "full").hint("merge"), "job_id", "left")
    wide = wide.select("applicant_id", "job_id", "label", "title", "position", "company", "industry",
                       "city", "state_name", "state_code", "job_description", "requirements",
                       "updated_at", "text", "job_text_city", "job_text_state_code",
                       "position_of_interest", "created_at")
    root = out_root or work_path(spark, "labeled_by_views")
    _write(raw_table_profiles(spark, base_dir), f"{root}/input_profiles")
    return _write(wide, f"{root}/pairs", "zstd")


def train_test_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Ground-truth pairs split 80/20 by a seeded hash of the pair."""
    return sampling.train_test_split(positives(spark, base_dir), labels.PAIR, test_fraction, seed)


# ---------------------------------------------------------------- profiles

def applicant_experience_profile(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per applicant: total years, last city and state, recency in days."""
    return profiles.experience_profile(_t(spark, base_dir, "experience", True), as_of)


def applicant_interest_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: distinct stated interests in first-seen order."""
    return profiles.interest_text(_t(spark, base_dir, "interests", True))


def latest_experience_by_end_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: the work-history row with the latest parsed end date."""
    return profiles.latest_by_end_date(_t(spark, base_dir, "experience", True))


def latest_experience_by_created_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: the most recently created row's position and location."""
    return profiles.latest_by_created_at(_t(spark, base_dir, "experience", True))


def experience_tenure_years(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per work-history row: parsed dates and tenure in years."""
    return profiles.experience_tenure_years(_t(spark, base_dir, "experience"), as_of)


def applicant_years_worked(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per applicant: time worked without counting parallel positions twice, and the gaps between positions."""
    return years_worked(_t(spark, base_dir, "experience"), as_of)


def interest_titles_similar(spark: SparkSession, base_dir: str, min_similarity: float = 0.6) -> DataFrame:
    """Stated interests with the posting titles that share most of their words, in any order."""
    return similar_titles(_t(spark, base_dir, "interests"), _t(spark, base_dir, "jobs"), min_similarity)


def job_full_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per jobs row: the full posting text."""
    return _t(spark, base_dir, "jobs").select(id_text("job_id").alias("job_id"), job_full_text().alias("text"))


def embedding_input_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoder input per jobs row and per applicant's latest-ended position."""
    jobs = _t(spark, base_dir, "jobs").select(
        F.lit("job").alias("entity"), id_text("job_id").alias("id"),
        embedding_text("title", "job_description").alias("text"))
    chosen = profiles.latest_by_end_date(_t(spark, base_dir, "experience", True))
    apps = chosen.select(F.lit("applicant").alias("entity"), id_text("applicant_id").alias("id"),
                         embedding_text("position_name", "job_description").alias("text"))
    return jobs.unionByName(apps)


# ---------------------------------------------------------------- features

def pair_embedding_similarity(spark: SparkSession, base_dir: str, drop_missing: bool = False,
                              report_root: str | None = None) -> DataFrame:
    """Cosine similarity and both-vectors flag per candidate pair row.

    Before returning, the missing-vector rates and the lists of ids without a
    vector are written below ``report_root`` as reports.
    """
    root = report_root or work_path(spark, "vector_gaps")
    _write(missing_embedding_rates(spark, base_dir), f"{root}/missing_rates")
    missing_embedding_ids(spark, base_dir, out_root=f"{root}/missing_ids")
    return feat.pair_embedding_similarity(_t(spark, base_dir, "candidate_pairs"), job_vectors(spark, base_dir),
                                          applicant_vectors(spark, base_dir), drop_missing)


def missing_embedding_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate rows lacking a posting / applicant vector."""
    return quality.missing_embedding_rates(_t(spark, base_dir, "candidate_pairs"),
                                           job_vectors(spark, base_dir), applicant_vectors(spark, base_dir))


def missing_embedding_ids(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Candidate ids lacking a vector, ranked as text per entity; one list per
    entity is written below ``out_root`` (``job`` and ``applicant``)."""
    root = out_root or work_path(spark, "missing_ids")
    ids = quality.missing_embedding_ids(_t(spark, base_dir, "candidate_pairs"),
                                        job_vectors(spark, base_dir), applicant_vectors(spark, base_dir)).persist()
    parts = [_write(ids.where(F.col("entity") == e), f"{root}/{e}") for e in ("job", "applicant")]
    ids.unpersist()
    return parts[0].unionByName(parts[1])


def embedding_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ids needed by the ground truth, held, missing, and why."""
    return quality.embedding_coverage(positives(spark, base_dir), job_vectors(spark, base_dir),
                                      applicant_vectors(spark, base_dir), _t(spark, base_dir, "jobs"),
                                      _t(spark, base_dir, "experience"))


def pair_location_flags(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """State, city and city-in-text flags per candidate pair and posting row."""
    return feat.pair_location_flags(_t(spark, base_dir, "candidate_pairs"), _t(spark, base_dir, "jobs"),
                                    _t(spark, base_dir, "experience", True), as_of)


def match_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the full feature rows of the labeled training pairs; return them."""
    path = out_path or work_path(spark, "match_features")
    feature_rows(spark, base_dir).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def feature_rows(spark: SparkSession, base_dir: str, pairs: DataFrame | None = None,
                 as_of=None, keep_row_key: bool = False) -> DataFrame:
    """Full feature rows (lazy) for ``pairs`` (default: the labeled training pairs)."""
    if pairs is None:
        pairs = labeled_pairs(spark, base_dir)
    return feat.feature_table(pairs, _t(spark, base_dir, "jobs", keep_row_key),
                              _t(spark, base_dir, "experience", True), _t(spark, base_dir, "interests", True),
                              job_vectors(spark, base_dir), applicant_vectors(spark, base_dir), as_of,
                              keep_row_key=keep_row_key)


def scoring_context_latest_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs with job_text context and latest-created location."""
    return feat.scoring_context_latest_row(_t(spark, base_dir, "candidate_pairs"), _t(spark, base_dir, "job_text"),
                                           _t(spark, base_dir, "experience", True))


def scoring_features_latest_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four model features as the row-based scorer builds them."""
    return feat.scoring_features_latest_row(_t(spark, base_dir, "candidate_pairs"),
                                            _t(spark, base_dir, "job_text"),
                                            _t(spark, base_dir, "experience", True),
                                            job_vectors(spark, base_dir), applicant_vectors(spark, base_dir))


# ---------------------------------------------------------------- models and scoring

def candidate_features(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Feature rows of the pairs to score that have both vectors (label null)."""
    return model_feature_rows(spark, base_dir, _t(spark, base_dir, "candidate_pairs"), as_of, few=True).where(F.col("has_both_embeds") == 1)


def model_feature_rows(spark: SparkSession, base_dir: str, pairs: DataFrame, as_of=None, few: bool = False) -> DataFrame:
    """The model's features for ``pairs`` (lazy), one row per pair and row of its posting."""
    return feat.model_features(pairs, _t(spark, base_dir, "jobs", True), _t(spark, base_dir, "experience", True),
                               job_vectors(spark, base_dir), applicant_vectors(spark, base_dir), as_of, few)


def match_probability(spark: SparkSession, base_dir: str, coefficients=None,
                      intercept: float = model.DEFAULT_INTERCEPT) -> DataFrame:
    """Logistic match probability per scored pair from fixed coefficients."""
    scored = model.score_fixed(candidate_features(spark, base_dir), coefficients, intercept)
    return scored.select("applicant_id", "job_id", "match_probability")


def predicted_match_class(spark: SparkSession, base_dir: str, coefficients=None,
                          intercept: float = model.DEFAULT_INTERCEPT) -> DataFrame:
    """Class 1 where the fixed-coefficient match probability exceeds one half."""
    scored = model.score_fixed(candidate_features(spark, base_dir), coefficients, intercept)
    return scored.select("applicant_id", "job_id", "prediction")


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of fixed-model predictions against membership in the ground truth."""
    scored = model.score_fixed(candidate_features(spark, base_dir))
    truth = positives(spark, base_dir).select(*labels.PAIR, F.lit(1).alias("_pos"))
    rows = scored.join(truth, labels.PAIR, "left").withColumn("label", F.coalesce("_pos", F.lit(0)))
    return model.classification_report(rows)


def model_save_reload(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fixed logistic model, load it back and score with the copy."""
    path = model_path or work_path(spark, "fixed_match_model")
    model.save_model(model.fixed_logistic_model(), path)
    reloaded = model.load_model(path)
    return model.apply_model(reloaded, candidate_features(spark, base_dir)).select(
        "applicant_id", "job_id", "match_probability")


def _training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labeled feature table with a row key, written once to the work folder."""
    ensure_checkpoint_dir(spark)
    ft = (model_feature_rows(spark, base_dir, labeled_pairs(spark, base_dir))
          .where(F.col("embedding_similarity").isNotNull())
          .select("applicant_id", "job_id", "label", "job_row", *feat.FEATURE_ORDER))
    path = work_path(spark, "match_features")
    return feat.with_row_key(_write(ft, path, "zstd"))


def logistic_match_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the logistic match model fitted on all feature rows."""
    fitted = model.fit_logistic(_training_features(spark, base_dir))
    return model.coefficient_table(spark, fitted)


def train_match_model(spark: SparkSession, base_dir: str, model_path: str, seed: int = 42):
    """Split the training features 80/20, fit the logistic model on the training
    part and save it to ``model_path``; returns (model, split rows)."""
    ft = sampling.train_test_split(_training_features(spark, base_dir), ["row_key"], 0.2, seed)
    fitted = model.fit_logistic(ft.where(F.col("split") == "train"))
    model.save_model(fitted, model_path)
    return fitted, ft


def match_model_train(spark: SparkSession, base_dir: str, model_path: str | None = None,
                      seed: int = 42) -> DataFrame:
    """Split 80/20, fit the logistic model, save it, report holdout quality."""
    fitted, ft = train_match_model(spark, base_dir, model_path or work_path(spark, "match_model"), seed)
    return model.classification_report(model.apply_model(fitted, ft.where(F.col("split") == "test")))


def candidate_pair_scoring(spark: SparkSession, base_dir: str, model_path: str | None = None,
                           out_path: str | None = None, context: str = "profile") -> DataFrame:
    """Score every candidate pair with both vectors using a saved match model
    and write the predictions table.

    ``context="profile"`` builds each pair's features exactly as for training
    (experience profile, posting text).  ``context="latest_row"`` uses the
    row-based scorer's features instead: posting-text table, latest-created
    location and default experience values.  Without ``model_path`` a model is
    first trained and saved as in ``match_model_train``; scoring always loads
    the model back from storage.
    """
    if model_path is None:
        model_path = work_path(spark, "match_model")
        train_match_model(spark, base_dir, model_path)
    fitted = model.load_model(model_path)
    if context == "profile":
        feats = candidate_features(spark, base_dir)
    elif context == "latest_row":
        feats = scoring_features_latest_row(spark, base_dir)
    else:
        raise ValueError(f"unknown scoring context {context!r}")
    scored = model.apply_model(fitted, feats).select("applicant_id", "job_id", "match_probability")
    return _write(scored, out_path or work_path(spark, "predictions"))


def boosted_trees_match_fit(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Boosted-tree alternative to the logistic model, scored on the holdout rows."""
    ft = sampling.train_test_split(_training_features(spark, base_dir), ["row_key"], 0.2, seed).persist()
    fitted = model.fit_boosted_trees(ft.where(F.col("split") == "train"), seed)
    scored = model.apply_model(fitted, ft.where(F.col("split") == "test"))
    return scored.select("applicant_id", "job_id", "label", "match_probability", "prediction")


# ---------------------------------------------------------------- ranking

def top_jobs_per_applicant(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best-scored postings of each applicant."""
    return ranking.top_k_per_group(match_probability(spark, base_dir), "applicant_id", "job_id",
                                   "match_probability", k)


def top_applicants_per_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best-scored applicants of each posting."""
    return (ranking.top_k_per_group(match_probability(spark, base_dir), "job_id", "applicant_id",
                                    "match_probability", k)
            .select("job_id", "applicant_id", "match_probability", "rank"))


def nearest_jobs_by_embedding(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Exact k most similar postings per applicant with a vector."""
    return ranking.nearest_jobs(applicant_vectors(spark, base_dir), job_vectors(spark, base_dir), k)


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_viewers_per_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewers per posting."""
    return approx.approx_distinct_viewers(_t(spark, base_dir, "job_views"))


def approx_view_duration_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 view duration per posting."""
    return approx.approx_duration_percentiles(_t(spark, base_dir, "job_views"))


def approx_popular_view_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles with at least one percent of all titled views."""
    return approx.popular_view_titles(_t(spark, base_dir, "job_views"))


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    folder, glob = storage.stream_location(spark, table_path(base_dir, name))
    return streams.read_stream(spark, folder, schema, glob)


def views_stream_ingest(spark: SparkSession, base_dir: str, out_root: str | None = None,
                        checkpoint_root: str | None = None) -> DataFrame:
    """Stream the views into a de-duplicated clean table plus a quarantine table.

    Returns the clean table.  Rerunning with the same folders resumes from the
    checkpoint and adds nothing twice.
    """
    out_root = out_root or work_path(spark, "views_ingest")
    checkpoint_root = checkpoint_root or f"{out_root}/_checkpoints"
    clean, _ = streams.ingest_views(_stream(spark, base_dir, "job_views", streams.VIEW_SCHEMA),
                                    out_root, checkpoint_root)
    return spark.read.schema(streams.VIEW_SCHEMA).parquet(clean)


def job_view_counts_hourly(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Views and distinct viewers per posting and event-time hour, from the stream."""
    out_root = out_root or work_path(spark, "hourly_counts")
    streams.write_batch_partials(_stream(spark, base_dir, "job_views", streams.VIEW_SCHEMA),
                                 streams.hourly_viewer_partials, f"{out_root}/partials", f"{out_root}/_checkpoint")
    partials = streams.read_partials(spark, f"{out_root}/partials", streams.HOURLY_PARTIAL_SCHEMA)
    return streams.hourly_counts_from_partials(partials)


def trending_jobs_sliding(spark: SparkSession, base_dir: str, out_root: str | None = None,
                          top: int = 5) -> DataFrame:
    """Most viewed postings per sliding hour window (every 15 minutes), from the stream."""
    out_root = out_root or work_path(spark, "trending")
    streams.write_batch_partials(_stream(spark, base_dir, "job_views", streams.VIEW_SCHEMA),
                                 streams.sliding_partials, f"{out_root}/partials", f"{out_root}/_checkpoint")
    partials = streams.read_partials(spark, f"{out_root}/partials", streams.SLIDING_PARTIAL_SCHEMA)
    return streams.trending_from_partials(partials, top)


def job_view_sessions(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Browsing sessions (30-minute inactivity gap) over the streamed views."""
    out_root = out_root or work_path(spark, "sessions")
    streams.write_batch_partials(_stream(spark, base_dir, "job_views", streams.VIEW_SCHEMA),
                                 streams.session_event_partials, f"{out_root}/partials", f"{out_root}/_checkpoint")
    events = streams.read_partials(spark, f"{out_root}/partials", streams.SESSION_PARTIAL_SCHEMA)
    return streams.view_sessions(events)


def streaming_view_positives(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Distinct view pairs, label 1, with their first view, maintained from the stream."""
    out_root = out_root or work_path(spark, "view_positives")
    streams.stream_view_positives(_stream(spark, base_dir, "job_views", streams.VIEW_SCHEMA),
                                  f"{out_root}/table", f"{out_root}/_checkpoint")
    return streams.first_view_table(spark, f"{out_root}/table")


def interest_stream_positives(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Interest-title positives, label 1, maintained from the interest stream."""
    out_root = out_root or work_path(spark, "interest_positives")
    streams.stream_interest_positives(_stream(spark, base_dir, "interests", streams.INTEREST_SCHEMA),
                                      _t(spark, base_dir, "jobs"), f"{out_root}/table", f"{out_root}/_checkpoint")
    return streams.interest_pair_table(spark, f"{out_root}/table")


def late_view_rows(spark: SparkSession, base_dir: str, delay: str = "1 hour") -> DataFrame:
    """View rows that a one-hour event-time watermark would discard."""
    return streams.late_rows(_t(spark, base_dir, "job_views", True), delay)


# ---------------------------------------------------------------- vectors and encoders

def text_embedding(spark: SparkSession, base_dir: str, encoder=None) -> DataFrame:
    """Each posting row's encoder input text with its unit vector."""
    enc = embedding.resolve_encoder(spark, encoder)
    jobs = _t(spark, base_dir, "jobs").select(id_text("job_id").alias("job_id"),
                                              embedding_text("title", "job_description").alias("text"))
    return embedding.encode(jobs, "text", enc)


def _write_and_read_vectors(spark: SparkSession, df: DataFrame, id_col: str, path: str, width: int) -> DataFrame:
    """Write vectors wide (one float column per dimension) and read them back."""
    write_wide_vectors(df, id_col, path, width)
    wide = spark.read.parquet(path)
    return wide.select(id_col, F.array(*[F.col(c) for c in dimension_columns(wide, id_col)]).alias("embedding"))


def job_vectors_build(spark: SparkSession, base_dir: str, encoder=None, out_path: str | None = None) -> DataFrame:
    """Encode every posting row (title + description) and store the vectors wide."""
    enc = embedding.resolve_encoder(spark, encoder)
    vectors = text_embedding(spark, base_dir, enc).select("job_id", "embedding")
    return _write_and_read_vectors(spark, vectors, "job_id", out_path or work_path(spark, "job_vectors"), enc.width)


def last_posting_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoder input per posting id, from its last jobs row in file order."""
    return (_t(spark, base_dir, "jobs", True).groupBy(id_text("job_id").alias("job_id"))
            .agg(F.max_by(embedding_text("title", "job_description"), SRC_ORDER).alias("text")))


def applicant_vectors_build(spark: SparkSession, base_dir: str, encoder=None,
                            out_path: str | None = None) -> DataFrame:
    """Encode each applicant's latest-ended position and store the vectors wide."""
    enc = embedding.resolve_encoder(spark, encoder)
    chosen = profiles.latest_by_end_date(_t(spark, base_dir, "experience", True))
    texts = chosen.select(id_text("applicant_id").alias("applicant_id"),
                          embedding_text("position_name", "job_description").alias("text"))
    vectors = embedding.encode(texts, "text", enc).select("applicant_id", "embedding")
    return _write_and_read_vectors(spark, vectors, "applicant_id", out_path or work_path(spark, "applicant_vectors"),
                                   enc.width)


def vector_table_backfill(spark: SparkSession, base_dir: str, encoder=None, table_root: str | None = None) -> DataFrame:
    """Encode postings the ground truth needs but the vector table lacks, and
    merge them into a versioned copy of the posting vector table.

    Added postings use their last jobs row in file order.  Stored vectors are
    kept exactly; a rerun finds nothing to add and changes nothing.  ``encoder``
    must be the one that made the stored vectors: the table keeps its settings,
    and a later run with another encoder fails, as cosines between the vectors
    of two encoders mean nothing.
    """
    store = storage.BucketedTable(spark, table_root or work_path(spark, "job_vectors_backfill"), ["job_id"])
    kept = store.read()
    stored = job_vectors(spark, base_dir) if kept is None else kept
    width = vector_width(stored)
    enc = embedding.resolve_encoder(spark, encoder, width or 384)
    made_by = stored.schema["embedding"].metadata.get("encoder", repr(enc))
    if made_by != repr(enc) or width not in (0, enc.width):
        raise ValueError(f"the stored vectors ({made_by}, {width} wide) cannot be mixed with those of {enc}")
    needed = positives(spark, base_dir).select("job_id").distinct()
    lacking = needed.join(stored.select("job_id"), "job_id", "left_anti")
    added = embedding.encode(last_posting_texts(spark, base_dir).join(lacking, "job_id", "left_semi"), "text", enc)
    new = _write(added.select("job_id", "embedding"), work_path(spark, "new_vectors"))
    if kept is None:
        new = stored.select("job_id", "embedding").unionByName(new)
    store.upsert(new, lambda rows: rows.withMetadata("embedding", {"encoder": repr(enc)}))
    return store.read()


def wide_vector_sink(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write applicant vectors wide, read them back in long (id, dim, value) form."""
    path = out_path or work_path(spark, "applicant_vectors_wide")
    write_wide_vectors(applicant_vectors(spark, base_dir), "applicant_id", path)
    return wide_to_long(spark.read.parquet(path), "applicant_id")


def csv_export(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the postings as CSV, replacing earlier output, and read it back as text."""
    path = out_path or work_path(spark, "jobs_csv")
    csv_io.write_csv(_t(spark, base_dir, "jobs"), path)
    return csv_io.read_csv_text(spark, path)


# ---------------------------------------------------------------- upserts

def job_postings_latest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the posting export into a one-row-per-posting table.

    Each stored row keeps its ordering key: ``updated_at``, then the time of its
    export file, then its place there.  So exports can be applied in any order,
    or again, and give the same table, and only the buckets of exported postings
    are rewritten.
    """
    store = storage.BucketedTable(spark, table_root or work_path(spark, "postings"), ["job_id"])
    rows = spark.read.parquet(table_path(base_dir, "jobs")).withColumn("_exported", F.col("_metadata.file_modification_time"))
    rows = src.with_file_order(rows).withColumn("_order", F.struct("_exported", SRC_ORDER)).drop("_exported", SRC_ORDER)
    store.upsert(rows, lambda both: profiles.latest_postings(both, "_order"))
    return store.read().select(*profiles.JOB_COLUMNS)


def labeled_pairs_merge(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the ground-truth positives into a stored labeled pair table."""
    root = table_root or work_path(spark, "labeled_pairs")
    return labels.upsert_positive_pairs(spark, root, positives(spark, base_dir))


#: Tables that hold rows of applicants.
APPLICANT_TABLES = ["experience", "job_views", "interests", "candidate_pairs", "applicant_vectors"]


def applicant_store(spark: SparkSession, root: str, table: str) -> storage.BucketedTable:
    """The stored copy of an applicant table below ``root``, in buckets by applicant."""
    return storage.BucketedTable(spark, f"{root}/{table}", ["applicant_id"])


def store_applicant_tables(spark: SparkSession, base_dir: str, root: str) -> None:
    """Store the applicant tables below ``root`` so that applicants can be erased from them.

    Rows keep their place in the file as ``src_order``.
    """
    for name in APPLICANT_TABLES:
        applicant_store(spark, root, name).upsert(_t(spark, base_dir, name, True), lambda rows: rows)


def applicant_erasure(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Erase the applicants listed in the one column of ``requests`` from every stored applicant table.

    Returns per table the rows before, removed and left, the last counted in the
    table as written.  Ids are compared without white space around them; repeated
    and unknown ones change nothing.  A run that was stopped is finished by the
    next, and no file of the tables holds an erased row afterwards.
    """
    report = []
    for name in APPLICANT_TABLES:
        store = applicant_store(spark, root, name)
        before = store.read().count()
        removed = store.erase("applicant_id", requests)
        report.append((name, before, removed, store.read().count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")


def approx_nearest_jobs(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Approximate k most similar postings per applicant (clustered search)."""
    return ranking.approx_nearest_jobs(applicant_vectors(spark, base_dir), job_vectors(spark, base_dir), k)


# ---------------------------------------------------------------- activity reports

def posting_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting: views, distinct viewers, positive pairs and candidate pairs."""
    return quality.posting_engagement(_t(spark, base_dir, "jobs"), _t(spark, base_dir, "job_views"),
                                      positives(spark, base_dir), _t(spark, base_dir, "candidate_pairs"))


def applicant_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: history rows, views, postings viewed, interests, positives, vector presence."""
    return quality.applicant_activity(_t(spark, base_dir, "experience"), _t(spark, base_dir, "job_views"),
                                      _t(spark, base_dir, "interests"), positives(spark, base_dir),
                                      applicant_vectors(spark, base_dir))


def top_jobs_per_applicant_trained(spark: SparkSession, base_dir: str, k: int = 10,
                                   model_path: str | None = None) -> DataFrame:
    """The k best postings per applicant by the trained model's probability
    (``candidate_pair_scoring``), ties by job_id as text."""
    scores = candidate_pair_scoring(spark, base_dir, model_path)
    return ranking.top_k_per_group(scores, "applicant_id", "job_id", "match_probability", k)


def approx_nearest_jobs_recall(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per applicant: how many of the exact k nearest postings the clustered
    search returns, and that share, for monitoring the approximate index."""
    # Both searches read the vectors several times, so they are gathered per id only once.
    root = work_path(spark, "vectors_to_search")
    av, jv = _write(applicant_vectors(spark, base_dir), f"{root}/applicants"), _write(job_vectors(spark, base_dir), f"{root}/postings")
    exact = ranking.nearest_jobs(av, jv, k).select("applicant_id", "job_id")
    approx_rows = ranking.approx_nearest_jobs(av, jv, k).select("applicant_id", "job_id", F.lit(1).alias("_hit"))
    return (exact.join(approx_rows, ["applicant_id", "job_id"], "left")
                 .groupBy("applicant_id")
                 .agg(F.count(F.lit(1)).alias("exact_rows"), F.count("_hit").alias("found"))
                 .withColumn("recall", F.col("found") / F.col("exact_rows")))


def view_to_interest_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting title: viewers, viewers who later stated a matching interest, share."""
    return quality.view_to_interest_conversion(_t(spark, base_dir, "job_views"), _t(spark, base_dir, "interests"),
                                               _t(spark, base_dir, "jobs"))
