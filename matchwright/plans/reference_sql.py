"""Reference SQL (DuckDB dialect) for jobs whose result SQL states exactly.

Each file in ``sql/`` computes one job's result over the raw tables registered
as views under their own names.  The test suite runs them in DuckDB and
compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file computing the same result.
REFERENCE_SQL_FILES = {
    "interest_stream_positives": "interest_pairs.sql",
    "raw_tables_load": "raw_table_counts.sql",
    "job_full_text": "job_full_text.sql",
    "experience_tenure_years": "experience_tenure_years.sql",
    "missing_embedding_rates": "missing_embedding_rates.sql",
    "missing_embedding_ids": "missing_embedding_ids.sql",
    "embedding_coverage_report": "embedding_coverage.sql",
    "views_enriched": "views_enriched.sql",
    "job_view_counts_hourly": "hourly_view_counts.sql",
    "trending_jobs_sliding": "trending_sliding.sql",
    "job_view_sessions": "view_sessions.sql",
    "streaming_view_positives": "first_view_pairs.sql",
    "views_stream_ingest": "clean_views.sql",
    "posting_engagement": "posting_engagement.sql",
    "applicant_activity": "applicant_activity.sql",
    "view_to_interest_conversion": "view_to_interest_conversion.sql",
    "interest_titles_similar": "similar_titles.sql",
}


# Jobs whose result depends on file order.  Their SQL reads ``<table>_ordered``
# views: the same tables with DuckDB's ``file_row_number`` column.
ORDERED_SQL_FILES = {
    "applicant_experience_profile": "experience_profile_ordered.sql",
    "applicant_interest_text": "interest_text_ordered.sql",
    "latest_experience_by_end_date": "latest_by_end_date_ordered.sql",
    "latest_experience_by_created_at": "latest_by_created_at_ordered.sql",
    "pair_location_flags": "pair_location_flags_ordered.sql",
    "pair_embedding_similarity": "pair_similarity_ordered.sql",
    "scoring_context_latest_row": "scoring_context_ordered.sql",
    "scoring_features_latest_row": "scoring_features_ordered.sql",
    "embedding_input_text": "embedding_input_text_ordered.sql",
    "classification_report": "classification_report_ordered.sql",
    "job_postings_latest": "postings_latest_ordered.sql",
    "late_view_rows": "late_view_rows_ordered.sql",
}


def sql_text(file_name: str) -> str:
    """The SQL text of one reference file."""
    return (_SQL_DIR / file_name).read_text()


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {name: sql_text(f) for name, f in REFERENCE_SQL_FILES.items()}
