"""Reading the raw matching tables.

Raw tables are Parquet folders or files.  Row order carries meaning in a few
operators ("the last row in file order"), so every scan can attach
``src_order``: a 64-bit number, the file's position in the sorted file list
times 2**40 plus the row's index within its file.  It is unique, orderable,
cheap to shuffle (no path strings travel with the rows) and independent of
how Spark later splits or shuffles the rows.  Operators only need *some*
orderable ``src_order`` column, so tests can supply plain integers instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.session import table_path

# The five raw tables the pipeline consumes and the columns each must carry.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "jobs": ["job_id", "title", "position", "company", "city", "state_name",
             "state_code", "job_description"],
    "experience": ["applicant_id", "position_name", "employer_name", "city",
                   "state_name", "state_code", "start_date", "end_date"],
    "job_text": ["job_id", "text"],
    "job_views": ["applicant_id", "job_id", "title", "company", "view_start", "view_end"],
    "interests": ["applicant_id", "position_of_interest", "created_at"],
}

RAW_TABLES = list(REQUIRED_COLUMNS)

SRC_ORDER = "src_order"


ROWS_PER_FILE_BITS = 40

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/+"


def _path_key(c: F.Column) -> F.Column:
    """A file path without its scheme prefix, the same for both spellings
    Spark uses ('file:/x' in metadata, 'file:///x' in file listings)."""
    return F.regexp_replace(c, _SCHEME, "/")


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach ``src_order`` (file ordinal << 40 | row index) to a Parquet scan.

    The file list comes from the scan's own listing on the driver (one entry
    per file, so its size is bounded by the file count, never by the rows); a
    table of one file needs no lookup at all.
    """
    spark = df.sparkSession
    row = F.col("_metadata.row_index")
    files = sorted({re.sub(_SCHEME, "/", f) for f in df.inputFiles()})
    if len(files) <= 1:
        return df.withColumn(SRC_ORDER, row)
    # One row per file, made without Python workers and sent to the scan, whose rows stay where they are.
    ordinals = F.broadcast(spark.range(len(files)).select(
        F.col("id").alias("_file_ordinal"), F.element_at(F.lit(files), F.col("id").cast("int") + 1).alias("_file_key")))
    keyed = (df.withColumn("_file_key", _path_key(F.col("_metadata.file_path")))
               .withColumn("_file_row", row))
    joined = keyed.join(ordinals, "_file_key")
    order = F.shiftleft(F.col("_file_ordinal"), ROWS_PER_FILE_BITS) + F.col("_file_row")
    return joined.withColumn(SRC_ORDER, order).drop("_file_key", "_file_ordinal", "_file_row")


def read_table(spark: SparkSession, base_dir: str, name: str,
               with_order: bool = False) -> DataFrame:
    """Read table ``name`` below ``base_dir``; optionally attach ``src_order``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return with_file_order(df) if with_order else df


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required column names absent from ``df`` (exact, case-sensitive names)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


class MissingColumnsError(ValueError):
    """A table lacks columns that the pipeline requires."""


def check_required(tables: dict[str, DataFrame],
                   required: dict[str, list[str]] | None = None) -> None:
    """Fail naming every table and missing column, before any row is read."""
    required = REQUIRED_COLUMNS if required is None else required
    problems = []
    for name, cols in required.items():
        if name not in tables:
            continue
        missing = missing_columns(tables[name], cols)
        if missing:
            problems.append(f"{name}: {', '.join(missing)}")
    if problems:
        raise MissingColumnsError("missing required columns -- " + "; ".join(problems))


def required_columns_report(spark: SparkSession, tables: dict[str, DataFrame],
                            required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (table, required column) with ``present``; reads schemas only."""
    required = REQUIRED_COLUMNS if required is None else required
    rows = [(name, col, col in set(tables[name].columns))
            for name, cols in required.items() if name in tables for col in cols]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean")


def load_raw_tables(spark: SparkSession, base_dir: str, with_order: bool = True,
                    names: list[str] | None = None) -> dict[str, DataFrame]:
    """Load and validate the raw tables; fails naming missing columns."""
    names = RAW_TABLES if names is None else names
    tables = {n: read_table(spark, base_dir, n, with_order=with_order) for n in names}
    check_required({n: t.drop(SRC_ORDER) if SRC_ORDER in t.columns else t
                    for n, t in tables.items()})
    return tables


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts per table, one aggregate per table joined by union.

    Counting a Parquet scan with no columns reads only file footers.
    """
    parts = []
    for name, df in tables.items():
        data_cols = [c for c in df.columns if c != SRC_ORDER]
        parts.append(df.select().agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(data_cols)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order, numbered from 1.

    Ordering by ``src_order`` with a limit is a bounded top-n scan: each task
    keeps at most ``n`` rows, so no shuffle of the table happens.
    """
    cols = [c for c in df.columns if c != SRC_ORDER]
    first = df.orderBy(SRC_ORDER).limit(n)
    from pyspark.sql import Window
    return first.select(F.row_number().over(Window.orderBy(SRC_ORDER)).cast("bigint")
                        .alias("row_number"), *cols)
