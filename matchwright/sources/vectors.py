"""Stored text-vector tables: wide on disk, ``array<float>`` in use.

On disk a vector table is an id column plus one float column per dimension
named ``dim_0`` ... ``dim_{d-1}`` (the width is whatever the encoder gave).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.functions.text import normalize_id
from matchwright.sources.tables import SRC_ORDER, MissingColumnsError, missing_columns

_NUMBER = re.compile(r"(\d+)$")


def dimension_columns(df: DataFrame, id_col: str) -> list[str]:
    """Dimension columns in numeric order of the number in their names.

    ``dim_2`` precedes ``dim_10``; names without a number sort by
    (length, name), which gives the same order for plain numeric names.
    """
    cols = [c for c in df.columns if c not in (id_col, SRC_ORDER)]

    def key(name: str):
        m = _NUMBER.search(name)
        return (0, int(m.group(1)), name) if m else (1, len(name), name)

    return sorted(cols, key=key)


def wide_to_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """One vector per trimmed id; when a trimmed id repeats, the last row wins.

    ``df`` must carry ``src_order``.  ``max_by`` is a partial aggregate, so a
    repeated id is reduced map-side before the shuffle.
    """
    if missing_columns(df, [id_col]):
        raise MissingColumnsError(f"vectors need the id column {id_col}, found {', '.join(df.columns)}")
    dims = dimension_columns(df, id_col)
    vec = F.array(*[F.col(c).cast("float") for c in dims])
    return (df.select(normalize_id(id_col).alias(id_col), vec.alias("embedding"), SRC_ORDER)
              .groupBy(id_col)
              .agg(F.max_by("embedding", SRC_ORDER).alias("embedding")))


def vectors_to_wide(df: DataFrame, id_col: str, width: int,
                    prefix: str = "dim_") -> DataFrame:
    """Wide form for storage: the id, then ``dim_0`` ... ``dim_{width-1}``."""
    return df.select(id_col, *[F.col("embedding")[i].alias(f"{prefix}{i}") for i in range(width)])


def vector_width(df: DataFrame) -> int:
    """Width of the vectors (read from one row; all rows share it)."""
    row = df.select(F.size("embedding").alias("w")).first()
    return 0 if row is None else int(row["w"])


def write_wide_vectors(df: DataFrame, id_col: str, path: str, width: int | None = None) -> int:
    """Write vectors as a wide Parquet table, replacing earlier output there."""
    width = vector_width(df) if width is None else width
    vectors_to_wide(df, id_col, width).write.mode("overwrite").parquet(path)
    return width


def wide_to_long(df: DataFrame, id_col: str) -> DataFrame:
    """Long form (id, dim, value) of a wide table, dim taken from the column name."""
    dims = dimension_columns(df, id_col)
    pairs = F.array(*[F.struct(F.lit(int(_NUMBER.search(c).group(1))).alias("dim"),
                               F.col(c).cast("float").alias("value")) for c in dims])
    return (df.select(id_col, F.inline(pairs)))
