"""Text column helpers.

All helpers build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that count as a missing text value, besides null.
MISSING_TEXT_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null"]

# Surrounding white space: spaces, tabs, newlines and Unicode spaces.
_STRIP_PATTERN = r"(?U)^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col_(c), _STRIP_PATTERN, "")


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of the missing-text tokens."""
    c = col_(c)
    return c.isNull() | c.isin(MISSING_TEXT_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """The value, or null when it is missing."""
    c = col_(c)
    return F.when(~is_missing(c), c)


def missing_to_empty(c: Column | str) -> Column:
    """The value, or the empty string when it is missing."""
    c = col_(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def id_text(c: Column | str) -> Column:
    """An id as decimal text (ids are 64-bit integers in the raw tables)."""
    return col_(c).cast("string")


def normalize_id(c: Column | str) -> Column:
    """An id as text without surrounding white space."""
    return strip(col_(c).cast("string"))


def normalize_title(c: Column | str) -> Column:
    """Trimmed, lower-cased title; inner spaces and punctuation stay."""
    return F.lower(strip(c))


def join_fields(*cols: Column | str) -> Column:
    """Fields joined by single spaces, each missing field as the empty string.

    Unlike a bare ``concat_ws`` an empty field keeps its separator, so an
    empty middle field leaves a double space.
    """
    return F.concat_ws(" ", *[missing_to_empty(c) for c in cols])


def job_full_text(title="title", position="position", industry="industry",
                  description="job_description", requirements="requirements") -> Column:
    """Posting text: title, position, industry, description and requirements,
    space-joined with missing values empty, then trimmed."""
    return strip(join_fields(title, position, industry, description, requirements))


def embedding_text(first: Column | str, second: Column | str) -> Column:
    """Encoder input: two fields joined by one space, missing as empty, untrimmed."""
    return join_fields(first, second)
