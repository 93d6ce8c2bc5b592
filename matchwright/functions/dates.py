"""Date parsing and whole-day arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchwright.functions.text import col_

# Accepted date shapes: 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

MICROS_PER_DAY = 86_400_000_000

# The default reference instant for tenure and recency.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def parse_date(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a real instant.

    Anything else (other formats, impossible dates, junk, null) is null.  The
    cast to ``timestamp_ntz`` is time-zone independent.
    """
    c = col_(c)
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("timestamp_ntz"))


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal for the reference instant."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored (so -1 h gives -1, 23 h gives 0)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")
