"""As-of totals: what was known of a key at each of many moments.

Facts and moments are merged in time order instead of being joined, so the work
grows with their sum and not with their product.  Running totals are taken
inside one day of one key, and a small table of days carries them from day to
day; no window ever holds all rows of a busy key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """A total that can be continued: of a later part of the rows given that of the earlier ones.

    ``kind`` is ``sum`` (0 without rows), ``max`` (null without rows) or ``list``
    (all values in no particular order; for few values per key).
    """

    kind: str
    value: Column

    def over(self, column: str) -> Column:
        return {"sum": F.sum, "max": F.max, "list": F.collect_list}[self.kind](column)

    def joined(self, before: str, now: str) -> Column:
        if self.kind == "sum":
            return F.coalesce(before, F.lit(0)) + F.coalesce(now, F.lit(0))
        if self.kind == "max":
            return F.greatest(before, now)
        return F.concat(F.coalesce(before, F.array()), F.coalesce(now, F.array()))


def known_by(moments: DataFrame, facts: DataFrame, key: str, at: str, dated: Column, totals: dict[str, Total]) -> DataFrame:
    """Add to each row of ``moments`` totals over the facts of its ``key`` dated at or before its time ``at``.

    ``dated`` is a fact's time; facts without one are never known.  Moments
    without a key or time are left out.  A fact dated later than a moment cannot
    change its row.
    """
    known = facts.select(F.col(key).alias("_key"), dated.alias("_at"), *[t.value.alias(f"_now_{n}") for n, t in totals.items()])
    asked = moments.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*moments.columns).alias("_moment"))
    rows = known.unionByName(asked, allowMissingColumns=True).where("_key is not null and _at is not null")
    rows = rows.withColumn("_day", F.col("_at").cast("date"))
    # Rows of the same instant count as known to each other.
    so_far = Window.partitionBy("_key", "_day").orderBy("_at")
    earlier_days = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_key", "_day").agg(*[t.over(f"_now_{n}").alias(f"_day_{n}") for n, t in totals.items()])
    carried = days.select("_key", "_day", *[
        (F.flatten(F.collect_list(f"_day_{n}").over(earlier_days)) if t.kind == "list" else t.over(f"_day_{n}").over(earlier_days))
        .alias(f"_before_{n}") for n, t in totals.items()])
    inside = rows.withColumns({f"_now_{n}": t.over(f"_now_{n}").over(so_far) for n, t in totals.items()}).where("_moment is not null")
    return inside.join(carried, ["_key", "_day"]).select(
        "_moment.*", *[t.joined(f"_before_{n}", f"_now_{n}").alias(n) for n, t in totals.items()])
