"""How far the values of features move away from those of an earlier time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Decimals that values keep, which bounds how many different ones there are.
DECIMALS = 6


def monthly_value_counts(rows: DataFrame, features: list[str], at: str, cutoff: Column) -> DataFrame:
    """Rows per ``month`` (its first day; null for all before ``cutoff``), ``feature`` and rounded ``value``."""
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.round(F.col(name).cast("double"), DECIMALS).alias("value")) for name in features])
    return (rows.select(F.when(F.col(at) >= cutoff, F.trunc(at, "month")).alias("month"), F.explode(values).alias("v"))
            .groupBy("month", "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n")))


def monthly_drift(counts: DataFrame) -> DataFrame:
    """The greatest distance between the cumulative shares of each month's values and of those before the cutoff.

    ``counts`` comes from ``monthly_value_counts`` and is read several times, so
    it should be a written table.  Only the counts of different values are put in
    order, never the rows.  The distance is null if nothing lies before the cutoff.
    """
    earlier = counts.where("month is null").select("feature", "value", F.col("n").alias("base"), F.lit(0).cast("bigint").alias("n"))
    months = counts.where("month is not null")
    # One row per month and feature.
    totals = (months.groupBy("month", "feature").agg(F.sum("n").alias("month_rows"))
              .join(earlier.groupBy("feature").agg(F.sum("base").alias("baseline_rows")), "feature", "left").fillna(0, ["baseline_rows"]))
    both = (months.select("month", "feature", "value", F.lit(0).cast("bigint").alias("base"), "n")
            .unionByName(earlier.join(F.broadcast(totals.select("month", "feature")), "feature"))
            .groupBy("month", "feature", "value").agg(F.sum("base").alias("base"), F.sum("n").alias("n")))
    up_to = Window.partitionBy("month", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = (both.select("month", "feature", F.sum("base").over(up_to).alias("base"), F.sum("n").over(up_to).alias("n"))
              .join(F.broadcast(totals), ["month", "feature"]))
    apart = F.abs(F.try_divide("base", "baseline_rows") - F.col("n") / F.col("month_rows"))
    return shares.groupBy("month", "feature", "baseline_rows", "month_rows").agg(F.max(apart).alias("distance"))
