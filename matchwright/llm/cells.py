"""Numbering rows and summing them in order without ever holding a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_totals(df: DataFrame, group: list[str], order: Column, value: Column, per_cell: int,
                   total: str = "before") -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the group that come earlier.

    ``order`` must be a bigint spread evenly over all 64-bit values, such as a
    seeded hash.  Each group is cut into ranges of that order holding about
    ``per_cell`` rows; a window runs inside each range, and only one row per
    range takes part in the running total over ranges.  Rows with equal order
    values are taken in the order of all their columns' hash.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("__n") / per_cell))).cast("int")
    sized = df.join(counts.select(*[F.col(c).alias(f"__g_{c}") for c in group], bits.alias("__bits")),
                    _same(group), "inner").drop(*[f"__g_{c}" for c in group])
    # The top bits of the order value, made unsigned, name the range.
    unsigned_top = F.shiftrightunsigned(order.bitwiseXOR(F.lit(-2**63)), 34)
    sized = sized.withColumns({
        "__order": order, "__value": value,
        "__cell": F.floor(unsigned_top / F.pow(F.lit(2.0), 30 - F.col("__bits"))).cast("long")})
    cells = sized.groupBy(*group, "__cell").agg(F.sum("__value").alias("__sum"))
    before = Window.partitionBy(*group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(*[F.col(c).alias(f"__g_{c}") for c in group], F.col("__cell").alias("__g_cell"),
                           F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    inside = (Window.partitionBy(*group, "__cell").orderBy("__order", "__tie")
              .rowsBetween(Window.unboundedPreceding, -1))
    out = (sized.withColumn("__tie", F.xxhash64(*[F.col(c) for c in df.columns]))
           .join(offsets, _same(group) & (F.col("__cell") == F.col("__g_cell")), "inner")
           .withColumn(total, F.col("__offset") + F.coalesce(F.sum("__value").over(inside), F.lit(0))))
    return out.select(*df.columns, total)


def _same(group: list[str]) -> Column:
    condition = F.lit(True)
    for c in group:
        condition = condition & F.col(c).eqNullSafe(F.col(f"__g_{c}"))
    return condition
