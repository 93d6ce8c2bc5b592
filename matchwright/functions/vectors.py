"""Vector math on ``array<float>`` columns, computed in double.

These are higher-order array expressions evaluated in the JVM; no Python
worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchwright.functions.text import col_


def _zero() -> Column:
    return F.lit(0.0).cast("double")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double (null when either side is null)."""
    products = F.zip_with(col_(a), col_(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, _zero(), lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    """Euclidean length in double."""
    return F.sqrt(F.aggregate(col_(a), _zero(), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def check_same_width(a: Column | str, b: Column | str) -> Column:
    """Fail the job when two present vectors differ in width; else true."""
    a, b = col_(a), col_(b)
    return F.when(a.isNotNull() & b.isNotNull() & (F.size(a) != F.size(b)),
                  F.raise_error(F.concat(F.lit("vector widths differ: "),
                                         F.size(a).cast("string"), F.lit(" vs "),
                                         F.size(b).cast("string")))).otherwise(F.lit(True))


def cosine(a: Column | str, b: Column | str,
           norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """Cosine similarity in double; 0.0 when a vector is missing or all zero.

    ``norm_a`` / ``norm_b`` may carry lengths computed once per entity before
    a join, so each pair only pays for the dot product.  Unequal widths fail.
    """
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    value = F.try_divide(dot(a, b), na * nb)
    return F.when(check_same_width(a, b), F.coalesce(value, _zero()))


def scale(a: Column | str, factor: Column | float) -> Column:
    """Every element multiplied by ``factor``, kept as float."""
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.transform(col_(a), lambda x: (x * f).cast("float"))


def l2_normalize(a: Column | str) -> Column:
    """The vector divided by its length (in double, stored as float).

    A zero vector stays all zeros.
    """
    a = col_(a)
    n = norm(a)
    return F.transform(a, lambda x: F.when(n > 0, x.cast("double") / n)
                       .otherwise(_zero()).cast("float"))
