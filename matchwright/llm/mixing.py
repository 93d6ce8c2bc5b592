"""Mixing sources to target weights by whole blocks, in DataFrame functions only.

The documents are dealt into shards, and in each shard the mix is planned in
blocks of equal numbers of words.  Highest quotients (Sainte-Laguë: target over
1, 3, 5, ...) decide how many of the shard's blocks each source gets; a seeded
order decides which of its blocks a source gives once more than the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchwright.llm.cells import running_totals
from matchwright.llm.hashing import WORD
from matchwright.llm.storage import written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def capped_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size): its share of all words by weight.

    Sources take the weights in order of their names' code points, null last,
    starting over as needed.  No target exceeds ``max_repeats`` times its
    source's size; what is cut off is shared among the others by weight.

    Capping goes by size per weight: the sources with the least of it reach
    their caps first, so the level at which the rest share follows from running
    sums over that order.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(position, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("cap", max_repeats * F.col("source_size").cast("double"))
    rows = rows.withColumn("fill", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("fill", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "left": F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "heavy": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))})
    # The first source whose fair level lies within its cap sets the level for itself and all after it.
    # First means first in the order of the sums, also among sources of equal fill.
    level = F.min(F.when(F.col("left") / F.col("heavy") <= F.col("fill"),
                         F.struct("fill", F.col("source").isNull().alias("unnamed"), "source", (F.col("left") / F.col("heavy")).alias("at")))).over(everything)
    return (rows.withColumn("level", level["at"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "weight", "target"))


def block_quotas(wanted: DataFrame) -> DataFrame:
    """Add ``quota``: the blocks that each source gets in its shard under highest quotients.

    ``wanted`` has ``shard``, ``source`` and ``blocks``, the fractional number
    of blocks that would be exact.  The shard's seats are their rounded sum.
    Taking the highest quotients ``blocks / (2 k + 1)`` one by one gives every
    source its whole part less one in any case, so only the last few seats are
    ranked.
    """
    shard = Window.partitionBy("shard")
    rows = wanted.withColumn("sure", F.greatest(F.floor("blocks") - 1, F.lit(0)))
    rows = rows.withColumn("open", F.round(F.sum("blocks").over(shard)) - F.sum("sure").over(shard))
    claims = rows.select("shard", "source", "open", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(3)), lambda k: F.col("blocks") / (2 * (F.col("sure") + k) + 1))).alias("k", "quotient"))
    best_first = shard.orderBy(F.desc("quotient"), F.col("source").isNull(), "source", "k")
    won = (claims.where("quotient > 0").withColumn("rank", F.row_number().over(best_first)).where("rank <= open")
           .groupBy(F.col("shard").alias("in_shard"), F.col("source").alias("winner")).agg(F.count(F.lit(1)).alias("more")))
    return (rows.join(won, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("winner")), "left")
            .withColumn("quota", F.col("sure") + F.coalesce("more", F.lit(0)))
            .drop("in_shard", "winner", "more", "open", "sure"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, shards: int = 16,
                blocks_per_source: int = 4000, seed: int = 7, rows_per_cell: int = 20_000,
                row: str | None = None) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``shard`` and ``taken``.  In each shard a source's documents are
    laid end to end in a seeded order and cut into equal blocks of words.  A
    source with quota q over n blocks gives each block q div n times, and the
    first q mod n blocks of the seeded order once more, so it misses its target
    by about half a block per shard; the smallest source has
    ``blocks_per_source`` blocks in all.  A document counts for the words that
    fall into taken blocks, repeats included, at most ``max_repeats`` times its
    size.  A null or empty text has size 0 and takes nothing; a null source is a
    source of its own; an empty table gives an empty result.  Rows that repeat
    an id are mixed as separate rows.  If ``row`` names a column that numbers the
    rows, it is returned as ``row`` too, and rows without an id are drawn by it.
    """
    carried = [F.col(row).alias("row")] if row else []
    drawn_by = F.coalesce(F.col(doc_id), F.col(row)) if row else F.col(doc_id)
    sized = written(docs.select(
        F.col(doc_id).alias("doc_id"), *carried, F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), drawn_by), F.lit(shards)).cast("int").alias("shard")), "mix-sizes")
    parts = sized.groupBy("shard", "source").agg(F.sum("size").alias("part_size"))
    totals = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = capped_targets(totals, weights, max_repeats)
    smallest = F.min(F.when(F.col("source_size") > 0, F.col("source_size"))).over(Window.partitionBy())
    targets = targets.withColumn("block", F.greatest(F.lit(1.0), smallest / blocks_per_source))
    targets = targets.withColumnRenamed("source", "of")
    # A shard wants of each source what it holds of it, so the shards' targets add up to the source's.
    wanted = (parts.where("part_size > 0").join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "weight")
              .withColumn("blocks", F.col("target") * F.col("part_size") / F.col("source_size") / F.col("block")))
    plan = block_quotas(wanted)
    words = F.least(F.col("quota") * F.col("block"), F.lit(float(max_repeats)) * F.col("part_size"))
    plan = plan.withColumn("full", F.floor(words / F.col("part_size")))
    # Words from the start of the seeded order that are given once more than the rest.
    plan = plan.select(F.col("shard").alias("in_shard"), F.col("source").alias("of"), "full",
                       F.round(words - F.col("full") * F.col("part_size")).cast("long").alias("once_more"))
    order = F.xxhash64(F.lit(seed + 1), F.coalesce("doc_id", "row") if row else F.col("doc_id"))
    placed = running_totals(sized, ["shard", "source"], order, F.col("size"), rows_per_cell)
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("once_more") - F.col("before")))
    taken = F.coalesce(F.col("full") * F.col("size") + extra, F.lit(0)).cast("long")
    placed = placed.join(plan, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("of")), "left")
    sources = targets.select(F.col("of").alias("name"), "source_size", "target")
    return (placed.withColumn("taken", taken).join(sources, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", "shard", "taken", *(["row"] if row else [])))
