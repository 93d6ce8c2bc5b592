"""Cutting a table into shards of equal bytes by histogram sort, in DataFrame functions only.

Rows are ordered by a hash of their text and then of their id, so equal texts
stand together but even a text that fills a third of the table can be cut
between its copies.  The cut points come from exact byte counts between
candidate boundaries: wherever a cut point is not yet close enough, the range
around it is counted again with finer boundaries.  The rows then move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchwright.llm.storage import written

#: Bits of the key that one count adds; two 64-bit hashes give at most twelve counts.
DIGIT = 12
_TOP = 60


def _digits(key: Column, depth: int) -> Column:
    """The first ``depth`` digits of a key of two 60-bit numbers, as two numbers with the rest cut off."""
    high = min(depth * DIGIT, _TOP)
    low = max(0, depth * DIGIT - _TOP)
    return F.struct(F.shiftright(key["high"], _TOP - high).alias("high"), F.shiftright(key["low"], _TOP - low).alias("low"))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[tuple[int, int]]:
    """Keys at which shards 1, 2, ... begin, from (``key``, ``size``).

    The bytes before each splitter lie within ``tolerance`` of a shard's fair
    share from the exact place, or as near as a single key allows.  Each round
    counts only inside the ranges that still hold an open splitter, at most
    ``shards - 1`` of them, so what reaches the driver is bounded by the number
    of shards and not by the data.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    wanted = {i: i * total / shards for i in range(1, shards)}
    found: dict[int, tuple[int, int]] = {}
    ranges = {(0, 0): 0}  # digits so far -> bytes before the range
    for depth in range(1, 2 * _TOP // DIGIT + 1):
        if not wanted or not total:
            break
        inside = _digits(F.col("key"), depth - 1)
        rows = sizes if depth == 1 else sizes.where(F.concat_ws(":", inside["high"], inside["low"]).isin(
            [f"{h}:{low}" for h, low in ranges]))
        at = _digits(F.col("key"), depth)
        counts = rows.groupBy(at["high"].alias("high"), at["low"].alias("low")).agg(F.sum("size").alias("size")).collect()
        split_low = depth * DIGIT > _TOP
        before: dict[tuple[int, int], int] = {}
        open_ranges: dict[tuple[int, int], int] = {}
        for high, low, size in sorted(map(tuple, counts)):
            parent = (high, low >> DIGIT) if split_low else (high >> DIGIT, 0)
            start = before.get(parent, ranges[parent])
            before[parent] = start + size
            for i, place in list(wanted.items()):
                if start <= place <= start + size:
                    shift = (_TOP - min(depth * DIGIT, _TOP), _TOP - max(0, depth * DIGIT - _TOP))
                    if min(place - start, start + size - place) <= allowed or depth == 2 * _TOP // DIGIT:
                        after = place - start > start + size - place
                        low_end = low + (after and split_low)
                        found[i] = ((high + (after and not split_low)) << shift[0], low_end << shift[1] if split_low else 0)
                        del wanted[i]
                    else:
                        open_ranges[(high, low)] = start
        ranges = open_ranges
    return [found.get(i, (0, 0)) for i in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                   row_bytes: int = 8) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes and number the rows of each.

    All columns are returned with ``size`` (UTF-8 bytes of the text plus
    ``row_bytes``; a null text has none), ``shard`` and ``slot`` (0, 1, ... in
    the shard), which replace input columns of those names.  Copies of a text
    lie next to each other, in one shard unless a cut falls between them.  Rows
    that repeat an id and a text are separate rows.  An empty table gives an
    empty result.  The rows are written once, sorted by shard and slot.
    """
    names = [c for c in docs.columns if c not in ("size", "shard", "slot", "__key")]
    spread = lambda x: F.shiftrightunsigned(x, 64 - _TOP)
    keyed = docs.select(
        *names, (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + row_bytes).cast("long").alias("size"),
        F.struct(spread(F.xxhash64(text)).alias("high"), spread(F.xxhash64(F.lit(1), doc_id)).alias("low")).alias("__key"))
    splitters = find_splitters(written(keyed.select(F.col("__key").alias("key"), "size"), "shard-sizes"), shards)
    key, shard = F.col("__key"), F.lit(0)
    for high, low in splitters:
        shard = shard + ((key["high"] > high) | ((key["high"] == high) & (key["low"] >= low))).cast("int")
    # Sorted partitions are written with each row's place, so that later reads agree on it.
    placed = written(
        keyed.withColumn("shard", shard).repartitionByRange("shard", "__key").sortWithinPartitions("shard", "__key")
        .drop("__key").withColumn("__at", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("__at", 33)
    pieces = placed.groupBy("shard", part.alias("part")).agg(F.min("__at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written partition and shard border.
    pieces = F.broadcast(pieces.select(F.col("shard").alias("of"), "part", "first",
                                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return (placed.join(pieces, (F.col("shard") == F.col("of")) & (part == F.col("part")))
            .withColumn("slot", F.col("start") + F.col("__at") - F.col("first"))
            .select(*names, "size", "shard", "slot"))
