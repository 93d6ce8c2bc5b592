"""Corpus-wide removal of repeated lines, with small edits allowed, in DataFrame functions only.

Two lines within ``edits`` edits of each other must agree on at least one of
``edits + 1`` equal segments of the shorter line.  So each line is indexed
under its own segments and probes, for every length it can match, the few
substrings at which such a segment can begin.  Lines that meet under a key are
verified with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.llm.storage import written

EDITS = 2
MIN_CHARS = 20
#: Cells of line ids that are broadcast to pick out the lines to compare.
CELLS = 1 << 20


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` when a line is cut into ``edits + 1`` even parts."""
    parts = edits + 1
    short = F.floor(length / parts)
    first_long = parts - length % parts
    return i * short + F.greatest(F.lit(i) - first_long, F.lit(0)), short + F.when(F.lit(i) >= first_long, 1).otherwise(0)


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """All keys of a line as an array of (key, indexed): its own segments, and the substrings that it probes.

    A line probes only lines of its own length or up to ``edits`` characters
    shorter; longer ones probe it.  Begin positions follow from how many edits
    can lie before and after the segment.
    """
    keys = []
    for shorter_by in range(edits + 1):
        other = length - shorter_by
        for i in range(edits + 1):
            start, size = _segment(other, i, edits)
            low = max(-i, shorter_by - (edits - i))
            high = min(i, shorter_by + (edits - i))
            for shift in range(low, high + 1):
                text = F.substring(line, (start + shift + 1).cast("int"), size.cast("int"))
                key = F.xxhash64(other.cast("int"), F.lit(i), text)
                keys.append(F.struct(key.alias("key"), F.lit(shorter_by == 0 and shift == 0).alias("indexed")))
    return F.array(*keys)


def _sketched(lines: DataFrame) -> DataFrame:
    """Add ``bits``: 64 parity bits of the line's character pairs, of which each edit flips at most four."""
    chars = lines.withColumn("chars", F.split("line", ""))
    pairs = F.zip_with("chars", F.slice("chars", 2, F.greatest(F.size("chars"), F.lit(1))),
                       lambda a, b: F.pmod(F.hash(a, b), F.lit(64)))
    return chars.withColumn("bits", F.aggregate(
        pairs, F.lit(0).cast("long"), lambda bits, p: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), p)))).drop("chars")


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether the texts in columns ``a`` and ``b``, neither empty, lie within ``edits`` edits of each other.

    Only the ``2 * edits + 1`` diagonals around the main one can matter, and each
    is one bit.  For every character of ``b`` a mask says on which diagonals ``a``
    has the same one.  Row ``e`` of the state holds the diagonals that are reached
    with at most ``e`` edits; shifts and masks move them all on at once.
    """
    width = 2 * edits + 1

    def mask(chars: Column, char: Column, at: Column) -> Column:
        bits = [F.when(F.get(chars, at + (d - edits)) == char, 1 << d).otherwise(0) for d in range(width)]
        return sum(bits[1:], bits[0])

    def move(rows: Column, same: Column) -> Column:
        after = [rows["r0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            fewer = rows[f"r{e - 1}"]
            # One edit more: a replaced character, one that only b has, one that only a has.
            edited = fewer.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(after[-1], 1))
            after.append(rows[f"r{e}"].bitwiseAND(same).bitwiseOR(edited).bitwiseAND(F.lit((1 << width) - 1)))
        return F.struct(*[row.alias(f"r{e}") for e, row in enumerate(after)])

    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << edits).alias(f"r{e}") for e in range(edits + 1)])
    ahead = F.length(a) - F.length(b)
    # The outer function binds the characters of a, so that they are split once.
    reached = F.transform(F.array(F.split(a, "")), lambda chars: F.aggregate(
        F.transform(F.split(b, ""), lambda char, at: mask(chars, char, at)), start, move, lambda rows: rows[f"r{edits}"]))[0]
    return F.when(F.abs(ahead) <= edits, F.call_function("shiftright", reached, ahead + edits) % 2 == 1).otherwise(False)


def repeated_lines(lines: DataFrame, firsts: DataFrame, edits: int = EDITS) -> DataFrame:
    """Ids of lines that lie within ``edits`` edits of an earlier, different one.

    ``lines`` has ``line_id`` (bigint, one for each distinct text) and ``line``,
    longer than ``edits`` characters; rows may repeat.  ``firsts`` gives each
    ``line_id`` its ``place`` (any type with an order; no two alike).  The result
    has one row per repeated line: ``line_id`` and ``earlier_place``, where the
    first line that it repeats stands.
    """
    keyed = lines.select("line_id", F.explode(segment_keys(F.col("line"), F.length("line"), edits)).alias("k"))
    # Dealt out by key once, for both the count of lines per key and the join with it.
    keyed = keyed.select("line_id", "k.key", "k.indexed").repartition("key")
    # Most keys belong to one line only; those of several lines are few.
    shared = (keyed.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"),
                                       F.max("indexed").alias("indexed"))
              .where("indexed and low < high").select("key"))
    meeting = written(keyed.join(shared, "key").distinct(), "line-meetings")
    # At most CELLS rows are broadcast; they spare most other lines the shuffle.
    ids = meeting.select("line_id").distinct()
    cells = F.broadcast(ids.select(F.pmod("line_id", F.lit(CELLS)).alias("cell")).distinct())
    texts = (lines.join(cells, F.pmod("line_id", F.lit(CELLS)) == F.col("cell"), "left_semi").join(ids, "line_id", "left_semi")
             .groupBy("line_id").agg(F.first("line").alias("line")).join(firsts, "line_id"))
    texts = written(_sketched(texts), "line-texts")
    entries = meeting.join(texts.select("line_id", "bits"), "line_id")
    index = entries.where("indexed").select("key", F.col("line_id").alias("a"), F.col("bits").alias("a_bits"))
    probe = entries.select(F.col("key").alias("probed"), F.col("line_id").alias("b"), F.col("bits").alias("b_bits"))
    # The parity bits reject nearly all lines that share a segment but differ in more than a few characters.
    near = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= 4 * edits
    pairs = written(index.join(probe, (F.col("key") == F.col("probed")) & (F.col("a") != F.col("b")) & near)
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    sides = [texts.select(F.col("line_id").alias(s), F.col("line").alias(f"{s}_line"), F.col("place").alias(f"{s}_place"))
             for s in ("a", "b")]
    later = F.when(F.col("a_place") < F.col("b_place"), F.col("b")).otherwise(F.col("a"))
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(within_edits("a_line", "b_line", edits))
            .groupBy(later.alias("line_id")).agg(F.min(F.least("a_place", "b_place")).alias("earlier_place")))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = EDITS,
                min_chars: int = MIN_CHARS, row: str | None = None) -> DataFrame:
    """Remove from each document the lines that already occurred in the corpus, up to ``edits`` edits.

    Lines are compared as they stand, without white space at their ends.  The
    first occurrence, by document id and then by place in the text, stays; a
    line also goes if a line within ``edits`` edits occurred earlier.  Lines
    under ``min_chars`` characters always stay.  All columns are returned, with
    ``text`` replaced by what is left and ``n_lines`` and ``n_removed`` added
    (they replace input columns of those names).  A null text stays null and an
    empty one empty, with nothing removed; a document whose lines all occurred
    before keeps its row with an empty text.  Rows with a null id come last in
    the order; rows that repeat an id count as one document read again, so of
    equal lines at the same place of such rows none is removed.  If ``row`` names
    a column that numbers the rows, each row is a document of its own instead.
    """
    stripped = F.trim("l", F.lit(" \t\r\x0b\x0c"))
    number = F.col(row) if row else F.lit(0)
    placed = (docs.select(F.col(doc_id).alias("d"), number.cast("long").alias("r"), F.posexplode(F.split(text, "\n")).alias("p", "l"))
              .select(F.coalesce("d", F.lit(2**63 - 1)).alias("d"), "r", "p", stripped.alias("line"))
              .where(F.length("line") >= max(min_chars, edits + 1)))
    placed = placed.withColumn("line_id", F.xxhash64("line"))
    firsts = written(placed.groupBy("line_id").agg(F.min(F.struct("d", "r", "p")).alias("place")), "lines")
    near = repeated_lines(placed.select("line_id", "line"), firsts, edits).select("line_id", F.lit(True).alias("near"))
    known = firsts.join(near, "line_id", "left")
    removed = (placed.select("line_id", "d", "r", "p").join(known, "line_id")
               .where((F.struct("d", "r", "p") > F.col("place")) | F.col("near"))
               .groupBy(F.col("d").alias("__d"), F.col("r").alias("__r")).agg(F.collect_set("p").alias("__places")))
    lines = F.split(text, "\n")
    left = F.filter(F.transform(lines, lambda x, i: F.struct(x.alias("x"), i.alias("i"))),
                    lambda e: ~F.array_contains("__places", e["i"]))
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return (docs.select(*names, F.coalesce(doc_id, F.lit(2**63 - 1)).alias("__d"), number.cast("long").alias("__r"))
            .join(removed, ["__d", "__r"], "left")
            .withColumns({"n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
                          "n_removed": F.coalesce(F.size("__places"), F.lit(0)).cast("long"),
                          text: F.when(F.col("__places").isNull(), F.col(text))
                                .otherwise(F.array_join(F.transform(left, lambda e: e["x"]), "\n"))})
            .select(*names, "n_lines", "n_removed"))
