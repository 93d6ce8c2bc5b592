"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.llm.components import connected_components
from matchwright.llm.hashing import mix, shingle_sets, text_slices, word_hashes
from matchwright.llm.storage import written

WIDTH = 5
PERCENT = 75
#: 32 bands of 5 places: two sets with a similarity of 0.75 share a band with a
#: chance of 0.9998, those with 0.3 with one of 0.07.
BANDS = 32
ROWS = 5
#: Shingles compared at a time while signatures are made, and shingles of a block of sets.
BATCH = 1 << 15
BLOCK = 1 << 14


def super_minhash(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``places`` values for each set of hashes.

    Every element visits the places in an order of its own, a random permutation
    drawn step by step, and offers step + random at each; a place keeps the
    least offer.  All sets take each step together, and a set leaves as soon as
    every place holds less than the next step could offer.  The sets are not
    empty.
    """
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    best = np.full(len(sets) * places, np.inf)
    order = None
    for step in range(places):
        drawn = mix(elements, step + 1)
        offer = step + (drawn >> np.uint64(11)) * 2.0**-53
        pick = step + ((drawn & np.uint64(0x7FF)) * np.uint64(places - step) >> np.uint64(11)).astype(np.int64)
        if order is None:
            place = pick
        else:
            rows = np.arange(len(elements))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(best, owner * places + place, offer)
        waiting = best.reshape(-1, places).max(axis=1) >= step + 1
        going = waiting[owner]
        if not going.any():
            break
        if order is None:
            # The first step's swap, made only for the elements that go on.
            order = np.tile(np.arange(places, dtype=np.uint16), (int(going.sum()), 1))
            order[np.arange(len(order)), pick[going]] = 0
        else:
            order = order[going]
        elements, owner = elements[going], owner[going]
    return best.reshape(-1, places)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64), 99) | np.uint64(1)
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(*word_hashes(data, offsets), WIDTH)
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = np.array([(int(s.sum()), int(mix(s, 5).sum())) if len(s) else (0, 0) for s in sets], np.uint64)
            bands = np.zeros((len(sets), BANDS), np.int64)
            # Sets of like size take about as many steps, so they are signed together.
            order = np.argsort(sizes, kind="stable")
            order = order[sizes[order] > 0]
            cuts = np.searchsorted(np.cumsum(sizes[order]) // BATCH, np.arange(int(sizes.sum()) // BATCH + 2))
            for first, last in zip(cuts[:-1], cuts[1:]):
                if last > first:
                    chosen = order[first:last]
                    signed = super_minhash([sets[i] for i in chosen], BANDS * ROWS).view(np.uint64)
                    signed = mix(signed, 3) * seeds
                    bands[chosen] = mix(signed.reshape(-1, BANDS, ROWS).sum(axis=2), 4).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(sets)), pa.array(sizes), pa.array(keys[:, 0].view(np.int64)),
                pa.array(keys[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "key1", "key2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(*word_hashes(data, offsets), WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc_id", "shingles"])


def _root(joined: dict[int, int], x: int) -> int:
    while x in joined:
        x = joined[x]
    return x


def _compare(block: pa.Table) -> pa.Table:
    """Links between the probes and the members of a block, as few as join the same components."""
    probes = block.filter(block["probe"])
    members = block.filter(pc.invert(block["probe"]))
    found: list[tuple[int, int]] = []
    joined: dict[int, int] = {}
    if probes.num_rows and members.num_rows:
        sets = [np.frombuffer(x, np.uint64) for x in members["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        everything, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
        ids, parts = members["doc_id"].to_numpy(), members["part"].to_numpy()
        for doc, part, raw in zip(*(probes[c].to_pylist() for c in ("doc_id", "part", "shingles"))):
            own = np.frombuffer(raw, np.uint64)
            at = np.searchsorted(own, everything)
            at[at == len(own)] = 0
            shared = np.add.reduceat((own[at] == everything).astype(np.int64), starts)
            linked = (100 * shared >= PERCENT * (len(own) + sizes - shared)) & (parts != part)
            others, firsts = np.unique(parts[linked], return_index=True)
            for other, member in zip(others.tolist(), ids[linked][firsts].tolist()):
                a, b = _root(joined, part), _root(joined, other)
                if a != b:
                    joined[a] = b
                    found.append((doc, member))
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact links between the probes and the members of each group.

    ``groups`` has ``key``, ``doc_id``, ``part`` (the component so far), ``probe``
    and ``n_shingles``.  Large groups are cut into blocks of members and blocks
    of probes, and each pair of blocks is compared in a task of its own, which
    returns only links.  A probe is never compared with its own component.
    """
    sizes = groups.groupBy("key").agg(
        *[F.ceil(F.sum(F.when(F.col("probe") == p, F.col("n_shingles") + 64).otherwise(0)) / BLOCK).cast("int").alias(n)
          for p, n in ((True, "probe_blocks"), (False, "member_blocks"))])
    dealt = groups.join(sizes.where("probe_blocks > 0 and member_blocks > 0"), "key")
    own = F.when(F.col("probe"), F.col("probe_blocks")).otherwise(F.col("member_blocks"))
    other = F.when(F.col("probe"), F.col("member_blocks")).otherwise(F.col("probe_blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), own)
    dealt = dealt.withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), other - 1)))
    block = F.xxhash64("key", F.when(F.col("probe"), F.col("mine")).otherwise(F.col("theirs")),
                       F.when(F.col("probe"), F.col("theirs")).otherwise(F.col("mine")))
    dealt = dealt.select("doc_id", "part", "probe", block.alias("block")).join(sets, "doc_id")
    return dealt.groupBy("block").applyInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the document itself).
    A text of one to four words counts as one shingle; a null or empty text has
    none and links with nothing.  Rows with a null id are left out; rows that
    repeat an id are returned each, and a link of either is a link of the id.

    1. Documents with equal sets are grouped first; their smallest id stands for all.
    2. Documents that share a band meet.  The most central one of each band, by how
       many documents it meets, is compared with the others.
    3. What is not in the component of its band's centre yet is compared with
       every document of the band, in blocks, so no link between documents that
       met is missed.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = written(docs.mapInArrow(_sign, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"), "signatures")
    firsts = signed.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("first"))
    twins = written(signed.select("doc_id", "n_shingles", "key1", "key2").join(firsts, ["key1", "key2"], "left")
                    .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "equal-sets")

    # Two sets that small link only if they are equal.
    alone = signed.where("n_shingles > 2").join(twins.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    banded = alone.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "n_shingles", F.xxhash64("band", "value").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    met = written(banded.join(shared.where("low < high").select("key", "n"), "key"), "bands")
    central = met.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    wanted = central.select("doc_id")
    sets = written(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary")
                   .dropDuplicates(["doc_id"]), "shingles")

    weighed = met.join(central, "doc_id")
    centres = written(weighed.groupBy("key").agg(F.max(F.struct("weight", "doc_id", "n_shingles")).alias("c"))
                      .select("key", F.col("c.doc_id").alias("centre"), F.col("c.n_shingles").alias("size"),
                              F.col("c.weight").alias("weight")), "centres")
    # The most central documents are the centres of most bands, so each document meets few different ones.
    near = met.join(centres, "key").where("doc_id != centre").select("centre", "doc_id", "n_shingles", "size").distinct()
    members = near.select(F.col("centre").alias("key"), "doc_id", F.col("doc_id").alias("part"), F.lit(False).alias("probe"), "n_shingles")
    probes = (near.select(F.col("centre").alias("key"), F.col("size").alias("n_shingles")).distinct()
              .select("key", F.col("key").alias("doc_id"), F.col("key").alias("part"), F.lit(True).alias("probe"), "n_shingles"))
    links = written(_links(members.unionByName(probes), sets), "centre-links")

    roots = connected_components(links)
    parts = written(met.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select("key", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("part")), "parts")
    main = parts.join(centres, (parts["key"] == centres["key"]) & (F.col("doc_id") == F.col("centre"))).select(
        parts["key"], F.col("part").alias("main"))
    rest = parts.join(main, "key")
    groups = rest.withColumn("probe", F.lit(False)).unionByName(rest.where("part != main").withColumn("probe", F.lit(True)))
    more = _links(groups.drop("main"), sets)
    found = connected_components(links.unionByName(more))
    return (twins.join(found.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
