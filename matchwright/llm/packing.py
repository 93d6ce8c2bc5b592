"""Packing tokenised documents into sequences of fixed capacity by bulk-synchronous best fit."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchwright.llm.storage import written
from matchwright.llm.token_counts import WHITE_SPACE

CAPACITY = 1024
END = 2
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that the tokenizer has besides those of its rank file; they are never split.
SPECIAL = {"<|endoftext|>": 50256}
#: Runs of white space that the splitting pattern can't take in one go.
LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{10000,}}")


def load_encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """An encoder from the lines of a rank file (token in base 64, then its id) that also knows the ``SPECIAL`` tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)
    special = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")

    def encode(text: str) -> np.ndarray:
        if not LONG_SPACE.search(text):
            return encoding.encode_to_numpy(text, allowed_special="all")
        ids: list[int] = []
        for part in special.split(text):
            at = 0
            for run in LONG_SPACE.finditer(part):
                # The last space of a run belongs to the word after it, if there is one.
                end = run.end() - (run.end() < len(part))
                ids += encoding.encode(part[at:run.start()], allowed_special="all")
                ids += encoding._encode_single_piece(part[run.start():end])
                at = end
            ids += encoding.encode(part[at:], allowed_special="all")
        return np.array(ids, np.uint32)

    return encode


def tokenized_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks_path: str | None = None,
                     capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of every document, closed by ``end`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian 32-bit numbers), and ``part``
    and ``rank``, which number the pieces of each length.  Only a document
    longer than ``capacity`` is cut, and only its first piece is shorter.  A null
    or empty text gives one piece that holds ``end``.  Rows that repeat an id are
    cut one by one.  ``ranks_path`` names the rank file of the tokenizer, by
    default that of the byte-level BPE in the folder ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks)
        seen: Counter[int] = Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            held = 0
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(body.as_py() or ""), end).astype("<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    stop = start + (capacity if piece else (len(ids) - 1) % capacity + 1)
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes(), part, seen[stop - start]))
                    seen[stop - start] += 1
                    start = stop
                held += len(ids)
                if held > 1 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

    return written(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                   .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, part int, rank long"),
                   "pieces", compression="zstd")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
             "part": pa.int32(), "rank": pa.int64()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def plan_best_fit(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit decreasing over runs of equal pieces and runs of equally filled sequences.

    ``lengths`` maps a length to its number of pieces.  Longest first, each run
    of pieces sweeps up the gaps from the smallest that can hold one.  Within a
    run, pieces go to sequences by rank, and a sequence keeps taking pieces while
    they fit, as it is then the best fit again; its gap is updated and the next
    run follows.  Pieces that find no gap open sequences.  There are at most
    ``capacity`` different lengths and gaps, so the plan's size does not depend
    on the number of pieces.

    Each entry says: pieces of ``length`` with ranks ``first`` to ``last`` go
    ``each`` to a sequence, from number ``sequence`` on, behind ``filled`` ids.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(lengths, reverse=True):
        rank, count = 0, lengths[length]
        for gap in [*sorted(g for g in gaps if g >= length), capacity]:
            each = gap // length
            while rank < count:
                if gap < capacity or gaps.get(gap):
                    if not gaps.get(gap):
                        break
                    sequence, size = gaps[gap].pop()
                else:
                    sequence, size = opened, -(-(count - rank) // each)
                    opened += size
                used = min(size, -(-(count - rank) // each))
                last = min(count, rank + used * each) - 1
                plan.append((length, rank, last, each, sequence, capacity - gap))
                short = (last - rank + 1) % each
                if used < size:
                    gaps[gap].append((sequence + used, size - used))
                if used - bool(short):
                    gaps.setdefault(gap - each * length, []).append((sequence, used - bool(short)))
                if short:
                    gaps.setdefault(gap - short * length, []).append((sequence + used - 1, 1))
                rank = last + 1
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence) to a table of pieces.

    ``pieces`` has ``length``, ``part`` and ``rank`` as made by
    ``tokenized_pieces``; all other columns are kept.  Every sequence is filled
    from 0 without gaps.  An empty table gives an empty result.
    """
    counts = written(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # At most one row for each possible length reaches the driver.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    ranked = pieces.join(starts, ["length", "part"]).withColumn("rank", F.col("ranks_before") + F.col("rank"))
    plan = pieces.sparkSession.createDataFrame(
        plan_best_fit(lengths, capacity), "of long, first long, last long, each long, sequence long, filled long")
    place = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last")))
            .withColumns({"sequence_id": F.col("sequence") + F.floor(place / F.col("each")),
                          "offset": F.col("filled") + place % F.col("each") * F.col("length")})
            .select(*[c for c in pieces.columns if c not in ("part", "rank")], "sequence_id", "offset"))


def packed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids.

    The ids themselves stay in the written table of pieces and do not move.
    """
    pieces = tokenized_pieces(docs, doc_id, text)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
