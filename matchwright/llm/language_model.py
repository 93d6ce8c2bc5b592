"""Scoring texts with a smoothed trigram model run as a weighted backoff automaton.

The automaton has a state for every pair of words seen in training, one for
every word and one without history.  A state has an arc for every word that
followed it; any other word takes the state's failure arc, at its cost, to the
state with one word less of history.  No task ever holds the whole automaton:
documents are kept in chunks, every chunk asks for the counts of its own words,
pairs and triples, and builds the part of the automaton that its texts can reach.
Its texts then run through it from left to right, each carrying its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.llm.hashing import mix, text_slices, word_hashes
from matchwright.llm.storage import written

#: Hashes that stand for the end and the start of a text.
END, START = np.uint64(1), np.uint64(2)
#: Words of a chunk of documents, and distinct words, pairs and triples counted by a task.
CHUNK_TOKENS = 1 << 20
COUNTED_AT_ONCE = 1 << 21
#: Pairs and triples are told apart by the upper 56 bits of their hashes: among ten billion
#: different ones, one in seven million shares its count with another.  Words keep all 64 bits.
GRAM_BITS = np.uint64(2**64 - 2**8)
#: Tokens that a run through the automaton scores; a longer text is several runs.
RUN = 1 << 8


def _packed(values: np.ndarray) -> bytes:
    """An array as bytes, compressed, since most counts are small and most words frequent."""
    return zstandard.compress(values.tobytes(), 3)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as runs of numbered words: about ``CHUNK_TOKENS`` tokens to a row."""
    part, number = TaskContext.get().partitionId(), 0
    held: list[tuple] = []
    size = 0

    def closed() -> pa.RecordBatch:
        tokens = np.concatenate([t for *_, t in held])
        types, stream = np.unique(tokens, return_inverse=True)
        columns = {
            "chunk": pa.array([(part << 32) + number], pa.int64()),
            "ids": pa.array([[d for d, *_ in held]], pa.list_(pa.int64())),
            "held_out": pa.array([[bool(h) for _, h, _ in held]], pa.list_(pa.bool_())),
            "sizes": pa.array([[len(t) for *_, t in held]], pa.list_(pa.int64())),
            "types": pa.array([_packed_hashes(types)], pa.binary()),
            "stream": pa.array([_packed(stream.astype("<u4"))], pa.binary())}
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    for batch in batches:
        ids, outside = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for row, data, offsets in text_slices(batch.column(2)):
            hashes, bounds = word_hashes(data, offsets)
            for i in range(len(bounds) - 1):
                held.append((ids[row + i], outside[row + i], np.append(hashes[bounds[i]:bounds[i + 1]], END)))
                size += len(held[-1][2])
                if size >= CHUNK_TOKENS:
                    yield closed()
                    held, size, number = [], 0, number + 1
    if held:
        yield closed()


def _grams(chunk: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word number, pair hash and triple hash of every token, whether it trains, and where documents begin.

    The first token of a text has only the start before it; its triple is its pair.
    """
    stream = _unpacked(chunk["stream"], "<u4")
    types = _unpacked_hashes(chunk["types"])
    sizes = np.array(chunk["sizes"], np.int64)
    first = np.cumsum(sizes) - sizes
    tokens = types[stream]
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first] = START
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) ^ tokens, 8)
    triples = np.empty_like(pairs)
    triples[1:] = mix(pairs[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ tokens[1:], 9)
    triples[first] = pairs[first]
    return stream, pairs & GRAM_BITS, triples & GRAM_BITS, np.repeat(~np.array(chunk["held_out"], bool), sizes), first


def _asked(chunk: dict) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a chunk's words, pairs and triples: sorted distinct hashes, their counts in training texts, and each token's place among them."""
    stream, pairs, triples, trains, _ = _grams(chunk)
    asked = [(_unpacked_hashes(chunk["types"]), stream)] + [np.unique(x, return_inverse=True) for x in (pairs, triples)]
    return [(seen, np.bincount(at, trains, len(seen)).astype("<u4"), at) for seen, at in asked]


def _bucket_bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(hashes, edges), [len(hashes)]))


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, byte by byte: the high bytes are nearly all 0 and vanish."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 3)


def _unpacked_hashes(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view("<u8").ravel(), dtype=np.uint64)


class BackoffAutomaton:
    """The states and arcs that a chunk's texts can reach, with log10 weights.

    State 0 has no history.  It has an arc for every word; the states of single
    words and pairs have arcs only for the words seen after them.  Where a state
    has no arc, its failure arc leads to the state with one word less.
    """

    def __init__(self, weights: np.ndarray, targets: np.ndarray, arcs: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                 failures: tuple[np.ndarray, np.ndarray]):
        """``weights`` and ``targets`` belong to state 0's arcs, by word; ``arcs`` are (state, word, weight, target)."""
        self.weights, self.targets = weights, targets
        self.words = len(weights)
        state, word, weight, target = arcs
        keys = state * self.words + word
        order = np.argsort(keys)
        self.keys, self.arc_weights, self.arc_targets = keys[order], weight[order], target[order]
        self.failure_weights, self.failure_targets = failures

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight and next state of each run that reads its next word."""
        states = states.copy()
        total, target = np.zeros(len(states)), np.zeros(len(states), np.int64)
        waiting = np.arange(len(states))
        while len(waiting):
            at_root = states[waiting] == 0
            roots, waiting = waiting[at_root], waiting[~at_root]
            total[roots] += self.weights[words[roots]]
            target[roots] = self.targets[words[roots]]
            if not len(waiting):
                break
            key = states[waiting] * self.words + words[waiting]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            hit, waiting, at = waiting[found], waiting[~found], at[found]
            total[hit] += self.arc_weights[at]
            target[hit] = self.arc_targets[at]
            total[waiting] += self.failure_weights[states[waiting]]
            states[waiting] = self.failure_targets[states[waiting]]
        return total, target

    def scores(self, stream: np.ndarray, first: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
        """Log10 probability of every text; ``first`` says where each begins in ``stream``.

        A long text is cut into runs.  As a state depends on two words at most, a
        later run reads the two words before its part first, without counting them.
        """
        runs = -(-sizes // RUN)
        text = np.repeat(np.arange(len(sizes)), runs)
        number = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = first[text] + number * RUN
        end = np.minimum(begin + RUN, first[text] + sizes[text])
        at = np.where(number > 0, begin - 2, begin)
        states = np.where(number > 0, 0, start)
        total = np.zeros(len(text))
        going = np.arange(len(text))
        while len(going):
            weight, states[going] = self.step(states[going], stream[at[going]])
            total[going] += np.where(at[going] >= begin[going], weight, 0)
            at[going] += 1
            going = going[at[going] < end[going]]
        return np.bincount(text, total, len(sizes))


def text_log_probabilities(docs: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text",
                           trust: float = 0.5, pull: float = 5.0) -> DataFrame:
    """Log10 probability of every text under a trigram model of the rows where ``held_out`` is false.

    Tokens are the words, A-Z as a-z, and one end.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by single words, 0.1 added to each count and
    one more word for all unseen ones) and ``score``.

    After the history h, word w has probability t(h) * c(h w) / c(h) + (1 - t(h)) * p(w),
    where t(h) = trust * c(h) / (c(h) + pull) grows with what is known of h.  For
    a history of two words p(w) is the probability after the later one, and for
    one word that of the single word.  So a word that was not seen after h costs
    1 - t(h), the weight of h's failure arc.  The first token has only the start
    as its history.  A null or empty text is an end alone; a null ``held_out`` counts as false; rows that repeat an id are
    scored each.  Without training rows all texts are scored by p(w) for no
    counts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    chunks = written(rows.mapInArrow(_chunks, "chunk long, ids array<long>, held_out array<boolean>, sizes array<long>, types binary, stream binary"),
                     "token-chunks", compression="zstd")
    totals = chunks.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("d")).agg(
        F.sum("d.sizes"), F.sum(F.when(~F.col("d.held_out"), F.col("d.sizes"))), F.count_if(~F.col("d.held_out"))).first()
    tokens, train_tokens, starts = (int(x or 0) for x in totals)
    buckets = max(16, -(-tokens // COUNTED_AT_ONCE))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                for kind, (hashes, counts, _) in enumerate(_asked(chunk), 1):
                    cuts = _bucket_bounds(hashes, buckets)
                    rows = [(b, i, j) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([chunk["chunk"]] * len(rows), pa.int64()), pa.array([kind] * len(rows), pa.int32()),
                        pa.array([b for b, *_ in rows], pa.int32()), pa.array([_packed_hashes(hashes[i:j]) for _, i, j in rows], pa.binary()),
                        pa.array([_packed(counts[i:j]) for _, i, j in rows], pa.binary())], names=["chunk", "kind", "bucket", "hashes", "counts"])

    def total(asked: pa.Table) -> pa.Table:
        hashes = [_unpacked_hashes(x) for x in asked["hashes"].to_pylist()]
        counts = np.concatenate([_unpacked(x, "<u4") for x in asked["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.bincount(at, counts)
        ends = np.cumsum([len(h) for h in hashes])
        answers = [_packed(sums[at[e - len(h):e]].astype("<u4")) for h, e in zip(hashes, ends)]
        return pa.table({"chunk": asked["chunk"], "kind": asked["kind"], "bucket": asked["bucket"], "totals": pa.array(answers, pa.binary()),
                         "known": pa.array([int((sums > 0).sum())] * len(answers), pa.int64())})

    answers = written(chunks.mapInArrow(ask, "chunk long, kind int, bucket int, hashes binary, counts binary")
                      .groupBy("kind", "bucket").applyInArrow(total, "chunk long, kind int, bucket int, totals binary, known long"),
                      "token-counts", compression="zstd")
    distinct = answers.where("kind = 1").groupBy("bucket").agg(F.first("known").alias("n")).agg(F.sum("n")).first()[0] or 0
    floor = train_tokens + 0.1 * (distinct + 1)

    def score(chunk_rows: pa.Table, answered: pa.Table) -> pa.Table:
        chunk = chunk_rows.to_pylist()[0]
        stream, *_, first = _grams(chunk)
        stream, sizes = stream.astype(np.int64), np.array(chunk["sizes"], np.int64)
        answered = answered.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        places = [at.astype(np.int64) for *_, at in _asked(chunk)]
        words, pairs, triples = (
            np.concatenate([_unpacked(x, "<u4") for x in answered.filter(pc.equal(answered["kind"], k))["totals"].to_pylist()]).astype(np.float64)
            for k in (1, 2, 3))
        _, pair_at, triple_at = places
        # States: none, one for each word, the start, one for each pair.
        start = 1 + len(words)
        before = np.empty_like(stream)
        before[1:] = 1 + stream[:-1]
        before[first] = start
        history = np.concatenate([[0.0], words, [starts], pairs])
        missed = 1 - trust * history / (history + pull)
        alone = (words + 0.1) / floor
        # Every pair and triple is taken from the first place where it stands.
        one, two = np.empty(len(pairs), np.int64), np.empty(len(triples), np.int64)
        backwards = np.arange(len(stream))[::-1]
        one[pair_at[::-1]] = backwards
        two[triple_at[::-1]] = backwards
        inner = np.ones(len(stream), bool)
        inner[first] = False  # The first word of a text has only the start before it.
        two = two[inner[two] & (triples[triple_at[two]] > 0)]
        after_one = trust * pairs / (history[before[one]] + pull) + missed[before[one]] * alone[stream[one]]
        from_pair = start + 1 + pair_at[two - 1]
        after_two = trust * triples[triple_at[two]] / (history[from_pair] + pull) + missed[from_pair] * after_one[pair_at[two]]
        seen = pairs > 0
        arcs = (np.concatenate([before[one][seen], from_pair]), np.concatenate([stream[one][seen], stream[two]]),
                np.log10(np.concatenate([after_one[seen], after_two])),
                start + 1 + np.concatenate([np.flatnonzero(seen), pair_at[two]]))
        shorter = np.concatenate([np.zeros(start + 1, np.int64), 1 + stream[one]])
        automaton = BackoffAutomaton(np.log10(alone), np.where(words > 0, np.arange(1, start), 0), arcs, (np.log10(missed), shorter))
        add = lambda x: np.add.reduceat(x, first)
        n = len(first)
        return pa.table({"doc_id": pa.array(chunk["ids"], pa.int64()), "held_out": pa.array(chunk["held_out"], pa.bool_()),
                         "n_tokens": pa.array(chunk["sizes"], pa.int64()), "n_known": pa.array(add((words > 0).astype(np.int64)[stream])),
                         "train_tokens": pa.array([train_tokens] * n, pa.int64()), "base_score": pa.array(add(np.log10(alone)[stream])),
                         "score": pa.array(automaton.scores(stream, first, sizes, start))})

    return (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
