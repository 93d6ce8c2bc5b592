"""A linear quality classifier: n-gram indicators scaled by class log-count ratios, hinge loss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchwright.llm.hashing import mix, text_slices, word_hashes

#: Number of hashed n-gram indicators.
FEATURES = 1 << 16
_CLASS = np.zeros(256, np.uint64)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3, 3
_CLASS[[44, 46, 59, 58]] = 4
_CLASS[33:44] = 5
_CLASS[[47, 60, 61, 62, 63, 64, 91, 92, 93, 94, 95, 96, 123, 124, 125, 126]] = 5


def ngram_indicators(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text, the sorted distinct features of its byte trigrams and of its runs of one to three word shapes.

    A word's shape says how it begins and ends, and whether it equals one of the
    two words before it.  A text without words has the single feature 0.
    """
    bytes_ = data.astype(np.uint64)
    grams = mix(bytes_[:-2] | bytes_[1:-1] << np.uint64(8) | bytes_[2:] << np.uint64(16), 1) if len(data) > 2 else bytes_[:0]
    hashes, bounds = word_hashes(data, offsets)
    out = []
    kind = _CLASS[data]
    inside = ~np.isin(data, np.array([9, 10, 11, 12, 13, 32], np.uint8))
    for row in range(len(offsets) - 1):
        first, last = int(offsets[row]), int(offsets[row + 1])
        words = hashes[bounds[row]:bounds[row + 1]]
        if not len(words):
            out.append(np.zeros(1, np.int64))
            continue
        here = np.concatenate(([False], inside[first:last], [False]))
        starts, ends = (np.flatnonzero(here[1:] & ~here[:-1]), np.flatnonzero(here[:-1] & ~here[1:]) - 1)
        shape = kind[first + starts] * np.uint64(8) + kind[first + ends]
        again = np.zeros(len(words), np.uint64)
        again[1:] |= (words[1:] == words[:-1]).astype(np.uint64)
        again[2:] |= (words[2:] == words[:-2]).astype(np.uint64) << np.uint64(1)
        shape = shape * np.uint64(4) + again
        runs = [mix(shape, 2)]
        for n in (2, 3):
            if len(shape) >= n:
                runs.append(mix(sum(shape[k:len(shape) - n + 1 + k] << np.uint64(10 * k) for k in range(n)), n + 1))
        found = np.concatenate([grams[first:max(first, last - 2)], *runs]) % np.uint64(FEATURES - 1) + np.uint64(1)
        out.append(np.flatnonzero(np.bincount(found.astype(np.int64), minlength=FEATURES)))
    return out


@dataclass
class QualityModel:
    """Weights of the indicators (class ratio times hinge weight) and a map from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(len(features)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Linear support vectors by dual coordinate descent.

    Each row's values are the class ratios of its features over the root of
    their number.  One dual variable at a time moves to its best value between 0
    and ``cost``; the weights follow at once.
    """
    weights, bias = np.zeros(len(ratio)), 0.0
    signs = np.where(labels > 0, 1.0, -1.0)
    values = [ratio[r] / np.sqrt(len(r)) for r in rows]
    square = [float(v @ v) + 1 for v in values]
    dual = np.zeros(len(rows))
    random = np.random.default_rng(3)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / square[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights * ratio, bias


def _probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (margin, label), by damped Newton steps."""
    theta = np.array([2.0, 0.0])
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - labels) + 0.01 * (theta - [2.0, 0.0]) * len(labels) ** 0.5
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2) * len(labels) ** 0.5
        theta = theta - np.linalg.solve(curve, slope)
    return max(float(theta[0]), 1e-3), float(theta[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "label",
                   max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents, for fitting a model.

    The documents are drawn by a hash of their id, so copies of a text are drawn
    one by one.  As the drawn labels are few they go to the texts, and no text is
    shuffled.  Labels other than 0 and 1, or of unknown documents, are ignored.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).alias("label"))
    drawn = usable.orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(drawn), "_id").select("text", "label")


def fit_quality_model(labelled: DataFrame, text: str = "text", label: str = "label", max_rows: int = 4000) -> QualityModel:
    """Fit on rows with a text and a label of 0 or 1; other labels are ignored.

    The class log-count ratios count every row.  The hinge loss is fitted on at
    most ``max_rows`` rows, which bounds what the driver holds; they are drawn by a
    hash of their features and of how often those occurred before, so copies of
    one text don't crowd out the others.  Without rows of both classes every text gets
    the share of label 1 (one half without any rows).
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES), np.int64)
        totals = np.zeros(2, np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for row, data, offsets in text_slices(batch.column(0)):
                for i, found in enumerate(ngram_indicators(data, offsets)):
                    sums[labels[row + i], found] += 1
                    totals[labels[row + i]] += 1
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(sums[0, used], totals[0])),
                                          pa.array(np.append(sums[1, used], totals[1]))], names=["feature", "bad", "good"])

    counts = rows.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad"), F.sum("good")).toPandas().to_numpy()
    totals = counts[counts[:, 0] == -1, 1:].sum(axis=0)
    if not totals.all():
        share = float(totals[1] / totals.sum()) if totals.sum() else 0.5
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    seen = np.zeros((2, FEATURES))
    counts = counts[counts[:, 0] >= 0]
    seen[:, counts[:, 0]] = counts[:, 1:].T
    rates = (seen + 1) / (totals[:, None] + 2)
    ratio = np.log(rates[1] / rates[0])
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(0)):
                found = [f.astype(np.int32).tobytes() for f in ngram_indicators(data, offsets)]
                order = []
                for f in found:
                    once = crc32(f)
                    order.append(crc32(seen[once].to_bytes(8, "little"), once))
                    seen[once] += 1
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1).slice(row, len(found)), pa.array(order, pa.int64())],
                                                 names=["features", "label", "drawn"])

    sample = (rows.mapInArrow(features, "features binary, label int, drawn long").orderBy("drawn", "features", "label")
              .limit(max_rows).toArrow())
    sets = [np.frombuffer(x, np.int32) for x in sample["features"].to_pylist()]
    labels = sample["label"].to_numpy().astype(float)
    # The curve is fitted on rows that the margin has not seen.
    held = np.arange(len(sets)) % 5 == 0
    part, bias = fit_hinge([s for s, h in zip(sets, held) if not h], labels[~held], ratio)
    margins = np.array([part[s].sum() / np.sqrt(len(s)) + bias for s, h in zip(sets, held) if h])
    slope, shift = _probability(margins, labels[held]) if held.any() else (1.0, 0.0)
    weights, bias = fit_hinge(sets, labels, ratio)
    return QualityModel(weights, bias, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row: the probability of label 1; a null text counts as an empty one."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                scores = [model.score(f) for f in ngram_indicators(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, "doc_id long, score double")
