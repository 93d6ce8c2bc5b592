"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of characters other than space and the ASCII controls
tab to carriage return; A-Z count as a-z.  Every word becomes one 64-bit hash,
computed for a whole batch at once, so tasks never build Python strings.
Distinct words share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: One word of a text, as a Java and Python regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text hashed at a time; a longer single text is one slice of its own.
SLICE_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20240229)
_LETTERS = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS[_SPACE] = 0
_POWER = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_POWER), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit finaliser, so nearby inputs give unrelated outputs."""
    x = x + np.uint64((seed * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into the bytes) for runs of rows of about ``size`` bytes.

    A null text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and the number of words before each row and at the end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    letters = _LETTERS[data] * _power_table("up", _POWER, len(data))
    sums = np.add.reduceat(letters, starts)
    return mix(sums * _power_table("down", _INVERSE, len(data))[starts]), bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * _MULTIPLIER + hashes[k:k + len(rolled)]
    rolled = mix(rolled, width)
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= width:
            found = np.sort(rolled[first:last - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        elif last > first:
            whole = np.zeros(1, np.uint64)
            for k in range(first, last):
                whole = whole * _MULTIPLIER + hashes[k]
            out.append(mix(whole, last - first))
        else:
            out.append(np.empty(0, np.uint64))
    return out
