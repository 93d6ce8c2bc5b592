"""Token counts of whole texts from the lengths of their pre-tokens, without building any ids.

A byte-level tokenizer never merges across the borders of words, numbers and
marks, so a text has as many tokens as its pre-tokens have together.
Lengths are looked up in two tiers: a table of the corpus's frequent pre-tokens,
sent to every worker once, and a cache in each worker for the others, which the
worker encodes when it meets them.  No pre-token of a text is ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as the tokenizer's own splitting pattern understands it.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0410-\u044f"
#: A pre-token: with the one space before it, a run of letters, of digits or of marks that an
#: ASCII character ends, or else all up to the next white space; or white space up to that one space.
PRE_TOKEN = re.compile(rf" ?[{_LETTERS}]++(?![^\x00-\x7f])| ?[0-9]++(?![^\x00-\x7f])| ?[!-&(-/:-@\[-`{{-~]++(?![^\x00-&(-\x7f])"
                       rf"| ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
#: Pre-tokens sent to all workers, at most; a pre-token is a candidate if it makes
#: up one in ``RARE`` of some task's pre-tokens.
FREQUENT = 1 << 14
RARE = 20_000
#: Pre-tokens held by a task or worker, and the longest that is worth holding.
HELD = 1 << 18
LONGEST = 64


class PreTokenLengths(dict):
    """Number of tokens of every pre-token: the frequent ones, then whatever this worker has met."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def __missing__(self, token: str) -> int:
        length = len(self.tokenizer.encode(token, add_special_tokens=False).ids)
        if len(token) <= LONGEST:
            if len(self) >= len(self.frequent) + HELD:
                self.clear()
                self.update(self.frequent)
            self[token] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text; the tokenizer's added tokens count as one each wherever they stand."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, pre_tokens(part))) for part in parts)


def pre_tokens(text: str) -> Iterable[str]:
    """The pre-tokens of a text in order; those of a very long text one at a time."""
    return PRE_TOKEN.findall(text) if len(text) < 1 << 22 else (m[0] for m in PRE_TOKEN.finditer(text))


def frequent_pre_tokens(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``most``.

    Every task counts those of its own texts and hands on only the ones that make
    up a ``RARE``-th of them.  A pre-token with that share of the corpus has it in
    at least one task, so none is overlooked.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for body in batch.column(0):
                found = pre_tokens(body.as_py() or "")
                before = seen.total() if not isinstance(found, list) else 0
                seen.update(found)
                total += len(found) if isinstance(found, list) else seen.total() - before
                if len(seen) > HELD:
                    seen = Counter(dict(seen.most_common(HELD // 2)))
        chosen = [(t, n) for t, n in seen.items() if n * RARE >= total and len(t) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in chosen], pa.string()), pa.array([n for _, n in chosen], pa.int64())],
                                         names=["token", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "token string, n long")
    top = counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(most)
    return [r["token"] for r in top.collect()]


def token_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer_path`` names the JSON file of a byte-level BPE tokenizer, by
    default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.  No begin or end
    tokens are counted.  A null or empty text has none; rows that repeat an id or
    have none are counted each; an empty table gives an empty result.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    empty = PreTokenLengths(tokenizer, {})
    frequent = {token: empty[token] for token in frequent_pre_tokens(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PreTokenLengths(*shared.value)
        for batch in batches:
            counted = [lengths.count(body.as_py() or "") for body in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counted, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
