"""Spelling variants in a vocabulary: words one edit apart, found with FM-indexes.

Of two words one edit apart, either the first half of the one begins the other or
its second half ends it.  So a word is looked up twice: one half must match
exactly, and the search goes on from there over the other half, where one
character may be inserted, deleted or replaced.  The two directions use an index
of the words as written and one of the words reversed.  Words that share a half
are indexed in the same task, and each task's index is of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.llm.storage import written

#: A word of the Latin letters up to U+00FF, as a Java regular expression.
LATIN_WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A word's spelling is led by a near word that is at least this many times as frequent.
LEAD = 2
#: Words under one half, and words of one index, at most or about.
GROUP = 1 << 14
#: Intervals up to this many suffixes are read out; of larger ones every character is tried.
NARROW = 32


class SuffixRanks:
    """FM-index over delimited words: the suffixes that begin with a pattern are one interval of ranks.

    A pattern grows at its front.  The rank of a longer pattern follows from one
    search among the sorted pairs of (character before a suffix, its rank).
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        """``codes`` holds the words one after the other, each behind a 0; ``starts`` are the places of the zeros."""
        self.size = size = len(codes)
        order = np.argsort(codes, kind="stable")
        rank = np.cumsum(np.concatenate([[0], codes[order][1:] != codes[order][:-1]]))
        ranks = np.empty(size, np.int64)
        ranks[order] = rank
        step = 1
        # Each pass sorts suffixes by twice as many characters, until no two are alike.
        while rank[-1] < size - 1:
            key = ranks * size + np.roll(ranks, -step)
            order = np.argsort(key, kind="stable")
            rank = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            ranks[order] = rank
            step *= 2
        before = codes[order - 1]
        self.before = before
        self.sorted = np.sort(before * size + np.arange(size))
        self.alphabet = np.unique(codes)[1:]
        begins = np.zeros(size, np.int64)
        begins[starts] = 1
        self.word = (np.cumsum(begins) - 1)[order]

    def grow(self, char: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``char`` put before them."""
        return np.searchsorted(self.sorted, char * self.size + low), np.searchsorted(self.sorted, char * self.size + high)

    def fronts(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``low``, character) for every letter that stands before a suffix of the interval."""
        narrow = np.flatnonzero(high - low <= NARROW)
        sizes = (high - low)[narrow]
        at = np.repeat(narrow, sizes)
        inside = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        top = int(self.alphabet[-1]) + 1
        seen = np.unique(at * top + self.before[low[at] + inside])
        seen = seen[seen % top > 0]
        wide = np.flatnonzero(high - low > NARROW)
        return (np.concatenate([seen // top, np.repeat(wide, len(self.alphabet))]),
                np.concatenate([seen % top, np.tile(self.alphabet, len(wide))]))


def one_edit_matches(index: SuffixRanks, codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray,
                     exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) pairs where the word is one edit from the query and ends with its last ``exact`` characters.

    All queries advance together, one character at a time from their ends.  The
    edit is made at the last place where it gives the same word, so each word is
    found once per query.
    """
    def ahead(query: np.ndarray, done: np.ndarray | int) -> np.ndarray:
        """The next character of each query, 0 at its front."""
        return np.where(done < lengths[query], codes[np.maximum(ends[query] - 1 - done, 0)], 0)

    query = np.arange(len(ends))
    low, high = index.grow(0, np.zeros(len(ends), np.int64), np.full(len(ends), index.size))
    edited = tuple(np.empty(0, np.int64) for _ in range(3))
    found = []
    done = 0
    while len(query) or len(edited[0]):
        new, later = [edited], []
        near = np.flatnonzero(done >= exact[query])
        if len(near):
            q, a, b = query[near], low[near], high[near]
            following = ahead(q, done)
            at, char = index.fronts(a, b)
            other = char != following[at]
            at, char = at[other], char[other]
            a2, b2 = index.grow(char, a[at], b[at])
            there = b2 > a2
            at, a2, b2 = at[there], a2[there], b2[there]
            new.append((q[at], a2, b2))  # A character more than the query has.
            replaced = following[at] > 0
            later.append((q[at][replaced], a2[replaced], b2[replaced]))
            dropped = (following > 0) & (ahead(q, done + 1) != following)
            later.append((q[dropped], a[dropped], b[dropped]))
        q, a, b = (np.concatenate(x) for x in zip(*new))
        char = ahead(q, done)
        a, b = index.grow(char, a, b)
        matched = b > a
        whole = matched & (char == 0)
        # The words stand delimited, so a whole match is the beginning of exactly one of them.
        found.append((q[whole], index.word[a[whole]]))
        goes = matched & (char > 0)
        edited = tuple(np.concatenate(x) for x in zip((q[goes], a[goes], b[goes]), *later))
        char = ahead(query, done)
        low, high = index.grow(char, low, high)
        on = (high > low) & (char > 0)
        query, low, high = query[on], low[on], high[on]
        done += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _coded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words one after the other, each behind a 0, and the places of the zeros."""
    codes = np.frombuffer("".join("\0" + w for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    return codes, np.cumsum(sizes) - sizes


def _search(group: pa.Table) -> pa.Table:
    """Near words of a group's queries among the indexed words of their cells, summed up for each query."""
    rows: list[tuple[str, int, int, str]] = []
    for reverse in (False, True):
        side = group.filter(pc.equal(group["reverse"], reverse))
        indexed, queries = side.filter(side["indexed"]), side.filter(pc.invert(side["indexed"]))
        if not indexed.num_rows or not queries.num_rows:
            continue
        offered = set(zip(indexed["word"].to_pylist(), indexed["cell"].to_pylist()))
        counts = dict(zip(indexed["word"].to_pylist(), indexed["n"].to_pylist()))
        words, asked, cells = list(counts), queries["word"].to_pylist(), queries["cell"].to_pylist()
        turn = slice(None, None, -1 if reverse else 1)
        codes, starts = _coded([w[turn] for w in asked])
        lengths = np.array([len(w) for w in asked], np.int64)
        pairs = one_edit_matches(SuffixRanks(*_coded([w[turn] for w in words])), codes, starts + 1 + lengths, lengths,
                                 queries["half"].to_numpy().astype(np.int64))
        best: dict[int, tuple[int, int, str]] = {}
        for q, w in zip(*(p.tolist() for p in pairs)):
            word, near = asked[q], words[w]
            # What also shares the first half is found by the search from there.
            if (near, cells[q]) not in offered or not reverse and near.startswith(word[:len(word) // 2]):
                continue
            n, lead, form = best.get(q, (0, 0, ""))
            better = counts[near] > lead or counts[near] == lead and near < form
            best[q] = (n + 1, counts[near], near) if better else (n + 1, lead, form)
        rows += [(asked[q], n, lead, form) for q, (n, lead, form) in best.items()]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
        ("word", "n_near", "near_n", "near"), columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each of the distinct ``word``s with a count ``n``: ``n_near`` words one edit away and the most frequent of them.

    Returns ``word``, ``n_near``, ``near`` and ``near_n``; ties go to the smaller
    word, and words without near ones are absent.  Words need two characters or
    more.
    """
    length = F.length("word")

    def halves(size: Column, reverse: bool) -> Column:
        """What a word of ``size`` characters must share exactly when it is looked up: its first or its second half."""
        half = (F.floor(size / 2) if reverse else F.ceil(size / 2)).cast("int")
        return F.struct(F.lit(reverse).alias("reverse"), half.alias("half"),
                        (F.substring("word", F.lit(1), half) if reverse else F.right("word", half)).alias("part"))

    asks = F.array(*[halves(length, r) for r in (False, True)])
    # A word can be found by words of its own length, one less and one more.
    offers = F.array_distinct(F.array(*[halves(length + d, r) for r in (False, True) for d in (-1, 0, 1)]))
    rows = vocabulary.select("word", "n", F.explode(offers).alias("k"), F.lit(True).alias("indexed")).unionByName(
        vocabulary.select("word", "n", F.explode(asks).alias("k"), F.lit(False).alias("indexed")))
    rows = written(rows.select("word", "n", "k.*", "indexed"), "halves")
    key = ["reverse", "part"]
    # A half that very many words share is dealt over several indexes, each searched by every block of queries.
    common = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > GROUP).select(
        *key, F.ceil(F.col("size") / GROUP).cast("int").alias("parts"))
    dealt = rows.join(common, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64(*key, F.when(F.col("indexed"), own).otherwise(F.col("other")), F.when(F.col("indexed"), F.col("other")).otherwise(own))
    groups = max(1, -(-rows.count() // (2 * GROUP)))
    found = (dealt.withColumn("cell", cell).withColumn("group", F.pmod("cell", F.lit(groups))).groupBy("group")
             .applyInArrow(_search, "word string, n_near long, near_n long, near string"))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("f"))
            .select("word", "n_near", F.col("f.near").alias("near"), (-F.col("f.less")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where each word's chain of ``form``s ends.

    Each round doubles the length of the chains that are followed.  Forms grow in
    frequency, so chains are short and have no loops.
    """
    chains = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                     F.col("next").isNotNull().alias("moved")), "forms")
        if joined.where("moved").isEmpty():
            return chains
        chains = joined.drop("moved")


def word_counts(docs: DataFrame, text: str = "text", pattern: str = LATIN_WORD, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the words of all texts, A-Z as a-z."""
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("word"))
    # Each distinct word is lower-cased once, not each occurrence.
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      lead: float = LEAD) -> DataFrame:
    """Group the words of all texts by their most frequent spelling.

    A word is a run of Latin letters of at least ``min_length`` characters that
    occurs ``min_count`` times or more.  Returns for each ``word``: ``form``, the
    most frequent word one edit away (ties: the smallest) if it is ``lead`` times
    as frequent, else null; ``root``, where the chain of forms ends (the word
    itself without a form); ``n``, its occurrences; ``n_near``, how many words lie
    one edit away; and ``form_n``.  Null and empty texts have no words; an empty
    table gives an empty result; repeated rows count each time.
    """
    vocabulary = written(word_counts(docs, text, min_length=min_length, min_count=min_count), "vocabulary")
    near = near_words(vocabulary)
    leads = F.col("near_n") >= lead * F.col("n")
    words = written(vocabulary.join(near, "word", "left").select(
        "word", F.when(leads, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("near_n")).alias("form_n")), "spellings")
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
