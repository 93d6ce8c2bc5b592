"""Line-first quality rules for documents, in DataFrame functions only.

Every line is judged on its own: lines that are mostly punctuation, navigation
bars and boilerplate notices are removed.  A document that loses too large a
share of its text this way is rejected, as is one that is very short or that
mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.llm.hashing import WORD

SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Words of the longest sentence that counts as a notice; longer ones speak of something else too.
NOTICE_WORDS = 15
#: What notices say that tell nothing about the subject of a document.
BOILERPLATE = (r"(?i)\b(?:licen[sc]ed under|under the \w+ licen[sc]e|all rights reserved|copyright (?:\(c\)|©|\d{4})"
               r"|terms of (?:use|service)|privacy policy|enable javascript|subscribe to our"
               r"|(?:use[sd]?|using|accept(?: all)?|store[sd]?|enable|our|third-party) cookies|cookies? (?:policy|settings|preferences|notice|help us)"
               r"|sign (?:in|up) (?:to|for|with)|click here|read more|share (?:this|on))\b")
#: Marks that separate the entries of a navigation bar.
SEPARATOR = r"[|»›·•→]|\s[>/]\s"


def line_fails(line: Column, max_symbol_share: float = 0.1, max_marks_per_word: float = 0.5,
               min_separators: int = 3) -> Column:
    """Whether a line is punctuation noise, a navigation bar or a boilerplate notice.

    An empty line passes.  Navigation means at least ``min_separators``
    separators with three words or fewer between them on average.  A line is
    boilerplate if short sentences with such a phrase make up most of it, so a
    paragraph may mention one.
    """
    words = F.regexp_count(line, F.lit(WORD))
    symbols = F.regexp_count(line, F.lit(SYMBOL))
    marks = F.regexp_count(line, F.lit("[!?]"))
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    punctuation = (symbols > max_symbol_share * F.length(line)) | ((marks > 3) & (marks > max_marks_per_word * words))
    navigation = (separators >= min_separators) & (words <= 4 * (separators + 1))
    notices = F.filter(F.split(line, r"(?<=[.!?])\s+"),
                       lambda s: s.rlike(BOILERPLATE) & (F.regexp_count(s, F.lit(WORD)) <= NOTICE_WORDS))
    boilerplate = line.rlike(BOILERPLATE) & (2 * F.length(F.array_join(notices, " ")) > F.length(line))
    return punctuation | navigation | boilerplate


def _combined(values: Column, distance: int) -> Column:
    """Combine every hash with the one ``distance`` places later; the last ones have no partner and give null."""
    later = F.slice(values, distance + 1, F.greatest(F.size(values), F.lit(1)))
    return F.zip_with(values, later, lambda a, b: F.shiftleft(a, distance).bitwiseXOR(b))


def quality_rules(docs: DataFrame, text: str = "text", max_lost_share: float = 0.5) -> DataFrame:
    """Add counts, the cleaned text and the verdict to every document.

    New columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in windows of eight that occur twice or
    more in the text), ``base_failed``, ``clean_text`` (the text without failed
    lines), ``lost_share`` and ``kept``.  They replace input columns of the same
    names.  A null or empty text has no words and is rejected; its clean text is
    empty.  Rows are judged one by one, so repeated rows get equal verdicts and
    nothing is shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = "__word_hashes"
    out = docs.withColumns({
        hashed: F.transform(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)),
        "__lines": F.split(body, "\n"),
        "word_chars": F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOL)).cast("long"),
    })
    h = F.col(hashed)
    out = out.withColumns({
        "n_words": F.size(h).cast("long"),
        "__windows": _combined(h, 1),
        "__worded": F.filter("__lines", lambda x: x.rlike(WORD)),
        "__good": F.filter("__lines", lambda x: ~line_fails(x)),
    })
    # Combining pairs, then fours, then eights gives one hash for each window of eight words.
    out = out.withColumn("__windows", _combined(F.col("__windows"), 2))
    out = out.withColumn("__windows", F.slice(_combined(F.col("__windows"), 4), 1,
                                              F.greatest(F.size("__windows") - (WINDOW - 1), F.lit(0))))
    windows = F.col("__windows")
    out = out.withColumn("__sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    # Neighbours with equal hashes are repeated windows; nulls come from documents without any.
    out = out.withColumn("__pairs", F.filter(
        F.zip_with("__sorted", F.slice("__sorted", 2, F.greatest(F.size("__sorted"), F.lit(1))),
                   lambda a, b: F.struct((a["h"] == b["h"]).alias("same"), a["i"].alias("a"), b["i"].alias("b"))),
        lambda p: p["same"]))
    out = out.withColumn("__starts", F.sort_array(F.array_distinct(F.concat(
        F.transform("__pairs", lambda p: p["a"]), F.transform("__pairs", lambda p: p["b"])))))
    covered = F.aggregate(
        F.zip_with("__starts", F.slice("__starts", 2, F.greatest(F.size("__starts"), F.lit(1))),
                   lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    out = out.withColumns({
        "n_dup_lines": (F.size("__worded") - F.size(F.array_distinct("__worded"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
        "clean_text": F.array_join("__good", "\n"),
    })
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    lost = F.when(F.length(body) > 0, 1 - F.length("clean_text") / F.length(body)).otherwise(F.lit(0.0))
    out = out.withColumns({"base_failed": failed, "lost_share": lost})
    out = out.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share))
    # A later filter on a plain column would pull all of the steps above into
    # its condition, once for each use of a column; it stays above an inline().
    found = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text",
             "lost_share", "kept"]
    return out.select(*[c for c in docs.columns if c not in found], F.inline(F.array(F.struct(*found))))
