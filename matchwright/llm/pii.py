"""Replacing personal data by consistent surrogates, in DataFrame functions only.

Each detected entity gets a replacement of its own type and format, drawn by a
keyed hash: digits stay digits, letters keep their case and script, addresses
stay valid, and names keep their title and gender.  The same entity gets the
same surrogate everywhere, also when it is written with other punctuation, and
two entities never share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.llm.storage import written

_GAP = r"[^\p{L}\p{N}\n]{1,6}"
_TITLES = {"female": r"Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|г-жа", "male": r"Mr|Herr|Señor|Monsieur|г-н"}
#: A capitalised word, without the ending of a possessive.  No run is tried twice, so a very long one is harmless.
_NAME = r"\p{Lu}(?:\p{Ll}++|['’](?!s?(?!\p{L})))++"
_COUNTRY = r"(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Phone numbers with a country code, then national ones; the end of a longer number is none.
_PHONES = [
    rf"\+\d{{1,3}}{_GAP}\d{{2,4}}{_GAP}\d{{3,4}}{_GAP}\d{{4}}(?!\d)",
    r"\+\d{1,3}[ .-]?(?:\(0\) ?)?\d(?:[ .-]?\d\d){4}(?!\d)",
    r"\+(?=(?:[^\p{L}\d\n]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\) ?|\d{1,4}[ ./-])?(?:\d{2,4}[ .-]?){1,4}\d{2,4}(?!\d)",
    r"(?<![\p{L}\d+])(?<!\d[.-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d|[.-]\d)",
    r"(?<![\p{L}\d+])(?<!\d[.-])0\d(?:[ .-]\d\d){4}(?!\d|[.-]\d)",
    r"(?<![\p{L}\d+])(?<!\d[.-])(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-]|0\d (?=\d{4} ))\d{3,4}[ -]?\d{3,5}(?!\d|[.-]\d)",
    r"(?<![\p{L}\d+])(?<!\d[.-])(?:0[1-9]\d{8,9}|[2-9]\d{9})(?![\p{L}\d]|[.-]\d)",
]

#: Entity types and their patterns, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[A-Za-z0-9-]{1,63}\.){1,9}[A-Za-z]{2,63}",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){2,6}(?: ?\d{1,4})?(?![\p{L}\p{N}])",
    "phone": "|".join(_PHONES),
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{32,}(?![\p{L}\p{N}])",
    "female": rf"(?<!\p{{L}})(?:{_TITLES['female']})\.? {_NAME}(?:[ -]{_NAME}){{0,2}}",
    "male": rf"(?<!\p{{L}})(?:{_TITLES['male']})\.? {_NAME}(?:[ -]{_NAME}){{0,2}}",
}
ANY = "|".join(PATTERNS.values())
TITLED = rf"^(?:{PATTERNS['female']}|{PATTERNS['male']})$"
#: Every entity holds a digit, an @ or a title, so most texts need no closer look.
HINT = rf"[\d@]|{_TITLES['female']}|{_TITLES['male']}"

_SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "ra", "se", "ti", "vo"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "ра", "се", "ти", "во"],
}


def _normal(entity: Column, kind: Column) -> Column:
    """An entity without the punctuation in which its spellings differ."""
    return F.lower(F.when(kind == "phone", F.regexp_replace(entity, r"\D", ""))
                   .otherwise(F.regexp_replace(entity, r"[^\p{L}\p{N}@.]|\.(?=$| )", "")))


def _identity(entity: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common; that of a very long one is a hash."""
    plain = _normal(entity, kind)
    return F.concat_ws(":", kind, F.when(F.length(plain) > 64, F.sha2(plain, 256)).otherwise(plain))


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, r"^\S+ ", "")


def _words(name: Column) -> Column:
    """The words of a titled name without its title."""
    return F.split(_untitled(name), "[ -]")


def _draw(key: str, *what: Column) -> Column:
    return F.xxhash64(F.sha2(F.concat_ws("\x1f", F.lit(key), *[w.cast("string") for w in what]), 256))


def _new_name(word: Column, gender: Column, key: str, attempt: Column) -> Column:
    """A made-up name in the script of ``word``, with an ending of the given gender."""
    def spoken(script: str, endings: tuple[str, str]) -> Column:
        parts = F.array(*[F.lit(s) for s in _SYLLABLES[script]])
        drawn = [F.element_at(parts, (F.pmod(_draw(key, F.lower(word), attempt, F.lit(i)), F.lit(12)) + 1).cast("int")) for i in range(5)]
        return F.initcap(F.concat(*drawn, F.when(gender == "female", endings[0]).otherwise(endings[1])))
    return F.when(word.rlike(r"\p{IsCyrillic}"), spoken("cyrillic", ("на", "н"))).otherwise(spoken("latin", ("na", "n")))


def surrogate(entity: Column, kind: Column, norm: Column, key: str, attempt: Column) -> Column:
    """The replacement for an entity of a type; ``attempt`` numbers the draws after a collision."""
    def replaced(text: Column, hexadecimal: Column) -> Column:
        # Letters and digits are numbered, whatever stands between them.  Only short entities have anything there.
        def marked(number) -> Column:
            return F.transform(F.split(text, ""), lambda c, i: F.struct(c.alias("c"), number(i).cast("int").alias("n")))
        def one(m: Column, letters: int) -> Column:
            drawn = _draw(key, norm, attempt, m["n"])
            small = F.chr(F.lit(97) + F.pmod(drawn, letters))
            return (F.when(m["c"].rlike("[0-9]"), F.pmod(drawn, F.lit(10)).cast("string"))
                    .when(m["c"].rlike(r"\p{IsCyrillic}"), F.translate(small, "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"))
                    .when(m["c"].rlike(r"\p{Lu}"), F.upper(small)).when(m["c"].rlike(r"\p{L}"), small).otherwise(m["c"]))
        before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        characters = F.when(text.rlike(r"[^\p{L}\p{N}]"), marked(before)).otherwise(marked(lambda i: i + 1))
        # Whatever looks at the whole entity stays outside the functions of its characters.
        return F.array_join(F.when(hexadecimal, F.transform(characters, lambda m: one(m, 6)))
                            .otherwise(F.transform(characters, lambda m: one(m, 26))), "")

    octets = F.transform(F.split(entity, r"\."), lambda o, i: F.element_at(F.array(
        F.pmod(_draw(key, norm, attempt, i), F.lit(9)) + 1, F.pmod(_draw(key, norm, attempt, i), F.lit(90)) + 10,
        F.pmod(_draw(key, norm, attempt, i), F.lit(156)) + 100), F.length(o)).cast("string"))
    # The country code or the zero before an area code stays.
    prefix = rf"^(?:\+{_COUNTRY}|\(?0|1(?=[ .-]))"
    title = F.regexp_extract(entity, r"^\S+ ", 0)
    names = F.transform(_words(entity), lambda w: _new_name(w, kind, key, attempt))
    return (F.when(kind == "email", F.concat(replaced(F.substring_index(entity, "@", 1), F.lit(False)), F.lit("@"),
                                             F.lit("mail"), F.pmod(_draw(key, norm, attempt), F.lit(100)).cast("string"), F.lit(".example.com")))
            .when(kind == "ip", F.array_join(octets, "."))
            .when(kind == "phone", F.concat(F.regexp_extract(entity, prefix, 0), replaced(F.regexp_replace(entity, prefix, ""), F.lit(False))))
            .when(kind.isin("female", "male"), F.concat(title, F.array_join(names, " ")))
            .otherwise(replaced(entity, ~entity.rlike("[g-zG-Z]"))))


def surrogate_texts(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    ``n_replaced`` counts the replaced places and takes the place of an input
    column of that name.  A null text stays null, an empty one empty.  Rows that
    repeat an id are treated each.  The same ``key`` gives the same surrogates.

    A name is found by its title.  Its other mentions in the same text, whole or
    by one of its words, get the same words of its surrogate; a word of several
    names goes by the first of them.  A single word before another name is no
    mention: "Anna Smith" is not the "Mrs. Anna Berg" of the same text.

    The distinct entities are gathered in a table.  Where two would get the same
    surrogate, or one would get a string that is itself an entity of the corpus,
    all but the first draw again until none do.
    """
    names = [c for c in docs.columns if c != "n_replaced"]
    found = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    row = F.xxhash64(F.col(doc_id), F.col(text))
    texts = docs.select(row.alias("row"), F.col(text).alias("body"), found.alias("found"))
    texts = texts.withColumn("people", F.filter("found", lambda e: e.rlike(TITLED)))
    # In falling order a whole name comes before its first word, so it is tried first.
    texts = texts.withColumn("mentions", F.sort_array(F.array_distinct(F.flatten(F.transform(
        "people", lambda p: F.concat(F.array(_untitled(p)), _words(p))))), asc=False))
    texts = texts.withColumn("more", F.when(F.size("mentions") > 0, F.concat(
        F.lit(r"|(?<!\p{L})(?:"), F.array_join(F.transform("mentions", lambda m: F.when(m.rlike("[ -]"), m).otherwise(
            F.concat(m, F.lit(r"(?![ -]\p{Lu}\p{Ll})")))), "|"), F.lit(r")(?!\p{L})"))))
    again = F.regexp_extract_all("body", F.concat(F.lit(ANY), "more"), F.lit(0))
    hits = texts.select("row", "people", "mentions", "more", F.posexplode(
        F.when(F.col("more").isNull(), F.col("found")).otherwise(again)).alias("place", "found"))
    named = F.coalesce(F.array_contains("mentions", F.col("found")), F.lit(False))
    whole = F.filter("people", lambda p: _untitled(p) == F.col("found"))
    part = F.filter("people", lambda p: F.array_contains(_words(p), F.col("found")))
    hits = hits.select("row", "place", "more", F.when(named, F.col("found")).alias("mention"),
                       F.when(named, F.element_at(F.concat(whole, part), 1)).otherwise(F.col("found")).alias("entity")).distinct()
    kind = F.lit("secret")
    for name in reversed(PATTERNS):
        kind = F.when(F.col("entity").rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    hits = written(hits.withColumn("kind", kind).withColumn("norm", _identity(F.col("entity"), F.col("kind"))), "entities")

    drawn = lambda df: df.withColumn("new", surrogate(F.col("entity"), F.col("kind"), F.col("norm"), key, F.col("attempt")))
    known = written(drawn(hits.select("entity", "kind", "norm").distinct().withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        by_norm = known.groupBy("norm").agg(F.min(_identity(F.col("new"), F.col("kind"))).alias("as"))
        twice = by_norm.groupBy("as").agg(F.min("norm").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        clash = by_norm.join(twice, "as").where("norm != first").select("norm").unionByName(
            by_norm.select("as").join(known.select(F.col("norm").alias("as")).distinct(), "as", "left_semi").join(by_norm, "as").select("norm")).distinct()
        clash = written(clash, "clashes")
        if clash.isEmpty():
            break
        again = known.join(clash.withColumn("clashes", F.lit(1)), "norm", "left")
        known = written(drawn(again.withColumn("attempt", F.col("attempt") + F.coalesce("clashes", F.lit(0))).drop("clashes", "new"))
                        .select(*known.columns), "surrogates")
    new_words = _words(F.col("new"))
    new = (F.when(F.col("mention").isNull(), F.col("new")).when(F.col("mention") == _untitled(F.col("entity")), F.array_join(new_words, " "))
           .otherwise(F.get(new_words, (F.array_position(_words(F.col("entity")), F.col("mention")) - 1).cast("int"))))
    new = (hits.join(known.select("entity", "new"), "entity").withColumn("new", new).groupBy(F.col("row").alias("__row"))
           .agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("__new"), F.first("more").alias("__more")))
    # The text between the entities, with a surrogate after each part but the last.
    pattern = F.concat(F.lit(ANY), F.coalesce("__more", F.lit("")))
    parts = F.zip_with(F.split(F.col(text), pattern, -1), "__new", lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit(""))))
    return (docs.select(*names).withColumn("__row", row).join(new, "__row", "left")
            .withColumns({"n_replaced": F.coalesce(F.size("__new"), F.lit(0)).cast("long"),
                          text: F.when(F.col("__new").isNull(), F.col(text)).otherwise(F.array_join(parts, ""))})
            .select(*names, "n_replaced"))
