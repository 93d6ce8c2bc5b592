"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from matchwright.llm import spelling
from matchwright.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def words_of(draw, letters, sizes, n):
    made = {"".join(draw.choices(letters, k=draw.choice(sizes))) for _ in range(n)}
    for word in sorted(made)[::2]:
        at = draw.randrange(len(word) + 1)
        made.add(word[:at] + draw.choice(letters) * draw.randrange(2) + word[at + draw.randrange(2):])
    return sorted(w for w in made if len(w) >= 2)


@pytest.mark.parametrize("letters, sizes, group", [("ab", range(2, 10), 1 << 14), ("ab", range(2, 10), 40), ("abcdeé", range(3, 8), 100)])
def test_near_words_match_all_pairs(spark, monkeypatch, letters, sizes, group):
    monkeypatch.setattr(spelling, "GROUP", group)
    draw = random.Random(group)
    counts = {w: draw.randrange(1, 9) for w in words_of(draw, letters, sizes, 500)}
    got = {r.word: r for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    for word in counts:
        near = [w for w in counts if one_edit(word, w)]
        assert (got[word].n_near if word in got else 0) == len(near), word
        if near:
            form = min(near, key=lambda w: (-counts[w], w))
            assert (got[word].near, got[word].near_n) == (form, counts[form])


def test_variants_follow_their_leading_form(spark):
    # Made-up misspellings: each is rarer than the form before it.
    counts = {"harbour": 20, "harbor": 8, "harbr": 4, "harbo": 2, "lantern": 6, "lanterns": 5, "Éclairs": 3, "éclairs": 3, "tiny": 9}
    texts = [f"{w.upper() if i % 2 and w.isascii() else w}, 1" for w, n in counts.items() for i in range(n)]
    rows = [(t, 1, "x") for t in texts] + [(None, 1, "x"), ("", 1, "x"), ("a" * 50_000, 1, "x")] + [("b" * 3000, 1, "x")] * 3
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "text string, n int, word string")).collect()}
    assert got == {
        "harbour": (None, "harbour", 20, 1, None), "harbor": ("harbour", "harbour", 8, 2, 20), "harbr": ("harbor", "harbour", 4, 1, 8),
        "lantern": (None, "lantern", 6, 1, None), "lanterns": (None, "lanterns", 5, 1, None),
        "Éclairs": (None, "Éclairs", 3, 1, None), "éclairs": (None, "éclairs", 3, 1, None), "b" * 3000: (None, "b" * 3000, 3, 0, None)}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
