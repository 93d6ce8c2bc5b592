"""Targets of a mix whose sources tie in size per weight."""

from __future__ import annotations

import pytest

from matchwright.llm.mixing import capped_targets


@pytest.mark.parametrize("sizes, want", [
    ([100, 100, 100, 100], [400 * w / 13 for w in (5, 2, 1, 5)]),
    ([500, 200, 100], [500, 200, 100]),
])
def test_tied_sources_share_all_words(spark, sizes, want):
    table = spark.createDataFrame(list(zip("abcd", sizes)), "source string, source_size long")
    got = {r.source: r.target for r in capped_targets(table).collect()}
    assert [got[s] for s in sorted(got)] == pytest.approx(want)
