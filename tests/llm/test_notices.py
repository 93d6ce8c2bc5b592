"""Boilerplate notices against paragraphs that mention the same things."""

from __future__ import annotations

import pytest

from matchwright.llm.quality_rules import quality_rules

PARAGRAPH = ("The bakery on the corner sells cookies, bread and small cakes from six in the morning, and people who want to "
             "read more about its long history can ask the owner for the book that her grandfather wrote. It has a chapter "
             "on how the privacy policy of the town archive kept some of the oldest letters closed until last year.")


def test_paragraph_may_mention_a_notice(spark):
    notices = ["We use cookies to improve your visit.", "All rights reserved.", "Read more", "Click here to see our privacy policy.",
               "This work is licensed under the GNU General Public License, version 3."]
    short = "Her children baked cookies after school."
    rows = [(1, PARAGRAPH), (2, "\n".join([notices[0], PARAGRAPH, *notices[1:], short]))]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].clean_text == PARAGRAPH and got[1].lost_share == pytest.approx(0)
    assert got[2].clean_text == f"{PARAGRAPH}\n{short}"
