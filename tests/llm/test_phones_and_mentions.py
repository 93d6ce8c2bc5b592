"""Phone formats, and names that a text repeats without their title."""

from __future__ import annotations

import re

from matchwright.llm.pii import surrogate_texts


def test_phone_formats(spark):
    # All numbers are made up for the test.
    phones = ["(555) 123-4567", "555-123-4567", "555.123.4567", "+15551234567", "+1 555 123 4567", "+33 1 23 45 67 89", "01 23 45 67 89",
              "030 5551234", "+49 30 5551234", "020 7946 0958", "5551234567", "+4915112345678", "1-555-123-4567"]
    plain = ["In 2020 and 2021, 1,234,567 people paid 12.50 each.", "Version 10.2.33 of 2024-01-15 12:30", "Time 1700000000"]
    rows = list(enumerate([f"Call {p} today." for p in phones] + plain))
    got = {r.doc_id: r for r in surrogate_texts(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = {}
    for i, phone in enumerate(phones):
        new[phone] = re.fullmatch(r"Call (.*) today\.", got[i].text)[1]
        assert got[i].n_replaced == 1 and new[phone] != phone
        assert re.sub(r"\d", "9", new[phone]) == re.sub(r"\d", "9", phone)
    digits = {p: re.sub(r"\D", "", n) for p, n in new.items()}
    assert digits["(555) 123-4567"] == digits["555-123-4567"] == digits["555.123.4567"] == digits["5551234567"]
    assert digits["+15551234567"] == digits["+1 555 123 4567"] == digits["1-555-123-4567"]
    assert [got[len(phones) + i].text for i in range(len(plain))] == plain


def test_later_mentions_follow_the_name(spark):
    # All names are made up for the test.
    rows = [(1, "Mrs. Anna Berg met Mr. Peter Berg. Later Anna Berg left, Peter Berg stayed, and Anna's car (Berg's) too. Bergen is far."),
            (2, "Anna Berg has no title here.")]
    got = {r.doc_id: r for r in surrogate_texts(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    found = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+ \w+)\. Later (\w+ \w+) left, (\w+ \w+) stayed, and (\w+)'s car \((\w+)'s\) too\. "
                         r"Bergen is far\.", got[1].text)
    anna, berg, peter, *later = found.groups()
    assert later == [f"{anna} {berg}", peter, anna, berg] and "Anna" not in got[1].text and got[1].n_replaced == 6
    assert got[2].text == rows[1][1]


def test_another_person_with_the_same_first_name_stays_apart(spark):
    # Names and the account number are made up for the test.
    text = "Mrs. Anna Berg met Anna Smith. Anna paid to DE44 5001 0517 5407 3249 31."
    got = surrogate_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first().text
    assert "met Anna Smith. " in got and ". Anna paid" not in got and "Berg" not in got
    assert "5001" not in got and len(got.split(" to ")[1]) == len("DE44 5001 0517 5407 3249 31.")
