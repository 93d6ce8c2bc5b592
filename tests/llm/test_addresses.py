"""Surrogates for texts whose only personal data is an address."""

from __future__ import annotations

from matchwright.llm.pii import surrogate_texts


def test_address_without_digits_is_replaced(spark):
    # The address is made up for the test.
    rows = [(1, "Write to jane.doe@acme.com for details.")]
    got = surrogate_texts(spark.createDataFrame(rows, "doc_id long, text string"), "k").first()
    assert got.n_replaced == 1 and "jane.doe" not in got.text and "acme" not in got.text
    assert got.text.startswith("Write to ") and got.text.endswith(".example.com for details.")
