"""Test key filtering with Bloom filters against a plain membership check."""

import pytest

from salesmart.llm.frames import filter_by_keys
from salesmart.operators import joins
from salesmart.session import create_local_df
from tests.llm.corpus import documents, to_sorted_tuples

ROWS = [
    *((n, f"text {n}") for n in range(600)),
    (30, "text 30"),
    (30, None),
    (None, "no id"),
]


@pytest.mark.parametrize("sieve_words", [1, 8, joins.SIEVE_WORDS])
def test_filter_by_keys_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    doc_ids = [*range(0, 900, 10), 30]
    keys_df = create_local_df(spark, [(key,) for key in doc_ids], "doc_id long")
    matched_rows = filter_by_keys(documents(spark, ROWS), keys_df).collect()
    assert to_sorted_tuples(row[:2] for row in matched_rows) == to_sorted_tuples(
        row for row in ROWS if row[0] in doc_ids
    )
