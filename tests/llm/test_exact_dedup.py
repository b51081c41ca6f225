"""Test exact deduplication against a reference that groups by the full text."""

from salesmart.llm import exact_dedup, queries, queries_sql
from salesmart.llm.exact_dedup import drop_exact_duplicates, flag_exact_duplicates
from salesmart.operators import joins
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_columns_match_sql,
    documents,
    to_sorted_tuples,
    uses_python_worker,
    add_colliding_columns,
)

LONG = "x" * 2_000_000
ROWS = [
    (1, "same"),
    (2, "same"),
    (3, "Same"),
    (4, "same "),
    (5, None),
    (6, ""),
    (7, LONG + "a"),
    (8, LONG + "b"),
    (9, LONG + "a"),
    (10, "twice"),
    (10, "twice"),
    (10, "same id, other text"),
    (None, "same"),
    (None, "without id"),
]
EXPECTED_DEDUP_RESULTS = [
    (1, 2, 3, False),
    (2, 2, 3, True),
    (3, 3, 1, True),
    (4, 4, 1, True),
    (5, 6, 2, False),
    (6, 6, 2, True),
    (7, 9, 2, False),
    (8, 8, 1, True),
    (9, 9, 2, True),
    (10, 10, 2, False),
    (10, 10, 2, True),
    (10, 10, 1, True),
    (None, 2, 3, False),
    (None, None, 1, True),
]


def collect_dedup_results(spark) -> list[tuple]:
    flagged_df = flag_exact_duplicates(documents(spark, ROWS))
    return to_sorted_tuples(
        flagged_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_keeps_one_row_per_text_regardless_of_ids(spark):
    assert collect_dedup_results(spark) == to_sorted_tuples(EXPECTED_DEDUP_RESULTS)


def test_saturated_bloom_filter_does_not_change_results(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    result = queries.exact_dedup(spark, sample_dir)
    assert_columns_match_sql(result, sample_dir, queries_sql.EXACT_DUPLICATES)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    rows = [(1, "abcd"), (2, "abce"), (3, "xbcd"), (4, "abcde")]
    digests = exact_dedup._with_digests(documents(spark, rows), prefix_chars=3)
    assert sorted(row.row.doc_id for row in digests.collect() if row.digest) == [1, 2]


def test_dropping_duplicates_leaves_remaining_rows_unchanged(spark):
    input_df = add_colliding_columns(documents(spark, ROWS))
    result = drop_exact_duplicates(input_df)
    rows = result.collect()
    assert result.columns == input_df.columns and not uses_python_worker(result)
    expected_rows = [
        row
        for row, dedup_result in zip(ROWS, EXPECTED_DEDUP_RESULTS)
        if dedup_result[-1]
    ]
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(expected_rows)
    assert_colliding_columns_preserved(rows)


def test_output_columns_overwrite_only_same_named_input_columns(spark):
    input_df = add_colliding_columns(documents(spark, ROWS[:2])).withColumnRenamed(
        "source", "Kept"
    )
    rows = flag_exact_duplicates(input_df).collect()
    assert {row.doc_id: row.kept for row in rows} == {1: False, 2: True}
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert flag_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir)
    assert_columns_match_sql(result, sample_dir, queries_sql.EXACT_DUPLICATES)
