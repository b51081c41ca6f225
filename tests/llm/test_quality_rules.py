"""Tests for quality metrics and the n-gram ratio against a pure-Python reference."""

import math
import random
import re
from collections import Counter

import pytest

from salesmart.llm import queries, queries_sql
from salesmart.llm.quality_rules import (
    NgramRatio,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_columns_match_sql,
    documents,
    to_sorted_tuples,
    generate_junk_text,
    get_executed_plan,
    generate_prose,
    uses_python_worker,
    add_colliding_columns,
    split_words,
)

NEUTRAL_NGRAM_RATIO = NgramRatio((0.0,))
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b ", "\n", "\r\n", "\v", "#😀", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    boundary_text = f"a b c d e {generate_prose(1, 40)} a b c d e"
    texts += [
        None,
        "",
        boundary_text,
        boundary_text,
        generate_prose(2, 100_000) + " " + generate_prose(2, 30),
    ]
    docs_df = add_colliding_columns(documents(spark, [(None, text) for text in texts]))
    rows = evaluate_quality(
        docs_df.withColumnRenamed("source", "n_words"), NEUTRAL_NGRAM_RATIO
    ).collect()
    actual = [(row.text, *(row[name] for name in METRIC_COLUMNS)) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (text, *reference_quality_metrics(text or "")) for text in texts
    )
    assert all(row.kept != row.base_failed for row in rows)
    assert_colliding_columns_preserved(rows)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = documents(spark, [(1, "a b"), (2, "a!!")])
    ratio = NgramRatio.fit(raw_df.filter("doc_id = 1"), raw_df, smoothing=1)
    # The trusted text has half of all n-grams. Relative to the raw corpus, "a" is equally
    # frequent in it and every other n-gram is either twice as frequent or absent.
    expected = {1: 2 * math.log(2 / 1.5) / 3, 2: 2 * math.log(1 / 1.5) / 3}
    rows = evaluate_quality(
        raw_df, ratio, QualityRules(min_words=1, min_log_ratio=0)
    ).collect()
    assert {row.doc_id: row.log_ratio for row in rows} == pytest.approx(
        expected, abs=1e-4
    )
    assert {row.doc_id: row.kept for row in rows} == {1: True, 2: False}


def test_drops_junk_and_keeps_untrusted_prose_without_shuffle(spark):
    raw_df = documents(
        spark,
        [
            (n, generate_junk_text(n) if n % 5 == 4 else generate_prose(n))
            for n in range(300)
        ],
    )
    filtered_df = drop_low_quality(
        raw_df, NgramRatio.fit(raw_df.filter("doc_id % 5 = 0"), raw_df)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300) if n % 5 != 4
    ]
    assert (
        filtered_df.columns == raw_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
        and not uses_python_worker(filtered_df)
    )


def test_ratio_is_neutral_without_trusted_texts_or_documents(spark):
    empty_df = documents(spark, [])
    raw_df = documents(spark, [(1, generate_junk_text(1))])
    assert set(NgramRatio.fit(empty_df, raw_df).log_ratios) == {0.0}
    assert evaluate_quality(empty_df, NgramRatio.fit(raw_df, empty_df)).collect() == []


def test_query_matches_reference_sql_and_labels(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert_columns_match_sql(result_df, sample_dir, queries_sql.TEXT_METRICS)
    labelled_df = result_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labelled_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)
