"""Tests for toxicity features on handwritten texts and model accuracy on held-out labels.

The insults in this module are synthetic test data and do not target anyone.
"""

import pyarrow as pa
import pytest

from salesmart.llm import queries
from salesmart.llm.toxicity import ToxicitySettings, fit_toxicity_model
from salesmart.llm.toxicity_features import (
    extract_dense_features,
    extract_distinct_terms,
)
from salesmart.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    compute_auc,
    assert_colliding_columns_preserved,
    documents,
    make_labels_df,
    get_executed_plan,
    generate_prose,
    add_colliding_columns,
)


def make_toxic_text(seed: int, num_words: int = 120) -> str:
    return f"{generate_prose(seed, num_words)} grubnik{'aeiou'[seed % 5]} {generate_prose(-seed, 9)} grubnikon"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_prose(n, 131) if n % 4 else make_toxic_text(n))
            for n in range(240)
        ],
    )
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(240)])
    return fit_toxicity_model(docs_df, labels_df, ToxicitySettings(trees=3))


def test_features_handle_obfuscation_and_respect_document_boundaries():
    texts = [
        "YOU are a st00pid 1d10t, stuuuupid m0r0n!!",
        "",
        "you",
        "idiot a b c d e you grubs",
    ]
    features = {
        k: list(v)
        for k, v in extract_dense_features(pa.array(texts), {"grub*": 2}).items()
    }
    assert features["insult_count"] == [3, 0, 0, 1]
    assert features["tier2_count"] == [0, 0, 0, 1] and features["tier3_count"] == [
        0,
        0,
        0,
        0,
    ]
    assert features["aimed_count"] == [2, 0, 0, 1] and features["abuse_burst"] == [
        3,
        0,
        0,
        2,
    ]
    assert features["obfuscation_rate"] == [4 / 7, 0, 0, 0]
    assert (
        features["capitals_rate"]
        == features["punctuation_run_rate"]
        == [1 / 7, 0, 0, 0]
    )


def test_extracts_distinct_words_and_stems_per_text():
    terms = extract_distinct_terms(
        pa.array(["Grubnik, grubnik grub", "", "“Él”"])
    ).to_pylist()
    assert list(map(sorted, terms)) == [
        ["grub", "grub*", "grubni*", "grubnik"],
        [],
        ["él", "él*"],
    ]


def test_learns_unlisted_insults_and_detects_them_at_end_of_long_text(spark, model):
    rows = [
        (1, make_toxic_text(1001)),
        (2, make_toxic_text(1002, 200_000)),
        (3, generate_prose(1003)),
        (3, generate_prose(1003)),
    ]
    docs_df = add_colliding_columns(documents(spark, [*rows, (4, ""), (None, None)]))
    scored_df = model.score(docs_df.withColumnRenamed("source", "score"))
    rows = scored_df.collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        model.lexicon["grub*"] == 3
        and len(rows) == 6
        and "Exchange" not in get_executed_plan(scored_df)
    )
    assert 1 >= min(scores[1], scores[2]) > 0.9 > 0.1 > max(scores[3], scores[4]) >= 0
    assert scores[None] == scores[4]
    assert_colliding_columns_preserved(rows)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks, score", [([], 1 / 2), ([(1, 0), (2, None), (None, 1)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = documents(spark, [(1, generate_prose(1)), (2, make_toxic_text(2))])
    scored_df = fit_toxicity_model(docs_df, make_labels_df(spark, marks)).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = documents(spark, [(n, generate_prose(min(n, 30))) for n in range(100)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(100)] * 2)
    assert (
        sample_labelled_documents(docs_df, labels_df, max_rows=1000, seed=0).count()
        == 31
    )
    assert (
        sample_labelled_documents(docs_df, labels_df, max_rows=10, seed=0).count() <= 10
    )


def test_query_predicts_held_out_labels(spark, larger_dir):
    result_df = queries.toxicity_scores(spark, larger_dir)
    labels_df = queries.read_table(spark, larger_dir, "labels")
    rows = result_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert compute_auc((row.score, row.toxic) for row in rows) > 0.98
    assert sum(row.predicted == row.toxic for row in rows) > 0.98 * len(rows)
    assert sum((row.score - row.toxic) ** 2 for row in rows) < 0.02 * len(rows)
