"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import queries
from salesmart.llm.attention import GatedAttention
from salesmart.llm.quality_classifier import (
    ClassifierSettings,
    fit_quality_model,
    extract_passage_features,
)
from tests.llm.corpus import (
    compute_auc,
    assert_colliding_columns_preserved,
    documents,
    generate_junk_text,
    make_labels_df,
    get_executed_plan,
    generate_prose,
    add_colliding_columns,
)


def generate_corrupted_prose(seed: int, junk_index: int, num_passages: int = 8) -> str:
    """Generate prose with the passage at ``junk_index`` replaced by junk text (-1 for none)."""
    passages = (
        (
            generate_junk_text(3 * seed, 64)
            if n == junk_index
            else generate_prose(999 * seed + n, 64)
        )
        for n in range(num_passages)
    )
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(n, generate_corrupted_prose(n, -1 if n % 3 else n % 8)) for n in range(150)],
    )
    labels_df = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(150)])
    return fit_quality_model(
        docs_df, labels_df, ClassifierSettings(steps=300, max_training_passages=1000)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention.random(5, 4, rng)
    network.weights["c"] += rng.normal(size=4)
    instances = rng.normal(size=(8, 5))
    sizes = np.array([1, 3, 4])
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(weights: np.ndarray, index: tuple, step: float) -> float:
        weights[index] += step
        probability = network.forward(instances, sizes).probability
        weights[index] -= step
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in network.gradients(instances, sizes, labels).items():
        weights = network.weights[name]
        for index in np.ndindex(weights.shape):
            expected = (
                compute_perturbed_loss(weights, index, 1e-6)
                - compute_perturbed_loss(weights, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(expected, abs=1e-7)


def test_passage_features_are_independent_of_batching():
    texts = ["a a a a a a", "a a", "", generate_prose(1, 65), "a a a a a a"]
    batched, sizes = extract_passage_features(pa.array(texts), 64)
    unbatched = [extract_passage_features(pa.array([text]), 64)[0] for text in texts]
    assert sizes.tolist() == [1, 1, 1, 2, 1] and np.array_equal(
        batched, np.concatenate(unbatched)
    )


def test_attention_locates_junk_passage_from_document_labels(spark, model):
    rows = [
        (1, generate_corrupted_prose(1001, 5)),
        (2, generate_corrupted_prose(1002, -1)),
    ]
    corrupted, clean = sorted(model.score(documents(spark, rows)).collect())
    assert corrupted.score < 0.1 and clean.score > 0.9
    assert corrupted.attention[5] > 0.5 and sum(corrupted.attention) == pytest.approx(1)


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_prose(1)),
        *[(3, generate_prose(1))] * 2,
        (4, "ka " * 640_000),
    ]
    docs_df = add_colliding_columns(documents(spark, rows)).withColumnRenamed(
        "source", "score"
    )
    scored_rows = model.score(docs_df).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 6 and all(0 <= row.score <= 1 for row in scored_rows)
    assert by_id[1].score == by_id[2].score and by_id[None].score == by_id[3].score
    assert len(by_id[4].attention) == 10_000 and "Exchange" not in get_executed_plan(
        model.score(docs_df)
    )
    assert_colliding_columns_preserved(scored_rows)
    assert model.score(documents(spark, [])).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, generate_prose(1))])
    assert (
        fit_quality_model(docs_df, make_labels_df(spark, [(1, None)]))
        .score(docs_df)
        .first()
        .score
        == 0.5
    )


def test_query_predicts_held_out_labels(spark, larger_dir):
    result_df = queries.quality_scores(spark, larger_dir)
    labels_df = queries.read_table(spark, larger_dir, "labels")
    rows = result_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert compute_auc((row.score, row.quality) for row in rows) > 0.98
    assert sum(row.predicted == row.quality for row in rows) > 0.98 * len(rows)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    labels_df = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    before_df, after_df = (
        queries.quality_scores(spark, path) for path in (sample_dir, tmp_path)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())
