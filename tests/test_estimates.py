"""Tests for the error bounds of approximate queries and for model accuracy on holdout data."""

from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, upper, when
from salesmart.functions.periods import month_index, period_index
from salesmart.models import cancellation, categories, seller_outlook
from salesmart.queries import estimates, estimates_sql, inputs
from salesmart.session import run_concurrently
from tests.support import (
    add_table_file,
    assert_matches_sql,
    collect_sorted_rows,
    sale,
    collect_sql_rows,
    write_tables,
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write several files of synthetic sales whose cardinality exceeds sketch capacity."""
    rng = Random(7)
    output_dir = write_tables(tmp_path_factory.mktemp("crowded"))

    def make_random_sale() -> dict:
        product_id = rng.choice([int(rng.paretovariate(0.5)), rng.randrange(10**9)])
        values = {
            "product_id": str(product_id),
            "amount": f"{rng.lognormvariate(4, 1):.2f}",
        }
        return sale(
            str(rng.randrange(10**5)), period=(2025, rng.randint(1, 2)), **values
        )

    for _ in range(4):
        add_table_file(
            output_dir, "bronze_sales", [make_random_sale() for _ in range(30_000)]
        )
    return output_dir


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def learning_dir(request, sample_dir) -> str:
    return str(Path(sample_dir).with_name(request.param))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = collect_sorted_rows(estimates.approx_distinct_metrics(spark, data_dir))
    exact = collect_sql_rows(data_dir, estimates_sql.DISTINCT_COUNTS)
    assert [(period, counts) for period, *counts in estimated] == [
        (period, pytest.approx(counts, rel=0.05, abs=2)) for period, *counts in exact
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts_by_state = defaultdict(list)
    for state, amount in collect_sql_rows(data_dir, estimates_sql.COMPLETED_AMOUNTS):
        amounts_by_state[state].append(amount)
    result = collect_sorted_rows(estimates.approx_ticket_quantiles(spark, data_dir))

    assert [row[:2] for row in result] == [
        (state, len(amounts)) for state, amounts in amounts_by_state.items()
    ]
    for state, _, *quantiles in result:
        amounts = np.array(amounts_by_state[state])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (amounts < value).mean() <= probability + 0.005 and (
                amounts <= value
            ).mean() >= probability - 0.005


def test_frequent_products_are_reported_and_rare_products_excluded(spark, data_dir):
    result = collect_sorted_rows(estimates.approx_frequent_products(spark, data_dir))
    estimated_counts = {row[:3]: row[3] for row in result}
    for *key, row_count, total in collect_sql_rows(
        data_dir, estimates_sql.PRODUCT_ROW_COUNTS
    ):
        estimate = estimated_counts.pop(tuple(key), None)
        if estimate is None:
            assert row_count < 0.005 * total
        else:
            assert (
                row_count >= 0.004 * total
                and abs(estimate - row_count) <= 0.001 * total
            )
    assert not estimated_counts


def test_segments_are_compact_and_assign_sellers_to_nearest_centroid(
    spark, learning_dir
):
    result_df = estimates.seller_segments(spark, learning_dir)
    assert_matches_sql(
        result_df.drop("segment"), learning_dir, estimates_sql.SELLER_FEATURES
    )

    sellers_pdf = result_df.toPandas()
    features = sellers_pdf[["log_revenue", "active_months", "cancel_share"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(sellers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == sellers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[sellers_pdf.index, sellers_pdf.segment].sum()
        <= 0.45 * (scaled_features**2).sum().sum()
    )


def test_category_model_meets_holdout_accuracy_threshold(spark, learning_dir):
    result_df = estimates.product_category_model(spark, learning_dir)
    assert_matches_sql(
        result_df.drop("predicted_category"),
        learning_dir,
        estimates_sql.PRODUCT_HOLDOUT_SPLIT,
    )

    products_pdf = result_df.toPandas()
    assert set(products_pdf.predicted_category) <= set(
        products_pdf.category.dropna()
    ) - {""}
    holdout_pdf = products_pdf[products_pdf.held_out]
    accuracy = (holdout_pdf.predicted_category == holdout_pdf.category).mean()
    assert accuracy >= (0.75 if len(holdout_pdf) >= 1000 else 0.55)


def test_category_model_ignores_holdout_labels_and_name_case(spark, sample_dir):
    products_df = inputs.products(spark, sample_dir)
    category = when(col("product_id") % 5 == 0, "Other").otherwise(col("category"))
    modified_df = products_df.withColumns(
        {"category": category, "product_name": upper("product_name")}
    )
    baseline_predictions, modified_predictions = (
        collect_sorted_rows(
            categories.predict_categories(df), "product_id", "predicted_category"
        )
        for df in (products_df, modified_df)
    )
    assert baseline_predictions == modified_predictions


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (cancellation.cancellation_risk, "cancel_probability"),
        (seller_outlook.churn_risk, "churn_probability"),
        (seller_outlook.revenue_forecast, "forecast"),
    ],
)
def test_statuses_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, model, prediction
):
    sales_df = inputs.sales(spark, sample_dir)
    cutoff = (2025, 9)
    status = when(period_index() > month_index(*cutoff), "cancelled").otherwise(
        col("status")
    )
    baseline_predictions, modified_predictions = run_concurrently(
        spark,
        lambda: collect_sorted_rows(model(sales_df, cutoff), prediction),
        lambda: collect_sorted_rows(
            model(sales_df.withColumn("status", status), cutoff), prediction
        ),
    )
    np.testing.assert_allclose(baseline_predictions, modified_predictions, rtol=1e-3)
