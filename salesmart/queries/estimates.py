"""Approximate metrics with error bounds, and model predictions.

``cutoff`` is the last file month, as ``(year, month)``, included in a model's training data.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.models import cancellation, categories, segments, seller_outlook
from salesmart.operators import sketches
from salesmart.operators.facts import with_state
from salesmart.queries import inputs
from salesmart.sources.warehouse import Warehouse


def approx_distinct_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct sellers, products and orders."""
    monthly_sketches = sketches.build_period_sketches(
        inputs.read_valid_rows(spark, data_dir)
    )
    stored_sketches = Warehouse(spark, warehouse_dir).overwrite(
        tables.PERIOD_SKETCHES, monthly_sketches
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of completed sale amounts per seller state."""
    sales = inputs.sales(spark, data_dir)
    sellers = inputs.sellers(spark, data_dir)
    return sketches.estimate_ticket_quantiles(with_state(sales, sellers))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products in each month's incoming rows, including duplicates."""
    return sketches.find_frequent_products(inputs.read_valid_rows(spark, data_dir))


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by revenue, active months and cancellation rate."""
    return segments.segment_sellers(inputs.sales(spark, data_dir))


def seller_churn_model(
    spark: SparkSession, data_dir: str, cutoff: tuple[int, int]
) -> DataFrame:
    """Return each active seller's churn probability three months ahead and the actual outcome."""
    return seller_outlook.churn_risk(inputs.sales(spark, data_dir), cutoff)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: tuple[int, int]
) -> DataFrame:
    """Predict the cancellation probability of each sale after the cutoff, including pending ones."""
    return cancellation.cancellation_risk(inputs.sales(spark, data_dir), cutoff)


def seller_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: tuple[int, int]
) -> DataFrame:
    """Return each active seller's forecast and actual revenue for the month after the cutoff."""
    return seller_outlook.revenue_forecast(inputs.sales(spark, data_dir), cutoff)


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return categories.predict_categories(inputs.products(spark, data_dir))
