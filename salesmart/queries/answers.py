"""Queries for the eleven standard business questions. Eight also overwrite their gold table.

When run against a warehouse, they read its stored star schema and so include its corrections.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.operators import answers
from salesmart.queries import inputs
from salesmart.sources.warehouse import Warehouse


def monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the revenue and count of completed sales per file month."""
    result = answers.monthly_revenue(inputs.sales(spark, data_dir))
    return Warehouse(spark, warehouse_dir).overwrite(tables.MONTHLY_REVENUE, result)


def avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount of completed sales."""
    return answers.average_ticket(inputs.sales(spark, data_dir))


def top5_products_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top five products by revenue."""
    sales = inputs.sales(spark, data_dir)
    products = inputs.products(spark, data_dir)
    result = answers.top_products_by_revenue(sales, products)
    return Warehouse(spark, warehouse_dir).overwrite(
        tables.TOP_PRODUCTS_BY_REVENUE, result
    )


def top5_products_qty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top five products by units sold."""
    sales = inputs.sales(spark, data_dir)
    products = inputs.products(spark, data_dir)
    result = answers.top_products_by_quantity(sales, products)
    return Warehouse(spark, warehouse_dir).overwrite(
        tables.TOP_PRODUCTS_BY_QUANTITY, result
    )


def top5_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top five sellers by revenue."""
    result = answers.top_sellers(
        inputs.sales(spark, data_dir), inputs.sellers(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).overwrite(tables.TOP_SELLERS, result)


def recurring_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers active in multiple months versus a single month."""
    return answers.recurring_sellers(inputs.sales(spark, data_dir))


def cancel_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of sales that were cancelled."""
    return answers.cancelled_share(inputs.sales(spark, data_dir))


def revenue_by_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue from completed sales per seller state."""
    sales = inputs.sales(spark, data_dir)
    sellers = inputs.sellers(spark, data_dir)
    result = answers.revenue_by_state(sales, sellers)
    return Warehouse(spark, warehouse_dir).overwrite(tables.REVENUE_BY_STATE, result)


def inactive_sellers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return sellers whose last completed sale is over 30 days before ``as_of`` (default: today)."""
    sales = inputs.read_sales_allowing_duplicates(spark, data_dir)
    sellers = inputs.sellers(spark, data_dir)
    result = answers.inactive_sellers(sales, sellers, as_of)
    return Warehouse(spark, warehouse_dir).overwrite(tables.INACTIVE_SELLERS, result)


def seller_mom(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each seller's monthly revenue with its previous month that had revenue."""
    result = answers.month_over_month(inputs.sales(spark, data_dir))
    return Warehouse(spark, warehouse_dir).overwrite(tables.SELLER_MOM, result)


def consecutive_drops(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return seller-months that end a three-month revenue decline (two consecutive drops)."""
    result = answers.consecutive_drops(inputs.sales(spark, data_dir))
    return Warehouse(spark, warehouse_dir).overwrite(tables.CONSECUTIVE_DROPS, result)
