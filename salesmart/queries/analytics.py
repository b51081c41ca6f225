"""Revenue, seller and product analytics beyond the standard business questions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.operators import itemsets, products, revenue, sellers
from salesmart.operators.dimensions import DEFAULT_CALENDAR, build_date_dimension
from salesmart.operators.facts import enrich_sales
from salesmart.queries import inputs
from salesmart.sources.warehouse import Warehouse


def _read_star_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read(spark, data_dir)
        for read in (inputs.sales, inputs.sellers, inputs.products)
    ]


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue by file month with revenue by actual sale date."""
    return revenue.compute_restatement(inputs.sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, growing, declining and churned sellers."""
    return sellers.compute_revenue_bridge(inputs.sales(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and orders by state, category and sale month, with all subtotals."""
    return revenue.build_revenue_cube(enrich_sales(*_read_star_inputs(spark, data_dir)))


def daily_revenue_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the date dimension and return it with daily, rolling 7-day and year-to-date revenue."""
    warehouse = Warehouse(spark, warehouse_dir)
    dim_date = warehouse.overwrite(
        tables.GOLD_DATES, build_date_dimension(spark, calendar)
    )
    return revenue.daily_revenue(inputs.sales(spark, data_dir), dim_date, calendar)


def order_ticket_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median order value by month."""
    return revenue.order_value_stats(inputs.sales(spark, data_dir))


def seller_scorecard(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Combine the standard seller metrics into one row per seller."""
    return sellers.build_scorecard(
        inputs.sales(spark, data_dir), inputs.sellers(spark, data_dir), as_of
    )


def seller_mom_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's month-over-month and year-over-year growth by calendar month."""
    return sellers.compute_calendar_growth(inputs.sales(spark, data_dir))


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of new sellers."""
    return sellers.compute_cohort_retention(inputs.sales(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each state and file month."""
    return products.top_products_by_state(*_read_star_inputs(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return products.assign_abc_classes(inputs.sales(spark, data_dir))


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = itemsets.MIN_ORDERS,
    max_size: int = itemsets.MAX_SET_SIZE,
) -> DataFrame:
    """Find frequent itemsets of products bought in the same order."""
    sales = inputs.read_sales_allowing_duplicates(spark, data_dir)
    return itemsets.find_frequent_itemsets(sales, min_orders, max_size)
