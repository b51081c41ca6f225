"""Queries that build and maintain the gold star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from salesmart import tables
from salesmart.columns import GOLD_COLUMNS, PERIOD
from salesmart.functions.money import net_sum, round_total
from salesmart.functions.sales import completed_revenue, is_completed
from salesmart.operators import clustering, sales_audit
from salesmart.operators.dimensions import (
    DEFAULT_CALENDAR,
    PRODUCT,
    SELLER,
    build_gold_dimension,
)
from salesmart.plans import gold
from salesmart.plans.silver import merge_batch
from salesmart.queries import inputs
from salesmart.sources.warehouse import Warehouse, build_partition_filter


def gold_star_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build silver, then the gold dimension, fact and report tables; return the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    return gold.build_gold(warehouse, as_of).select(*GOLD_COLUMNS)


def gold_dim_seller(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per seller, adding an Unknown member for each unregistered seller with sales."""
    sales = inputs.read_sales_allowing_duplicates(spark, data_dir)
    dimension = build_gold_dimension(
        inputs.read_seller_entries(spark, data_dir), sales, SELLER
    )
    return Warehouse(spark, warehouse_dir).overwrite(tables.GOLD_SELLERS, dimension)


def gold_dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per product, adding an Unknown member for each unregistered product sold."""
    sales = inputs.read_sales_allowing_duplicates(spark, data_dir)
    dimension = build_gold_dimension(
        inputs.read_product_entries(spark, data_dir), sales, PRODUCT
    )
    return Warehouse(spark, warehouse_dir).overwrite(tables.GOLD_PRODUCTS, dimension)


def seller_late_registration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension, upsert late-arriving entries and return the merge outcomes."""
    warehouse = Warehouse(spark, warehouse_dir)
    gold_dim_seller(spark, data_dir, warehouse.root)
    return gold.register_late_sellers(warehouse, inputs.seller_updates(spark, data_dir))


def date_dimension_gaps(
    spark: SparkSession, data_dir: str, calendar: tuple[date, date] = DEFAULT_CALENDAR
) -> DataFrame:
    """Find sale dates missing from the date dimension."""
    return sales_audit.find_date_dimension_gaps(inputs.sales(spark, data_dir), calendar)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build gold, merge the next bronze batch, and refresh only the affected periods.

    Returns each period's stored totals after the refresh, with a ``rewritten`` flag.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    gold.build_gold(warehouse)
    merge_batch(warehouse, inputs.read_increment(spark, data_dir))
    is_rewritten = build_partition_filter(
        tables.GOLD_SALES, gold.refresh_changed_periods(warehouse)
    )
    sales_by_period = warehouse.read(tables.GOLD_SALES).groupBy(*PERIOD)
    return sales_by_period.agg(
        is_rewritten.alias("rewritten"),
        count("*").alias("fact_rows"),
        count_if(is_completed()).alias("total_orders"),
        round_total(completed_revenue()).alias("total_revenue"),
        round_total(net_sum(is_completed())).alias("net_revenue"),
    )


def gold_fact_clustering(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rows_per_file: int = clustering.ROWS_PER_FILE,
) -> DataFrame:
    """Write the gold fact table clustered by seller and product; return per-file min/max stats.

    This enables data skipping: a lookup only needs the files whose range includes the requested id.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    gold.build_star(warehouse)
    clustered = gold.cluster_fact(warehouse, rows_per_file=rows_per_file)
    return clustering.get_file_stats(clustered, PERIOD, clustering.DEFAULT_COLUMNS)
