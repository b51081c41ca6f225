"""Queries that build the silver layer and report on data quality issues found in cleaning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.columns import BUSINESS_KEY, SILVER_COLUMNS
from salesmart.operators import mending, register_audit, sales_audit, upsert
from salesmart.operators.cleaning import (
    clean_sales,
    deduplicate,
    cast_bronze_rows,
    get_valid_rows,
)
from salesmart.plans import silver
from salesmart.queries import inputs
from salesmart.sources.extracts import read_register
from salesmart.sources.storage import materialize
from salesmart.sources.warehouse import Warehouse


def silver_sales_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver layer from bronze and the registers; return the stored fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    return warehouse.read(tables.SILVER_SALES).select(*SILVER_COLUMNS)


def silver_sales_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build silver, upsert the incremental bronze batch, and return the merged fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    silver.merge_batch(warehouse, inputs.read_increment(spark, data_dir))
    return warehouse.read(tables.SILVER_SALES).select(*SILVER_COLUMNS)


def silver_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the incremental batch would change each order line and its revenue."""
    latest_versions = materialize(
        upsert.get_latest_versions(
            get_valid_rows(inputs.read_increment(spark, data_dir))
        )
    )
    matched_rows = upsert.get_matched_rows(
        inputs.read_valid_rows(spark, data_dir), latest_versions, BUSINESS_KEY
    )
    return upsert.classify_merge_changes(deduplicate(matched_rows), latest_versions)


def silver_as_of_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime
) -> DataFrame:
    """Write a snapshot of sales at ``as_of``, and compare each month with the current data."""
    bronze = inputs.bronze(spark, data_dir)
    snapshot = silver.restore_silver(Warehouse(spark, warehouse_dir), bronze, as_of)
    return sales_audit.compare_snapshots(snapshot, clean_sales(bronze))


def silver_dim_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV or Parquet seller register into silver, standardising names and states."""
    register = read_register(spark, data_dir, "seller_register")
    return silver.refresh_sellers(Warehouse(spark, warehouse_dir), register)


def silver_dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV or Parquet product register into silver, casting IDs and standardising text."""
    register = read_register(spark, data_dir, "product_register")
    return silver.refresh_products(Warehouse(spark, warehouse_dir), register)


def sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze rows that fail validation, each with its first rejection reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_rows, _ = silver.quarantine_invalid(
        warehouse, inputs.bronze(spark, data_dir)
    )
    return rejected_rows.drop("run_ts")


def recoverable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales missing from silver only due to formatting, e.g. a decimal comma or stray tab."""
    return mending.find_recoverable_sales(inputs.bronze(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by cleaning outcome: rejected (per reason), duplicate or retained."""
    return sales_audit.cleaning_funnel(cast_bronze_rows(inputs.bronze(spark, data_dir)))


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise discounts per seller, counting those that are negative or exceed the amount."""
    return sales_audit.audit_discounts(inputs.sales(spark, data_dir))


def dedup_max_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the row with the highest discount."""
    return clean_sales(inputs.bronze(spark, data_dir), keep="max_discount")


def duplicates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and retained rows per source file."""
    return sales_audit.duplicates_by_file(
        cast_bronze_rows(inputs.bronze(spark, data_dir))
    )


def business_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that have multiple versions and may be double-counted."""
    return sales_audit.find_business_key_conflicts(inputs.sales(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales dated outside their file's reference month, by number of months late."""
    return sales_audit.summarize_late_arrivals(inputs.sales(spark, data_dir))


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count, total amount and cancellations per seller and reference month."""
    return sales_audit.profile_silver(inputs.sales(spark, data_dir))


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = sales_audit.PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Find valid sales whose unit price is far enough from the product median to suggest a typo."""
    return sales_audit.find_unit_price_outliers(
        inputs.read_valid_rows(spark, data_dir), factor
    )


def unregistered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers and products that have sales but no register entry, with their revenue."""
    return register_audit.find_unregistered_members(
        inputs.sales(spark, data_dir),
        inputs.read_seller_entries(spark, data_dir),
        inputs.read_product_entries(spark, data_dir),
    )


def register_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null register keys, and the fan-out they would cause in a sales join."""
    return register_audit.find_register_key_violations(
        inputs.sales(spark, data_dir),
        inputs.read_seller_entries(spark, data_dir),
        inputs.read_product_entries(spark, data_dir),
    )
