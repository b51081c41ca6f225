"""Common query inputs, derived from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.columns import PERIOD, SALE_KEY
from salesmart.operators.cleaning import clean_sales, get_valid_rows
from salesmart.operators.dimensions import (
    PRODUCT,
    SELLER,
    one_per_id,
    filter_registered_members,
    standardise_products,
    standardise_sellers,
)
from salesmart.plans.silver import SilverReport, refresh_silver
from salesmart.sources.extracts import read_register, read_table
from salesmart.sources.warehouse import Warehouse


def _read_first_available_table(
    spark: SparkSession, data_dir: str, *candidates: tables.Table
) -> DataFrame | None:
    """Read the first candidate warehouse table that exists in ``data_dir``, or return None."""
    warehouse = Warehouse(spark, data_dir)
    return next(map(warehouse.read, filter(warehouse.has, candidates)), None)


def _read_stored_sales(spark: SparkSession, data_dir: str) -> DataFrame | None:
    fact = _read_first_available_table(
        spark, data_dir, tables.GOLD_SALES, tables.SILVER_SALES
    )
    return fact and fact.select(*SALE_KEY, "discount", *PERIOD, "source_file")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows already loaded into bronze."""
    return read_table(spark, data_dir, "bronze_sales")


def read_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next batch of bronze rows, which has not been merged yet."""
    return read_table(spark, data_dir, "bronze_increment")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingest ledger of loaded files."""
    return read_table(spark, data_dir, "ingest_ledger")


def seller_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving entries for the seller register."""
    return read_table(spark, data_dir, "seller_updates")


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, valid bronze rows without deduplicating them."""
    return get_valid_rows(bronze(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse fact table with its corrections, falling back to cleaned bronze rows."""
    return _read_stored_sales(spark, data_dir) or clean_sales(bronze(spark, data_dir))


def read_sales_allowing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``sales``, but skip deduplication to avoid a shuffle where duplicates are harmless."""
    return _read_stored_sales(spark, data_dir) or read_valid_rows(spark, data_dir)


def read_registers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw seller and product registers."""
    return [
        read_register(spark, data_dir, f"{entity}_register")
        for entity in ("seller", "product")
    ]


def read_seller_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardise the seller register, keeping duplicate and null ids."""
    return standardise_sellers(read_register(spark, data_dir, "seller_register"))


def read_product_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardise the product register, keeping duplicate and null ids."""
    return standardise_products(read_register(spark, data_dir, "product_register"))


def sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered seller, using the gold dimension if it exists."""
    if dimension := _read_first_available_table(spark, data_dir, tables.GOLD_SELLERS):
        return filter_registered_members(dimension)
    return one_per_id(read_seller_entries(spark, data_dir), SELLER)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered product, using the gold dimension if it exists."""
    if dimension := _read_first_available_table(spark, data_dir, tables.GOLD_PRODUCTS):
        return filter_registered_members(dimension)
    return one_per_id(read_product_entries(spark, data_dir), PRODUCT)


def build_silver(warehouse: Warehouse, data_dir: str) -> SilverReport:
    """Build the silver layer of ``warehouse`` from the data directory."""
    spark = warehouse.spark
    return refresh_silver(
        warehouse, bronze(spark, data_dir), *read_registers(spark, data_dir)
    )
