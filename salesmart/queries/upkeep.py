"""Warehouse maintenance queries: upserts, register updates, revised file reloads and rebuilds."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from salesmart import tables
from salesmart.clock import to_utc
from salesmart.columns import BUSINESS_KEY, PERIOD, SALE_KEY
from salesmart.functions.money import round_total
from salesmart.functions.sales import completed_revenue
from salesmart.operators import answers, history, routing, upsert
from salesmart.operators.cleaning import get_valid_rows
from salesmart.operators.dimensions import (
    PRODUCT,
    SELLER,
    build_gold_dimension,
    standardise_sellers,
    upsert_register_entries,
)
from salesmart.plans import gold, silver
from salesmart.plans.revisions import reload_revised_files
from salesmart.queries import inputs
from salesmart.sources.bronze import RESET_MARKER, BronzeLayer
from salesmart.sources.extracts import read_table
from salesmart.sources.landing import archived_headers, archived_lines
from salesmart.sources.storage import materialize
from salesmart.sources.warehouse import Warehouse

# Common schema for all reports: output column -> (data type, candidate source columns).
_ANSWER_COLUMNS = {
    "member_id": ("bigint", "seller_id product_id"),
    "ref_year": ("int", "ref_year"),
    "ref_month": ("int", "ref_month"),
    "label": ("string", "product_name seller_name tipo state"),
    "value": (
        "double",
        "total_revenue avg_ticket total_quantity quantidade pct_cancelados days_inactive mom_pct "
        "revenue",
    ),
}


def _to_common_schema(name: str, answer: DataFrame) -> DataFrame:
    columns = [lit(name).alias("answer")]
    for output_column, (data_type, candidates) in _ANSWER_COLUMNS.items():
        source_columns = (
            col(candidate)
            for candidate in candidates.split()
            if candidate in answer.columns
        )
        columns.append(
            next(source_columns, lit(None)).cast(data_type).alias(output_column)
        )
    return answer.select(*columns)


def warehouse_answers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build the star schema, upsert the incremental batch, and union all eleven gold reports."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    gold.build_star(warehouse)
    silver.merge_batch(warehouse, inputs.read_increment(spark, data_dir))
    gold.refresh_changed_periods(warehouse, as_of)

    fact = warehouse.read(tables.GOLD_SALES)
    results = {
        "monthly_revenue": warehouse.read(tables.MONTHLY_REVENUE),
        "avg_ticket": answers.average_ticket(fact),
        "top5_products_revenue": warehouse.read(tables.TOP_PRODUCTS_BY_REVENUE),
        "top5_products_qty": warehouse.read(tables.TOP_PRODUCTS_BY_QUANTITY),
        "top5_sellers": warehouse.read(tables.TOP_SELLERS),
        "recurring_sellers": answers.recurring_sellers(fact),
        "cancel_pct": answers.cancelled_share(fact),
        "revenue_by_state": warehouse.read(tables.REVENUE_BY_STATE),
        "inactive_sellers": warehouse.read(tables.INACTIVE_SELLERS),
        "seller_mom": warehouse.read(tables.SELLER_MOM),
        "consecutive_drops": warehouse.read(tables.CONSECUTIVE_DROPS),
    }
    return reduce(DataFrame.union, map(_to_common_schema, results, results.values()))


def register_change_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build without products or seller updates, propagate both, and return the gold fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    sellers, products = inputs.read_registers(spark, data_dir)
    silver.refresh_silver(
        warehouse, inputs.bronze(spark, data_dir), sellers, products.limit(0)
    )
    gold.build_gold(warehouse)

    entries, updates = map(
        standardise_sellers, (sellers, inputs.seller_updates(spark, data_dir))
    )
    silver.refresh_registers(
        warehouse, upsert_register_entries(entries, updates, SELLER), products
    )
    gold.refresh_changed_periods(warehouse)

    seller_names = warehouse.read(tables.GOLD_SELLERS).select(
        "seller_id", "seller_name"
    )
    fact = warehouse.read(tables.GOLD_SALES).join(seller_names, "seller_id", "left")
    flag_columns = SELLER.flag, PRODUCT.flag
    return fact.select(
        *SALE_KEY, *flag_columns, *SELLER.attributes, *PRODUCT.attributes
    )


def _rebuild(warehouse: Warehouse, data_dir: str) -> None:
    silver.rebuild_silver(warehouse, *inputs.read_registers(warehouse.spark, data_dir))
    gold.build_gold(warehouse)


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge corrections and seller updates, rebuild from stored data, and return seller totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = BronzeLayer(warehouse)
    bronze.add_table(inputs.bronze(spark, data_dir), to_utc(), RESET_MARKER)
    _rebuild(warehouse, data_dir)
    for _ in range(2):
        silver.merge_batch(warehouse, inputs.read_increment(spark, data_dir))
    gold.register_late_sellers(warehouse, inputs.seller_updates(spark, data_dir))
    _rebuild(warehouse, data_dir)

    bronze_by_seller = bronze.rows().groupBy(col("_seller_id").alias("seller_id"))
    sales_by_seller = warehouse.read(tables.GOLD_SALES).groupBy("seller_id")
    aggregations = [
        count("*").alias("sale_rows"),
        count_if("seller_registered").alias("registered_rows"),
        F.max("state").alias("fact_state"),
        round_total(completed_revenue()).alias("revenue"),
    ]
    return (
        warehouse.read(tables.GOLD_SELLERS)
        .select("seller_id", *SELLER.attributes, "is_unregistered")
        .join(
            bronze_by_seller.agg(count("*").alias("bronze_rows")), "seller_id", "left"
        )
        .join(sales_by_seller.agg(*aggregations), "seller_id", "left")
        .fillna(0)
    )


def revised_file_reload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the files that sellers replaced, and compare each period before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = BronzeLayer(warehouse)
    bronze.stage(inputs.bronze(spark, data_dir))
    bronze.commit(inputs.ledger(spark, data_dir), RESET_MARKER)
    _rebuild(warehouse, data_dir)

    def aggregate_by_period(suffix: str) -> DataFrame:
        bronze_counts = bronze.rows().groupBy("_ref_year", "_ref_month").count()
        sales_by_period = warehouse.read(tables.GOLD_SALES).groupBy(*PERIOD)
        sales_by_period = sales_by_period.agg(
            count("*"), round_total(completed_revenue())
        )
        joined = bronze_counts.toDF(*PERIOD, "rows").join(
            sales_by_period, list(PERIOD), "left"
        )
        return joined.toDF(
            *PERIOD, *(f"{metric}_{suffix}" for metric in ("rows", "sales", "revenue"))
        )

    totals_before = materialize(aggregate_by_period("before"))
    archive = read_table(spark, data_dir, "landing_files")
    routed_files = routing.route_by_content(
        routing.route_by_name(materialize(archived_headers(archive)))
    )
    reload_counts = (
        reload_revised_files(warehouse, routed_files, archived_lines(archive))
        .groupBy(*PERIOD)
        .count()
    )
    comparison = totals_before.join(aggregate_by_period("after"), list(PERIOD), "full")
    return (
        comparison.join(reload_counts, list(PERIOD), "left")
        .withColumnsRenamed({"count": "files_reloaded", "rows_after": "bronze_rows"})
        .fillna(0)
        .select(
            *PERIOD,
            "files_reloaded",
            "bronze_rows",
            *(
                f"{metric}_{suffix}"
                for metric in ("sales", "revenue")
                for suffix in ("before", "after")
            ),
        )
    )


def seller_dimension_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of seller names and states; return each version's sales."""
    latest_versions = upsert.get_latest_versions(
        get_valid_rows(inputs.read_increment(spark, data_dir))
    )
    target = inputs.sales(spark, data_dir)
    latest_versions = materialize(latest_versions.select(*SALE_KEY))
    sales = materialize(
        upsert.merged_rows(target.select(*SALE_KEY), latest_versions, BUSINESS_KEY)
    )

    initial_dimension = build_gold_dimension(
        inputs.read_seller_entries(spark, data_dir), sales, SELLER
    )
    updates = standardise_sellers(inputs.seller_updates(spark, data_dir))
    seller_versions = history.build_seller_scd2(initial_dimension, updates)
    seller_history = Warehouse(spark, warehouse_dir).overwrite(
        tables.SELLER_HISTORY, seller_versions
    )
    return history.with_attributed_sales(seller_history, sales)
