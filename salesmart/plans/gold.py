"""Gold layer jobs: star schema, report tables, incremental refresh and clustering."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from salesmart import tables
from salesmart.clock import to_utc
from salesmart.columns import PERIOD, SALE_KEY
from salesmart.operators import answers, clustering
from salesmart.operators.dimensions import (
    DEFAULT_CALENDAR,
    PRODUCT,
    SELLER,
    DimensionSpec,
    apply_updates,
    build_date_dimension,
    build_gold_dimension,
    one_per_id,
    filter_registered_members,
    standardise_sellers,
)
from salesmart.operators.facts import abridged, enrich_sales, unabridged
from salesmart.operators.joins import fits_broadcast, lookup_join, select_hot_key_rows
from salesmart.operators.upsert import compute_content_digest
from salesmart.plans import silver
from salesmart.plans.staleness import renew, set_stale_periods
from salesmart.session import run_concurrently
from salesmart.sources.storage import materialize
from salesmart.sources.warehouse import Warehouse, balanced

DIMENSIONS = {SELLER: tables.GOLD_SELLERS, PRODUCT: tables.GOLD_PRODUCTS}


def _enrich_sales(
    sales: DataFrame, entries: dict[DimensionSpec, DataFrame]
) -> DataFrame:
    """Join ``sales`` to the dimensions, preserving silver's partitioning unless a join shuffles.

    If products are too large to broadcast, broadcast the hot keys and shuffle only the other sales.
    """
    lookups = [df.select(spec.key, *spec.attributes) for spec, df in entries.items()]
    sellers_fit, products_fit = run_concurrently(
        sales.sparkSession,
        *(partial(fits_broadcast, df.drop("seller_name")) for df in lookups),
    )
    sellers, products = map(one_per_id, lookups, entries)
    sellers = broadcast(sellers) if sellers_fit else sellers
    products = broadcast(products) if products_fit else products
    if sellers_fit and products_fit:
        return enrich_sales(sales, sellers, products)
    hot_products = (
        select_hot_key_rows(products, sales, PRODUCT.key) if sellers_fit else None
    )
    if not hot_products:
        return balanced(tables.GOLD_SALES, enrich_sales(sales, sellers, products))
    hot_keys = broadcast(hot_products.select(PRODUCT.key))
    hot_sales, cold_sales = (
        lookup_join(sales, hot_keys, PRODUCT.key, how)
        for how in ("left_semi", "left_anti")
    )
    cold_enriched = balanced(
        tables.GOLD_SALES, enrich_sales(cold_sales, sellers, products)
    )
    return enrich_sales(hot_sales, sellers, broadcast(hot_products)).unionByName(
        cold_enriched
    )


def _refresh_star(warehouse: Warehouse, run_ts: datetime | None) -> list[tuple] | None:
    """Refresh stale fact periods and the seller and product dimensions; return those periods."""
    entries = {spec: warehouse.read(table) for spec, table in silver.DIMENSIONS.items()}

    def enrich(sales: DataFrame) -> DataFrame:
        return _enrich_sales(sales, entries).withColumn("gold_ts", lit(to_utc(run_ts)))

    def write_dimension(spec: DimensionSpec) -> None:
        unregistered = warehouse.read(tables.UNREGISTERED_IDS).filter(
            col("kind") == spec.kind
        )
        unregistered_ids = unregistered.select(col("member_id").alias(spec.key))
        warehouse.overwrite(
            DIMENSIONS[spec],
            build_gold_dimension(entries[spec], unregistered_ids, spec),
        )

    periods, *_ = run_concurrently(
        warehouse.spark,
        partial(renew, warehouse, tables.GOLD_SALES, enrich),
        *(partial(write_dimension, spec) for spec in DIMENSIONS),
    )
    return periods


def build_star(
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild the three dimensions and the fact table from silver; return the fact table."""
    set_stale_periods(warehouse, tables.GOLD_SALES, None)
    run_concurrently(
        warehouse.spark,
        partial(_refresh_star, warehouse, run_ts),
        lambda: warehouse.overwrite(
            tables.GOLD_DATES, build_date_dimension(warehouse.spark, calendar)
        ),
    )
    return warehouse.read(tables.GOLD_SALES)


def build_answers(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Overwrite the eight report tables from the gold tables; ``as_of`` defaults to today.

    Reports use stored per-period seller and product aggregates, so only fact partitions that
    changed since the last refresh are scanned.
    """

    def refresh_totals(
        table: tables.Table, spec: DimensionSpec
    ) -> tuple[DataFrame, DataFrame]:
        renew(warehouse, table, partial(answers.condense, by=[spec.key, *PERIOD]))
        monthly_totals = warehouse.read(table)
        return monthly_totals, materialize(answers.condense(monthly_totals, [spec.key]))

    (seller_months, by_seller), (_, by_product), sellers, products = run_concurrently(
        warehouse.spark,
        partial(refresh_totals, tables.SELLER_TOTALS, SELLER),
        partial(refresh_totals, tables.PRODUCT_TOTALS, PRODUCT),
        lambda: filter_registered_members(warehouse.read(tables.GOLD_SELLERS)),
        lambda: filter_registered_members(warehouse.read(tables.GOLD_PRODUCTS)),
    )
    report_specs = {
        tables.MONTHLY_REVENUE: (answers.monthly_revenue, seller_months),
        tables.TOP_PRODUCTS_BY_REVENUE: (
            answers.top_products_by_revenue,
            by_product,
            products,
        ),
        tables.TOP_PRODUCTS_BY_QUANTITY: (
            answers.top_products_by_quantity,
            by_product,
            products,
        ),
        tables.TOP_SELLERS: (answers.top_sellers, by_seller, sellers),
        tables.REVENUE_BY_STATE: (answers.revenue_by_state, by_seller, sellers),
        tables.INACTIVE_SELLERS: (answers.inactive_sellers, by_seller, sellers, as_of),
        tables.SELLER_MOM: (answers.month_over_month, seller_months),
        tables.CONSECUTIVE_DROPS: (answers.consecutive_drops, seller_months),
    }

    def write_report(table: tables.Table) -> None:
        build_report, *args = report_specs[table]
        warehouse.overwrite(table, build_report(*args))

    run_concurrently(
        warehouse.spark, *(partial(write_report, table) for table in report_specs)
    )


def build_gold(
    warehouse: Warehouse,
    as_of: date | None = None,
    run_ts: datetime | None = None,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild the entire gold layer from the silver tables; return the fact table."""
    fact = build_star(warehouse, run_ts, calendar)
    build_answers(warehouse, as_of)
    return fact


def refresh_changed_periods(
    warehouse: Warehouse, as_of: date | None = None, run_ts: datetime | None = None
) -> list[tuple] | None:
    """Incrementally refresh the star schema and reports from silver; return the rewritten periods.

    Only periods marked stale by silver jobs are read. ``None`` means all periods, following a full
    refresh of silver. Safe to rerun after a partial failure.
    """
    periods = _refresh_star(warehouse, run_ts)
    build_answers(warehouse, as_of)
    return periods


def register_late_sellers(
    warehouse: Warehouse, updates: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Upsert late-arriving sellers into the gold dimension; return it with merge outcomes.

    The updates are persisted and override the register in all subsequent builds. If the star schema
    exists, its fact table and reports are refreshed immediately.
    """
    empty_updates = warehouse.read_batches(tables.SELLER_UPDATES, [])
    entries = standardise_sellers(updates).to(empty_updates.schema)
    entries = warehouse.append(
        tables.SELLER_UPDATES, materialize(entries), compute_content_digest(entries)
    )

    warehouse.recover(tables.GOLD_SELLERS)
    merged = materialize(
        apply_updates(warehouse.read(tables.GOLD_SELLERS), entries, SELLER)
    )
    if warehouse.has(tables.GOLD_SALES):
        for table in silver.DIMENSIONS.values():
            warehouse.recover(table)
        silver.refresh_registers(
            warehouse, *map(warehouse.read, silver.DIMENSIONS.values())
        )
        refresh_changed_periods(warehouse, as_of)
    else:
        warehouse.rewrite(tables.GOLD_SELLERS, merged.drop("outcome"))
    return merged


def _select_broadcast_products(
    warehouse: Warehouse, fact: DataFrame
) -> DataFrame | None:
    if not warehouse.has(tables.GOLD_PRODUCTS):
        return None
    products = warehouse.read(tables.GOLD_PRODUCTS).select(
        PRODUCT.key, *PRODUCT.attributes
    )
    return (
        products
        if fits_broadcast(products)
        else select_hot_key_rows(products, fact, PRODUCT.key)
    )


def cluster_fact(
    warehouse: Warehouse,
    columns: Sequence[str] = clustering.DEFAULT_COLUMNS,
    rows_per_file: int = clustering.ROWS_PER_FILE,
) -> DataFrame:
    """Write a copy of the gold fact table, partitioned by period and Z-ordered by ``columns``."""
    fact = warehouse.read(tables.GOLD_SALES)
    products = _select_broadcast_products(warehouse, fact)
    packing_steps = (
        [partial(step, products=products) for step in (abridged, unabridged)]
        if products
        else []
    )
    clustered = clustering.cluster_by_z_order(
        fact, PERIOD, columns, SALE_KEY, rows_per_file, *packing_steps
    )
    return warehouse.overwrite(tables.GOLD_SALES_CLUSTERED, clustered)
