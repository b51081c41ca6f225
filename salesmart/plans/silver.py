"""Silver layer jobs: full refresh, merges, register updates, quarantine and restore."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    zeroifnull,
)

from salesmart import tables
from salesmart.clock import make_batch_name, to_utc
from salesmart.columns import (
    BUSINESS_KEY,
    MERGED_IN_COLUMN,
    ORDER_KEY,
    PERIOD,
    SILVER_COLUMNS,
)
from salesmart.functions.sales import is_late_arriving
from salesmart.operators.cleaning import (
    KeepRule,
    clean_sales,
    invalid_rows,
    is_duplicate,
    get_valid_rows,
)
from salesmart.operators.dimensions import (
    PRODUCT,
    SELLER,
    DimensionSpec,
    find_changed_members,
    standardise_products,
    standardise_sellers,
    upsert_register_entries,
)
from salesmart.operators.facts import flag_sales, find_unregistered_ids
from salesmart.operators.joins import fits_broadcast, lookup_join, split_by_keys
from salesmart.operators.placement import TASK, Placement, place_sales
from salesmart.operators.upsert import (
    compute_content_digest,
    flag_superseded_sales,
    get_latest_merged_versions,
)
from salesmart.plans.merge import merge_into, replace_keys
from salesmart.plans.staleness import mark_downstream_stale
from salesmart.session import run_concurrently
from salesmart.sources.bronze import REPLACES_MARKER, BronzeLayer
from salesmart.sources.storage import materialize
from salesmart.sources.warehouse import (
    IncompleteTableError,
    Warehouse,
    balanced,
    build_partition_filter,
)

log = logging.getLogger(__name__)

DIMENSIONS = {SELLER: tables.SILVER_SELLERS, PRODUCT: tables.SILVER_PRODUCTS}

# Number of bronze rows per additional seller bucket in each period of the fact table.
ROWS_PER_SLICE = 8_000_000

# Bookmark keys: the last bronze load processed into silver, and the deduplication rule.
_LAST_CLEANED_LOAD = "last_cleaned_load"
_KEEP_RULE = "keep_rule"
# Bookmark key for the run and loads whose invalid rows an unfinished build already quarantined.
_QUARANTINED = "quarantined_loads"


@dataclass(frozen=True)
class SilverReport:
    """Row counts for a silver refresh. ``unregistered`` lists IDs missing from the registers."""

    input_rows: int
    rejected_rows: int
    duplicate_rows: int
    silver_rows: int
    late_rows: int
    unregistered: DataFrame


@dataclass(frozen=True)
class MergeReport:
    """Rejected, valid and upserted row counts for a merge, and the periods it changed."""

    rejected_rows: int
    valid_rows: int
    merged_rows: int
    periods: list[tuple]


def _build_seller_entries(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    entries = standardise_sellers(register)
    if not warehouse.batches(tables.SELLER_UPDATES):
        return entries
    return upsert_register_entries(
        entries, warehouse.read(tables.SELLER_UPDATES), SELLER
    )


def refresh_sellers(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Overwrite the silver seller dimension with the standardised register and stored updates."""
    return warehouse.overwrite(
        tables.SILVER_SELLERS, _build_seller_entries(warehouse, register)
    )


def refresh_products(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Overwrite the silver product dimension with the standardised register."""
    return warehouse.overwrite(tables.SILVER_PRODUCTS, standardise_products(register))


def _get_registered_ids(*registers: DataFrame) -> tuple[list[DataFrame], bool]:
    """Return each register's IDs, broadcast if small enough, and whether both are broadcast."""
    id_dfs = [entries.select(spec.key) for spec, entries in zip(DIMENSIONS, registers)]
    can_broadcast = run_concurrently(
        id_dfs[0].sparkSession, *(partial(fits_broadcast, df) for df in id_dfs)
    )
    return [
        broadcast(df) if fits else df for df, fits in zip(id_dfs, can_broadcast)
    ], all(can_broadcast)


def _to_silver_schema(flagged_sales: DataFrame, run_ts: datetime | None) -> DataFrame:
    return flagged_sales.select(*SILVER_COLUMNS, lit(to_utc(run_ts)).alias("silver_ts"))


def _count_and_plan_partitions(bronze: DataFrame) -> tuple[int, Placement | None]:
    row_count = bronze.count()
    # Joining the sales to merged corrections would discard the planned partitioning.
    return row_count, (
        None if MERGED_IN_COLUMN in bronze.columns else place_sales(bronze, row_count)
    )


def refresh_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    seller_register: DataFrame,
    product_register: DataFrame,
    run_ts: datetime | None = None,
    keep: KeepRule = "first_file",
) -> SilverReport:
    """Overwrite the silver fact table and both dimensions, cleaning bronze only once."""
    sellers, products, (input_count, partition_plan) = run_concurrently(
        warehouse.spark,
        lambda: refresh_sellers(warehouse, seller_register),
        lambda: refresh_products(warehouse, product_register),
        lambda: _count_and_plan_partitions(bronze),
    )
    registered_ids, preserves_partitioning = _get_registered_ids(sellers, products)
    if partition_plan and preserves_partitioning:
        partitioned_sales = partition_plan.deal(
            get_valid_rows(bronze).drop("loaded_at")
        )
        dedup_cols = {"copies": lit(1), "superseded": is_duplicate(keep, TASK)}
        prepared_sales = flag_sales(
            partitioned_sales.withColumns(dedup_cols), *registered_ids
        )
    else:
        flagged_sales = flag_sales(flag_superseded_sales(bronze, keep), *registered_ids)
        prepared_sales = balanced(
            tables.SILVER_SALES, flagged_sales, 1 + input_count // ROWS_PER_SLICE
        )
    # Collect metrics after the last shuffle so retried tasks are not double-counted.
    metrics = Observation()
    is_current = ~col("superseded")
    observed_sales = prepared_sales.observe(
        metrics,
        count_if(is_current).alias("sales"),
        F.sum("copies").alias("valid"),
        count_if(is_current & col("late_arriving")).alias("late"),
    )
    mark_downstream_stale(warehouse, tables.SILVER_SALES, None)
    fact = warehouse.overwrite(
        tables.SILVER_SALES,
        _to_silver_schema(observed_sales.filter(is_current), run_ts),
    )
    unregistered = warehouse.overwrite(
        tables.UNREGISTERED_IDS, find_unregistered_ids(fact)
    )

    sales_count, valid_count, late_count = (
        metrics.get[name] or 0 for name in ("sales", "valid", "late")
    )
    counts = (
        input_count,
        input_count - valid_count,
        valid_count - sales_count,
        sales_count,
        late_count,
    )
    log.info(
        "Silver: %d rows in, %d rejected, %d duplicates, %d sales, %d late.", *counts
    )
    log.info(
        "Unregistered ids are listed in %s.", warehouse.path(tables.UNREGISTERED_IDS)
    )
    return SilverReport(*counts, unregistered)


def keep_rule(warehouse: Warehouse) -> KeepRule:
    """Return the warehouse's deduplication rule for sales."""
    return warehouse.bookmark(_KEEP_RULE) or "first_file"


def last_cleaned_load(warehouse: Warehouse) -> str:
    """Return the last bronze load processed into silver; empty if built from another source."""
    load = warehouse.bookmark(_LAST_CLEANED_LOAD)
    if load and load not in BronzeLayer(warehouse).loads():
        raise IncompleteTableError(
            "Bronze was reset since silver was built; do a full run."
        )
    return load


def rebuild_silver(
    warehouse: Warehouse,
    seller_register: DataFrame,
    product_register: DataFrame,
    run_ts: datetime | None = None,
    keep: KeepRule | None = None,
) -> SilverReport:
    """Rebuild silver from the warehouse's bronze table and quarantine invalid rows.

    Merged corrections and stored seller updates are preserved, as is the deduplication rule unless
    ``keep`` overrides it. A retry reuses the rows quarantined by a failed attempt with the same
    run timestamp and loads.
    """
    bronze = BronzeLayer(warehouse)
    keep = keep or keep_rule(warehouse)
    loads, run_ts = bronze.loads(), to_utc(run_ts)
    rows = bronze.stored_rows(loads)

    def quarantine_once() -> None:
        batch = make_batch_name(run_ts)
        build_id = " ".join([batch, *loads])
        batch_exists = batch in warehouse.batches(tables.QUARANTINE)
        if not batch_exists or warehouse.bookmark(_QUARANTINED) != build_id:
            quarantine_invalid(warehouse, rows, run_ts, batch)
            warehouse.set_bookmark(_QUARANTINED, build_id)

    report, _ = run_concurrently(
        warehouse.spark,
        partial(
            refresh_silver,
            warehouse,
            rows,
            seller_register,
            product_register,
            run_ts,
            keep,
        ),
        quarantine_once,
    )
    warehouse.set_bookmark(_QUARANTINED, "")
    warehouse.set_bookmark(_KEEP_RULE, keep)
    warehouse.set_bookmark(_LAST_CLEANED_LOAD, max(loads, default=""))
    return report


def _add_registration_flags(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    return materialize(flag_sales(sales, *map(warehouse.read, DIMENSIONS.values())))


def merge_batch(
    warehouse: Warehouse, batch: DataFrame, run_ts: datetime | None = None
) -> MergeReport:
    """Idempotently append a batch to the bronze table and merge it into silver."""
    bronze = BronzeLayer(warehouse)
    marker = f"_DIGEST_{compute_content_digest(batch)}"
    if not bronze.loads(marker):
        bronze.merge_from(bronze.next_load())
        bronze.add_table(batch, to_utc(run_ts), marker)
    return merge_loads(warehouse, run_ts, since=bronze.loads(marker)[0])


def merge_loads(
    warehouse: Warehouse, run_ts: datetime | None = None, since: str | None = None
) -> MergeReport:
    """Merge pending loads, and any loads from ``since`` onwards, into the silver fact table.

    The latest valid version of an order line (keyed by order, product and seller) replaces all
    stored versions, so reprocessing creates no duplicates. After a warehouse's first merge, all
    later loads are upserted too, including during rebuilds. Invalid rows are quarantined.
    """
    bronze = BronzeLayer(warehouse)
    watermark = last_cleaned_load(warehouse)
    pending_loads = [
        load
        for load in bronze.loads()
        if (watermark and load > watermark) or (since and load >= since)
    ]
    reloads = [load for load in bronze.loads(REPLACES_MARKER) if load in pending_loads]
    upsert_loads = [load for load in pending_loads if load not in reloads]

    def quarantine_new_loads() -> int:
        new_loads = [load for load in pending_loads if load > watermark]
        if not new_loads:
            return 0
        rows = bronze.stored_rows(new_loads)
        return sum(
            quarantine_invalid(warehouse, rows, run_ts, f"load-{new_loads[0]}")[
                1
            ].values()
        )

    rejected_count, (valid_count, merged_count, periods) = run_concurrently(
        warehouse.spark,
        quarantine_new_loads,
        partial(_merge_versions, warehouse, upsert_loads, run_ts),
    )
    if reloads:
        periods = sorted(
            {*periods, *_reprocess_reloaded_orders(warehouse, reloads, run_ts)}
        )
    warehouse.set_bookmark(_LAST_CLEANED_LOAD, max([watermark, *pending_loads]))
    log.info(
        "Silver: %d valid rows merged as %d order lines; changed %s.",
        valid_count,
        merged_count,
        periods,
    )
    return MergeReport(rejected_count, valid_count, merged_count, periods)


def _merge_versions(
    warehouse: Warehouse, loads: list[str], run_ts: datetime | None
) -> tuple[int, int, list[tuple]]:
    if not loads:
        return 0, 0, []
    bronze = BronzeLayer(warehouse)
    bronze.merge_from(loads[0])
    updates = _add_registration_flags(
        warehouse, get_latest_merged_versions(bronze.stored_rows(loads))
    )

    def update_unregistered_ids() -> None:
        warehouse.recover(tables.UNREGISTERED_IDS)
        ids = warehouse.read(tables.UNREGISTERED_IDS).union(
            find_unregistered_ids(updates)
        )
        warehouse.rewrite(tables.UNREGISTERED_IDS, ids.distinct())

    rows = _to_silver_schema(updates, run_ts)
    counts, periods, _ = run_concurrently(
        warehouse.spark,
        updates.agg(zeroifnull(F.sum("versions")), count("*")).first,
        partial(merge_into, warehouse, tables.SILVER_SALES, rows, BUSINESS_KEY),
        update_unregistered_ids,
    )
    return *counts, periods


def _reprocess_reloaded_orders(
    warehouse: Warehouse, reloads: list[str], run_ts: datetime | None
) -> list[tuple]:
    """Recompute orders in the old or new versions of reloaded files, using all bronze loads."""
    bronze = BronzeLayer(warehouse)
    warehouse.recover(tables.SILVER_SALES)
    ledger_entries = warehouse.read_batches(tables.INGEST_LEDGER, reloads)
    file_names = ledger_entries.select(col("filename").alias("source_file"))
    existing_sales = lookup_join(
        warehouse.read(tables.SILVER_SALES), file_names, "source_file", "left_semi"
    )
    reloaded_keys = bronze.stored_rows(reloads).select("_seller_id", "order_id")
    order_keys = materialize(
        reloaded_keys.union(existing_sales.select(*ORDER_KEY)).distinct()
    )

    candidates, _ = split_by_keys(bronze.rows(), order_keys)
    rows = lookup_join(candidates, order_keys, order_keys.columns, "left_semi")
    sales = flag_superseded_sales(materialize(rows), keep_rule(warehouse)).filter(
        "NOT superseded"
    )
    replacement_rows = _to_silver_schema(
        _add_registration_flags(warehouse, sales), run_ts
    )
    periods = replace_keys(
        warehouse, tables.SILVER_SALES, order_keys.toDF(*ORDER_KEY), replacement_rows
    )
    _refresh_unregistered_ids(warehouse)
    return periods


def _refresh_unregistered_ids(warehouse: Warehouse) -> None:
    fact = warehouse.read(tables.SILVER_SALES)
    warehouse.rewrite(tables.UNREGISTERED_IDS, find_unregistered_ids(fact))


def refresh_registers(
    warehouse: Warehouse, seller_register: DataFrame, product_register: DataFrame
) -> list[tuple]:
    """Apply the current registers to the silver tables and return the affected periods.

    Those periods are marked stale for gold, but rewritten in silver only if a registration flag
    changed. Dimensions are written last so a retry after a failure detects the same changes.
    """
    spark = warehouse.spark
    fact_table = tables.SILVER_SALES
    for table in (fact_table, *DIMENSIONS.values()):
        warehouse.recover(table)
    sales = warehouse.read(fact_table)
    registers = run_concurrently(
        spark,
        lambda: materialize(_build_seller_entries(warehouse, seller_register)),
        lambda: materialize(standardise_products(product_register)),
    )

    def find_affected_sales(spec: DimensionSpec, entries: DataFrame) -> DataFrame:
        changes = materialize(
            find_changed_members(warehouse.read(DIMENSIONS[spec]), entries, spec)
        )
        changes = broadcast(changes) if fits_broadcast(changes) else changes
        return sales.select(*PERIOD, spec.key).join(changes, spec.key).drop(spec.key)

    by_seller, by_product = run_concurrently(
        spark,
        *(partial(find_affected_sales, *args) for args in zip(DIMENSIONS, registers)),
    )
    period_changes = (
        by_seller.union(by_product).groupBy(*PERIOD).agg(bool_or("flag_changes"))
    )
    periods = {
        (year, month): flag_changed
        for year, month, flag_changed in period_changes.collect()
    }

    mark_downstream_stale(warehouse, fact_table, periods)
    if periods_to_rewrite := [
        period for period, flag_changed in periods.items() if flag_changed
    ]:
        rows = sales.filter(
            build_partition_filter(fact_table, periods_to_rewrite)
        ).drop(SELLER.flag, PRODUCT.flag)
        registered_ids, preserves_partitioning = _get_registered_ids(*registers)
        rows = flag_sales(rows, *registered_ids)
        warehouse.rewrite(
            fact_table,
            rows if preserves_partitioning else balanced(fact_table, rows),
            periods_to_rewrite,
        )
        _refresh_unregistered_ids(warehouse)
    for table, entries in zip(DIMENSIONS.values(), registers):
        warehouse.rewrite(table, entries)
    return sorted(periods)


def quarantine_invalid(
    warehouse: Warehouse,
    bronze: DataFrame,
    run_ts: datetime | None = None,
    batch: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Append invalid rows to the quarantine table; return them with counts by rejection reason."""
    run_ts = to_utc(run_ts)
    rejected_rows = (
        invalid_rows(bronze).withColumn("run_ts", lit(run_ts)).hint("rebalance")
    )
    quarantined_rows = warehouse.append(
        tables.QUARANTINE, rejected_rows, batch or make_batch_name(run_ts)
    )
    counts_by_reason = dict(quarantined_rows.groupBy("reason").count().collect())
    log.info("Quarantined rows per reason: %s", counts_by_reason)
    return quarantined_rows, counts_by_reason


def restore_silver(
    warehouse: Warehouse, bronze: DataFrame, as_of: datetime
) -> DataFrame:
    """Write a point-in-time snapshot of sales loaded before ``as_of`` to a separate table."""
    sales = clean_sales(bronze.filter(col("_bronze_ts") < to_utc(as_of)))
    snapshot = sales.drop("copies").withColumn("late_arriving", is_late_arriving())
    table = tables.SILVER_SALES_AS_OF
    return warehouse.overwrite(table, balanced(table, snapshot))
