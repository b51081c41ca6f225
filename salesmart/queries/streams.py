"""Streaming jobs that run until all available input in the data directory is processed.

When rerun with the same ``warehouse_dir``, a job resumes from its checkpoint and reads only
the files added to its input tables since the last run. Each job returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.columns import BUSINESS_KEY, SALE_KEY
from salesmart.queries import inputs
from salesmart.session import SMALL_SPLITS, default_settings
from salesmart.sources.extracts import stream_tables
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import loads, sales
from salesmart.streaming.runner import await_jobs

# Process a backlog in bounded micro-batches so that a failure replays only the last batch.
FILES_PER_BATCH = 2_000


def _read_bronze_stream(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return stream_tables(
        spark, data_dir, "bronze_sales", *more, files_per_batch=FILES_PER_BATCH
    )


def stream_sales_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate sales, add registration flags, and quarantine invalid rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = _read_bronze_stream(spark, data_dir)
    registers = inputs.read_seller_entries(
        spark, data_dir
    ), inputs.read_product_entries(spark, data_dir)
    await_jobs(
        sales.start_sales_dedup(warehouse, bronze, *registers),
        sales.start_quarantine(warehouse, bronze),
    )
    return warehouse.read(tables.LIVE_SALES).select(
        *SALE_KEY, "seller_registered", "product_registered", "discount", "source_file"
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each order line from bronze loads and their corrections."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = _read_bronze_stream(spark, data_dir, "bronze_increment")
    # A file stream plans each batch's input splits using the caller's session config at that time.
    with default_settings(spark, SMALL_SPLITS):
        await_jobs(sales.start_order_line_upsert(warehouse, bronze))
    value_columns = [
        "sale_date",
        "quantity",
        "amount",
        "discount",
        "status",
        "source_file",
        "loaded_at",
    ]
    return warehouse.read(tables.LIVE_ORDER_LINES).select(*BUSINESS_KEY, *value_columns)


def stream_revenue_by_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate completed revenue by sale month and state, handling late and duplicate rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = _read_bronze_stream(spark, data_dir)
    await_jobs(
        sales.start_revenue_by_state(warehouse, bronze, inputs.sellers(spark, data_dir))
    )
    return warehouse.read(tables.LIVE_REVENUE)


def stream_seller_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group each seller's activity into sessions, split by gaps of more than 30 days."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_jobs(
        sales.start_seller_sessionization(
            warehouse, _read_bronze_stream(spark, data_dir)
        )
    )
    return warehouse.read(tables.LIVE_SELLER_SPELLS).drop("days")


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track daily ingestion volume and quality, with alerts on volume and cancellations."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_jobs(
        loads.start_ingest_monitor(warehouse, _read_bronze_stream(spark, data_dir))
    )
    return warehouse.read(tables.LIVE_INGEST_MONITOR)


def stream_load_confirmation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    disorder: str = loads.WATERMARK_DELAY,
) -> DataFrame:
    """Left-join each load to the ledger entry that recorded it within ten minutes.

    ``disorder`` is the watermark delay. Rows arriving later are not matched and trigger a warning.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    # Backlog files may not be in event-time order, so process them in a single micro-batch.
    bronze = stream_tables(spark, data_dir, "bronze_sales")
    ledger = stream_tables(spark, data_dir, "ingest_ledger")
    await_jobs(
        loads.start_load_confirmation(warehouse, bronze, ledger, disorder=disorder)
    )
    return warehouse.read(tables.LIVE_LOADS).drop("load_month")
