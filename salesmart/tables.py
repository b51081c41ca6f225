"""Warehouse table definitions."""

from dataclasses import dataclass

from salesmart.columns import MERGED_IN_COLUMN, PERIOD, SALE_COLUMNS
from salesmart.functions.money import TOTAL_TYPE


@dataclass(frozen=True)
class Table:
    """A warehouse table stored as a directory of Parquet files.

    Set ``schema`` if the table must be readable when empty; otherwise it is inferred from the
    files. An ``appended`` table is append-only: it is written in named batches, never overwritten.
    Sorting each partition's files by ``sort_by`` improves compression and speeds up lookups.
    """

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    appended: bool = False


_RAW_SALE_SCHEMA = ", ".join(f"{name} string" for name in SALE_COLUMNS)
_SALE_SCHEMA = (
    "order_id string, seller_id bigint, product_id bigint, sale_date date, quantity int, "
    "amount double, discount double, status string, source_file string"
)
_PERIOD_SCHEMA = "ref_year int, ref_month int"
_FLAGS_SCHEMA = (
    "seller_registered boolean, product_registered boolean, late_arriving boolean"
)
_SILVER_SCHEMA = f"{_SALE_SCHEMA}, {_FLAGS_SCHEMA}, silver_ts timestamp"
_GOLD_SCHEMA = (
    f"{_SILVER_SCHEMA}, state string, product_name string, category string, net_amount double, "
    "year_month string, gold_ts timestamp"
)

# Bronze. Read the first two tables through ``BronzeLayer``, which tracks the valid batches.
BRONZE_SALES = Table(
    "bronze_sales",
    f"{_RAW_SALE_SCHEMA}, _seller_id bigint, _ref_year int, _ref_month int, _source_file string, "
    f"_bronze_ts timestamp, {MERGED_IN_COLUMN} int",
    appended=True,
)
INGEST_LEDGER = Table(
    "ingest_ledger",
    f"filename string, seller_id bigint, {_PERIOD_SCHEMA}, row_count bigint, processed_at string, "
    "file_size bigint, modified_at timestamp, extra_columns array<string>",
    appended=True,
)
ROUTED_FILES = Table(
    "routed_files",
    "filename string, file_size bigint, modified_at timestamp, outcome string",
    appended=True,
)
REJECTED_FILES = Table(
    "rejected_files",
    "filename string, rejection_reason string, rejected_at string",
    appended=True,
)
BRONZE_REPAIRED = Table(
    "bronze_sales_repaired", partition_by=("_ref_year", "_ref_month")
)
BRONZE_REMOVED = Table("bronze_removed_rows", appended=True)
SELLER_UPDATES = Table(
    "seller_updates",
    "seller_id bigint, seller_name string, state string, received_at timestamp",
    appended=True,
)

# Silver
SILVER_SALES = Table(
    "silver_fact_sales", f"{_SILVER_SCHEMA}, {_PERIOD_SCHEMA}", PERIOD, ("seller_id",)
)
SILVER_SALES_AS_OF = Table(
    "silver_fact_sales_as_of",
    f"{_SALE_SCHEMA}, late_arriving boolean, {_PERIOD_SCHEMA}",
    PERIOD,
)
SILVER_SELLERS = Table("silver_dim_sellers")
SILVER_PRODUCTS = Table("silver_dim_products")
UNREGISTERED_IDS = Table("silver_unregistered_ids", "kind string, member_id bigint")
QUARANTINE = Table(
    "sales_quarantine",
    f"{_RAW_SALE_SCHEMA}, seller_id bigint, source_file string, reason string, run_ts timestamp",
    appended=True,
)

# Gold
GOLD_SALES = Table(
    "gold_fact_sales", f"{_GOLD_SCHEMA}, {_PERIOD_SCHEMA}", PERIOD, ("seller_id",)
)
GOLD_SALES_CLUSTERED = Table("gold_fact_sales_clustered", GOLD_SALES.schema, PERIOD)
GOLD_DATES = Table("gold_dim_date")
GOLD_SELLERS = Table("gold_dim_seller")
GOLD_PRODUCTS = Table("gold_dim_product")
SELLER_HISTORY = Table("gold_dim_seller_history")
_TOTALS_SCHEMA = f"status string, total {TOTAL_TYPE}, sale_rows bigint, quantity bigint, sale_date date"
SELLER_TOTALS = Table(
    "totals_by_seller", f"seller_id bigint, {_TOTALS_SCHEMA}, {_PERIOD_SCHEMA}", PERIOD
)
PRODUCT_TOTALS = Table(
    "totals_by_product",
    f"product_id bigint, {_TOTALS_SCHEMA}, {_PERIOD_SCHEMA}",
    PERIOD,
)
MONTHLY_REVENUE = Table("gold_agg_monthly_revenue")
TOP_PRODUCTS_BY_REVENUE = Table("gold_top5_products_revenue")
TOP_PRODUCTS_BY_QUANTITY = Table("gold_top5_products_qty")
TOP_SELLERS = Table("gold_top5_sellers")
REVENUE_BY_STATE = Table("gold_revenue_by_state")
INACTIVE_SELLERS = Table("gold_inactive_sellers")
SELLER_MOM = Table("gold_seller_mom")
CONSECUTIVE_DROPS = Table("gold_consecutive_drops")
PERIOD_SKETCHES = Table("gold_period_sketches")

# Monitoring
QUALITY_LOG = Table(
    "quality_log",
    "check_name string, metric string, result double, comparison string, threshold double, "
    "status string, aborts boolean, run_ts timestamp",
    appended=True,
)
RUN_METRICS = Table(
    "run_metrics",
    "total_records bigint, distinct_sellers bigint, distinct_products bigint, "
    "earliest_sale date, latest_sale date, total_revenue double, avg_ticket double, "
    "cancel_pct double, run_ts timestamp",
    appended=True,
)
STAGE_METRICS = Table(
    "stage_metrics",
    "stage string, count_in bigint, count_out bigint, removed bigint, removed_pct double, "
    "seconds double, run_ts timestamp",
    appended=True,
)
STAGE_ATTEMPTS = Table(
    "stage_attempts",
    "stage string, attempt int, outcome string, error string, seconds double, run_ts timestamp",
    appended=True,
)

# Maintained by the streaming jobs
LIVE_SALES = Table(
    "live_silver_sales",
    f"{_SALE_SCHEMA}, {_FLAGS_SCHEMA}, {_PERIOD_SCHEMA}",
    appended=True,
)
LIVE_ORDER_LINES = Table(
    "live_order_lines",
    f"{_SALE_SCHEMA}, loaded_at timestamp, load_month string",
    ("load_month",),
)
LIVE_LOADS = Table(
    "live_load_confirmations",
    "source_file string, loaded_at timestamp, confirmed_at timestamp, load_month string",
    ("load_month",),
)
LIVE_REVENUE = Table(
    "live_revenue_by_state",
    "year_month string, state string, total_orders bigint, total_revenue double",
)
LIVE_TOTALS = Table(
    "live_revenue_totals",
    f"year_month string, state string, total_orders bigint, total_revenue {TOTAL_TYPE}",
    appended=True,
)
LIVE_INGEST_MONITOR = Table(
    "live_ingest_monitor",
    "load_day date, bronze_rows bigint, rejected_rows bigint, late_rows bigint, "
    "cancel_pct double, alert boolean",
)
LIVE_SELLER_SPELLS = Table(
    "live_seller_spells",
    "seller_id bigint, first_sale date, last_sale date, sale_days bigint, days array<date>",
    sort_by=("seller_id",),
)
