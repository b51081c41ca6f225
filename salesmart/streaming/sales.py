"""Streaming jobs that maintain sales tables from bronze rows, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    session_window,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart import tables
from salesmart.columns import BUSINESS_KEY, SALE_KEY
from salesmart.functions.money import money_sum, round_total, total_sum
from salesmart.functions.periods import utc_date, utc_midnight, year_month
from salesmart.functions.sales import is_completed
from salesmart.operators.answers import INACTIVE_AFTER_DAYS
from salesmart.operators.cleaning import get_valid_rows
from salesmart.operators.facts import flag_sales, with_state
from salesmart.operators.upsert import BY_LOAD_TIME, get_latest_versions
from salesmart.plans.merge import fold_into, merge_into, stored_matches
from salesmart.plans.silver import quarantine_invalid
from salesmart.sources.storage import materialize
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import deduplicate_stream, start_job


def _batch(batch_id: int) -> str:
    return f"stream-{batch_id:09d}"


def start_sales_dedup(
    warehouse: Warehouse,
    bronze: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each sale, flagged against the standardised dimensions."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            tables.LIVE_SALES, flag_sales(batch_df, sellers, products), _batch(batch_id)
        )

    sales = deduplicate_stream(get_valid_rows(bronze).drop("loaded_at"), SALE_KEY)
    return start_job(warehouse, "sales_dedup", sales, write_batch, every=every)


def start_quarantine(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the invalid rows of the stream to the quarantine table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_invalid(warehouse, batch_df, batch=_batch(batch_id))

    return start_job(warehouse, "quarantine", bronze, write_batch, every=every)


def start_order_line_upsert(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order line by load time, ignoring stale late arrivals."""

    def select_latest(versions: DataFrame) -> DataFrame:
        latest = get_latest_versions(versions, BY_LOAD_TIME).drop("versions")
        return latest.withColumn("load_month", year_month(utc_date(col("loaded_at"))))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        fold_into(
            warehouse, tables.LIVE_ORDER_LINES, batch_df, BUSINESS_KEY, select_latest
        )

    return start_job(
        warehouse, "order_line_upsert", get_valid_rows(bronze), write_batch, every=every
    )


def start_revenue_by_state(
    warehouse: Warehouse,
    bronze: DataFrame,
    sellers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate completed revenue by sale month and state. ``sellers`` must have one row per ID.

    Each batch adds its new sales to the unrounded totals written by the previous batch, so the
    cost per batch does not grow with history and replays are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(
            "seller_id", year_month(col("sale_date")).alias("year_month")
        ).agg(
            count("*").alias("total_orders"), money_sum("amount").alias("total_revenue")
        )
        previous_totals = warehouse.read_batches(
            tables.LIVE_TOTALS, [_batch(batch_id - 1)] if batch_id else []
        )
        totals = (
            previous_totals.unionByName(
                with_state(batch_totals, sellers).drop("seller_id")
            )
            .groupBy("year_month", "state")
            .agg(
                F.sum("total_orders").alias("total_orders"),
                total_sum(col("total_revenue")).alias("total_revenue"),
            )
        )
        exact_totals = warehouse.append(tables.LIVE_TOTALS, totals, _batch(batch_id))
        rounded_totals = exact_totals.withColumn(
            "total_revenue", round_total(col("total_revenue"))
        )
        warehouse.overwrite(tables.LIVE_REVENUE, rounded_totals)

    completed = (
        get_valid_rows(bronze).filter(is_completed()).select(*SALE_KEY).drop("status")
    )
    sales = deduplicate_stream(completed, completed.columns)
    return start_job(warehouse, "revenue_by_state", sales, write_batch, every=every)


def start_seller_sessionization(
    warehouse: Warehouse,
    bronze: DataFrame,
    max_gap_days: int = INACTIVE_AFTER_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each seller's completed sale dates. A late-arriving date can merge two sessions.

    Each batch recomputes sessions only for sellers with a new sale date. Sessions are stored with
    their ``days``, so replaying a batch does not double-count them.
    """
    table = tables.LIVE_SELLER_SPELLS
    # The extra hour makes a gap of exactly max_gap_days fall inside the session.
    window = session_window(
        utc_midnight(col("sale_date")), f"{max_gap_days * 24 + 1} hours"
    )

    def sessionize(sale_days: DataFrame) -> DataFrame:
        sessions = sale_days.groupBy("seller_id", window).agg(
            collect_set("sale_date").alias("days")
        )
        return sessions.select(
            "seller_id",
            array_min("days").alias("first_sale"),
            array_max("days").alias("last_sale"),
            size("days").cast("bigint").alias("sale_days"),
            "days",
        )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not warehouse.has(table):
            warehouse.overwrite(table, sessionize(batch_df))
            return
        batch_df = materialize(batch_df)
        existing_sessions = stored_matches(
            warehouse, table, batch_df.select("seller_id").distinct()
        )
        all_days = batch_df.union(
            existing_sessions.select("seller_id", explode("days"))
        )
        merge_into(warehouse, table, materialize(sessionize(all_days)), ["seller_id"])

    sale_days = (
        get_valid_rows(bronze).filter(is_completed()).select("seller_id", "sale_date")
    )
    new_days = deduplicate_stream(sale_days, sale_days.columns)
    return start_job(warehouse, "seller_spells", new_days, write_batch, every=every)
