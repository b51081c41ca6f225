"""Streaming jobs that monitor daily load volume and confirm loads against the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from salesmart import tables
from salesmart.functions.money import percentage
from salesmart.functions.parsing import parse_utc_time
from salesmart.functions.periods import utc_date, year_month
from salesmart.functions.sales import is_cancelled, is_late_arriving
from salesmart.operators.cleaning import is_valid, cast_bronze_rows
from salesmart.operators.quality import MAX_CANCEL_PCT, MIN_ROWS
from salesmart.plans.merge import fold_into
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import deduplicate_within_arrow_batches, start_job

CONFIRM_WITHIN_MINUTES = 10
WATERMARK_DELAY = "1 day"

_LOAD_KEY = ["source_file", "loaded_at"]


def start_ingest_monitor(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    min_rows: int = MIN_ROWS,
    max_cancel_pct: float = MAX_CANCEL_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Track volume and quality per UTC load day, flagging days that would fail the quality gate."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.rewrite(tables.LIVE_INGEST_MONITOR, batch_df.hint("rebalance"))

    valid = col("valid")
    cancel_pct = percentage(count_if(valid & is_cancelled()), count_if(valid))
    low_volume = count_if(valid) < min_rows
    high_cancel_rate = zeroifnull(cancel_pct) > max_cancel_pct
    daily_metrics_df = (
        cast_bronze_rows(bronze_df)
        .withColumn("valid", is_valid())
        .groupBy(utc_date(col("loaded_at")).alias("load_day"))
        .agg(
            count("*").alias("bronze_rows"),
            count_if(~valid).alias("rejected_rows"),
            count_if(valid & is_late_arriving()).alias("late_rows"),
            cancel_pct.alias("cancel_pct"),
            (low_volume | high_cancel_rate).alias("alert"),
        )
    )
    return start_job(
        warehouse, "ingest_monitor", daily_metrics_df, write_batch, "complete", every
    )


def start_load_confirmation(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    ledger_df: DataFrame,
    within_minutes: int = CONFIRM_WITHIN_MINUTES,
    disorder: str = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Record each load with its earliest ledger entry in the next ``within_minutes``, or null.

    ``disorder`` is the watermark delay for both streams; the join evicts older rows. An outer
    join would delay the newest loads until later data advanced the watermark. Instead, each load
    is written immediately as unconfirmed and updated when a matching entry arrives.
    """

    def get_earliest_confirmations(df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy(*_LOAD_KEY).agg(
            F.min("confirmed_at").alias("confirmed_at")
        )
        return earliest_df.withColumn(
            "load_month", year_month(utc_date(col("loaded_at")))
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        fold_into(
            warehouse,
            tables.LIVE_LOADS,
            batch_df,
            _LOAD_KEY,
            get_earliest_confirmations,
        )

    loads_df = deduplicate_within_arrow_batches(
        bronze_df.select("_source_file", "_bronze_ts").toDF(*_LOAD_KEY), _LOAD_KEY
    )
    entries_df = ledger_df.select(
        "filename", parse_utc_time(col("processed_at")).alias("confirmed_at")
    )
    entries_df = deduplicate_within_arrow_batches(
        entries_df.dropna(), entries_df.columns
    )
    confirmed_df = _join_ledger_entries(
        loads_df.withWatermark("loaded_at", disorder).dropDuplicates(_LOAD_KEY),
        entries_df.withWatermark("confirmed_at", disorder),
        within_minutes,
    )
    updates_df = loads_df.unionByName(confirmed_df, allowMissingColumns=True)
    return start_job(
        warehouse, "load_confirmation", updates_df, upsert_batch, every=every
    )


def _join_ledger_entries(
    loads_df: DataFrame, entries_df: DataFrame, within_minutes: int
) -> DataFrame:
    """Join each load to its file's ledger entries written up to ``within_minutes`` later.

    A match falls in the load's time bucket or the next one. Adding the bucket to the join key
    reduces skew from repeatedly loaded files and limits comparisons to entries close in time.
    """

    def get_time_bucket(timestamp_column: str) -> Column:
        return floor(unix_seconds(timestamp_column) / (within_minutes * 60))

    deadline = col("loaded_at") + expr(f"INTERVAL {within_minutes:d} MINUTES")
    load_bucket = get_time_bucket("loaded_at")
    probe_df = loads_df.withColumn(
        "probed", explode(array(load_bucket, load_bucket + 1))
    )
    return probe_df.join(
        entries_df.withColumn("slot", get_time_bucket("confirmed_at")),
        (col("source_file") == col("filename"))
        & (col("probed") == col("slot"))
        & col("confirmed_at").between(col("loaded_at"), deadline),
    ).select(*_LOAD_KEY, "confirmed_at")
