"""Load audits: bronze-to-ledger reconciliation, rejected files, delivery gaps and volumes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    last_day,
    lead,
    lit,
    make_date,
    median,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    unix_micros,
    when,
)

from salesmart.columns import PERIOD
from salesmart.functions.parsing import parse_utc_time
from salesmart.functions.periods import period_columns, period_index, utc_date
from salesmart.operators.joins import lookup_join

VOLUME_ALERT_FACTOR = 3.0
VOLUME_LOOKBACK = 6
MIN_VOLUME_HISTORY = 3
DUE_WITHIN_DAYS = 10


def profile_bronze(bronze: DataFrame) -> DataFrame:
    """Count bronze rows per seller and file month."""
    grouped = bronze.groupBy("_seller_id", "_ref_year", "_ref_month")
    return grouped.agg(count("*").alias("total_rows"))


def reconcile_ledger(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return a ``verdict`` on whether each file in bronze or the ledger was loaded exactly once."""
    bronze_counts = bronze.groupBy(col("_source_file").alias("filename")).agg(
        count("*").alias("bronze_rows"), count_distinct("_bronze_ts").alias("loads")
    )
    ledger_counts = ledger.groupBy("filename").agg(
        count("*").alias("ledger_entries"), F.max("row_count").alias("ledger_rows")
    )
    verdict = (
        when(col("ledger_entries") == 0, "not_in_ledger")
        .when(col("loads") > 1, "loaded_twice")
        .when(col("bronze_rows") != col("ledger_rows"), "count_mismatch")
        .when(col("ledger_entries") > 1, "recorded_twice")
        .otherwise("ok")
    )
    return (
        bronze_counts.join(ledger_counts, "filename", "full")
        .fillna(0, ["bronze_rows", "loads", "ledger_entries"])
        .withColumn("verdict", verdict)
    )


def count_rows_per_load(bronze: DataFrame) -> DataFrame:
    """Count rows per source file, load timestamp and period."""
    grouped = bronze.groupBy("_source_file", "_bronze_ts", "_ref_year", "_ref_month")
    return grouped.agg(count("*").alias("rows"))


def find_reloaded_files(load_counts: DataFrame) -> DataFrame:
    """Return the files loaded more than once, with their first load timestamp."""
    return (
        load_counts.groupBy("_source_file")
        .agg(
            F.min("_bronze_ts").alias("_first_load"),
            F.max("_bronze_ts").alias("_last_load"),
        )
        .filter(col("_first_load") < col("_last_load"))
        .drop("_last_load")
    )


def _is_duplicate_load() -> Column:
    return col("_first_load").isNotNull() & (col("_bronze_ts") > col("_first_load"))


def split_duplicate_loads(
    bronze: DataFrame, reloaded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into rows from each file's first load and rows from its duplicate loads."""
    joined = lookup_join(bronze, reloaded, "_source_file")
    return (
        joined.filter(~_is_duplicate_load()).drop("_first_load"),
        joined.filter(_is_duplicate_load()).drop("_first_load"),
    )


def repairs_by_period(load_counts: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Count rows, source files and files with duplicate loads per period."""
    file_stats = (
        lookup_join(load_counts, reloaded, "_source_file")
        .groupBy("_ref_year", "_ref_month", "_source_file")
        .agg(
            F.sum("rows").alias("rows"), bool_or(_is_duplicate_load()).alias("repaired")
        )
    )
    return file_stats.groupBy("_ref_year", "_ref_month").agg(
        F.sum("rows").alias("rows_before"),
        count("*").alias("source_files"),
        count_if("repaired").alias("repaired_files"),
    )


def rejection_backlog(rejected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per rejected file; ``recovered_at`` is null until a later load succeeds."""
    rejections = rejected.select(
        substring_index("filename", "/", -1).alias("file_name"),
        parse_utc_time(col("rejected_at")).alias("at"),
        "rejection_reason",
    )
    latest_first = struct((-unix_micros("at")).alias("age"), "rejection_reason")
    files = (
        rejections.dropna(subset="at")
        .distinct()
        .groupBy("file_name")
        .agg(
            count("*").alias("rejections"),
            F.min("at").alias("first_rejected"),
            F.max("at").alias("last_rejected"),
            F.min(latest_first)["rejection_reason"].alias("last_reason"),
        )
    )
    loads = ledger.select(col("filename").alias("file_name"), "processed_at").distinct()
    loaded_at = parse_utc_time(col("processed_at"))
    recovered = (
        lookup_join(
            loads, files.select("file_name", "last_rejected"), "file_name", "inner"
        )
        .filter(loaded_at > col("last_rejected"))
        .groupBy("file_name")
        .agg(F.min(loaded_at).alias("recovered_at"))
    )
    return files.join(recovered, "file_name", "left")


def find_missing_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the months with no file between each seller's first and last delivery."""
    month = col("month")
    next_delivery_month = lead(month).over(
        Window.partitionBy("seller_id").orderBy(month)
    )
    gaps = (
        ledger.select("seller_id", period_index().alias("month"))
        .distinct()
        .withColumn("gap_months", (next_delivery_month - month - 1).cast("int"))
        .filter(col("gap_months") > 0)
    )
    return gaps.withColumn(
        "missed", explode(sequence(month + 1, month + col("gap_months")))
    ).select("seller_id", *period_columns(col("missed")), "gap_months")


def delivery_lag(
    ledger: DataFrame, due_within_days: int = DUE_WITHIN_DAYS
) -> DataFrame:
    """Summarise delivery lag (days from month end to first load) and overdue files per file month.

    Files with no parseable load timestamp are excluded.
    """
    period_cols = [col(name).cast("int") for name in PERIOD]
    first_loaded_at = F.min(parse_utc_time(col("processed_at")))
    lag_days = datediff(utc_date(first_loaded_at), last_day(make_date(*PERIOD, lit(1))))
    file_lags = (
        ledger.select(*period_cols, "filename", "row_count", "processed_at")
        .groupBy(*PERIOD, "filename")
        .agg(lag_days.alias("days"), F.max("row_count").alias("rows"))
        .dropna(subset="days")
    )
    is_overdue = col("days") > due_within_days
    # The exact median keeps one counter per distinct value, which is safe for low-cardinality days.
    return file_lags.groupBy(*PERIOD).agg(
        count("*").alias("files"),
        median("days").alias("median_days"),
        F.max("days").alias("longest_days"),
        count_if(is_overdue).alias("overdue_files"),
        F.sum(when(is_overdue, col("rows")).otherwise(0)).alias("overdue_rows"),
    )


def detect_volume_anomalies(
    ledger: DataFrame, factor: float = VOLUME_ALERT_FACTOR
) -> DataFrame:
    """Find seller months with row counts over ``factor`` times above or below the recent median."""
    volumes = (
        ledger.groupBy("seller_id", *PERIOD, "filename")
        .agg(F.max("row_count").alias("rows"))
        .groupBy("seller_id", *PERIOD)
        .agg(F.sum("rows").alias("volume"))
    )
    window = (
        Window.partitionBy("seller_id")
        .orderBy(*PERIOD)
        .rowsBetween(-VOLUME_LOOKBACK, -1)
    )
    history_size = size("history")
    low, high = (
        get("history", shiftright(n, 1)) for n in (history_size - 1, history_size)
    )
    volume = col("volume")
    baseline = col("usual_volume")
    alert = when(volume > baseline * factor, "surge").when(
        volume * factor < baseline, "slump"
    )
    return (
        volumes.withColumn("history", sort_array(collect_list("volume").over(window)))
        .filter(history_size >= MIN_VOLUME_HISTORY)
        .select(
            "seller_id",
            *(col(name).cast("int") for name in PERIOD),
            "volume",
            ((low + high) / 2).alias("usual_volume"),
        )
        .withColumn("alert", alert)
        .dropna(subset="alert")
    )
