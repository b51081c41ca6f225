"""Order line version resolution, upserts and merge change classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from salesmart.columns import BUSINESS_KEY, MERGED_IN_COLUMN, PERIOD
from salesmart.functions.money import as_total, round_total
from salesmart.functions.sales import completed_revenue, is_completed
from salesmart.operators.cleaning import (
    KeepRule,
    clean_sales,
    is_valid,
    cast_bronze_rows,
)
from salesmart.operators.joins import lookup_join, split_by_keys
from salesmart.sources.storage import materialize

# A version's value columns, in tie-breaking order for equally recent versions.
VERSION_VALUE_COLUMNS = ("sale_date", "status", "amount", "quantity", "discount")

# Recency sort keys: within one batch of files, and across loads.
BY_PERIOD = (*PERIOD, "source_file")
BY_LOAD_TIME = ("loaded_at", "source_file")


def compute_content_digest(batch: DataFrame) -> str:
    """Compute a deterministic digest of the batch's contents, independent of row order."""
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast("decimal(28,0)")
    row_count, hash_sum = batch.agg(count("*"), zeroifnull(F.sum(row_hash))).first()
    return f"{row_count}-{int(hash_sum) % 2**64:016x}"


def get_latest_versions(
    valid_sales: DataFrame, order_by: Sequence[str] = BY_PERIOD
) -> DataFrame:
    """Return the latest row and a ``versions`` count per business key, independent of row order."""
    latest = F.max(struct(*order_by, *VERSION_VALUE_COLUMNS)).alias("latest")
    latest_by_key = valid_sales.groupBy(*BUSINESS_KEY).agg(
        latest, count("*").alias("versions")
    )
    return latest_by_key.select(*BUSINESS_KEY, "latest.*", "versions")


def get_matched_rows(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows that merging ``updates`` would replace."""
    return lookup_join(target, updates.select(*key), key, "left_semi")


def get_unmatched_rows(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows whose key has no match in ``updates``."""
    return lookup_join(target, updates.select(*key), key, "left_anti")


def merged_rows(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key."""
    return get_unmatched_rows(target, updates, key).unionByName(updates)


def get_latest_merged_versions(bronze: DataFrame) -> DataFrame:
    """Return the latest valid merged bronze row per order line; later loads take precedence."""
    valid_sales = cast_bronze_rows(bronze, col(MERGED_IN_COLUMN)).filter(is_valid())
    return get_latest_versions(valid_sales, (MERGED_IN_COLUMN, *BY_PERIOD)).drop(
        MERGED_IN_COLUMN
    )


def flag_superseded_sales(
    bronze: DataFrame, keep: KeepRule = "first_file"
) -> DataFrame:
    """Clean bronze sales and flag those replaced by a merged row as ``superseded``.

    The unflagged rows match the result of cleaning the appended rows, then merging loads in order.
    """
    if MERGED_IN_COLUMN not in bronze.columns:
        return clean_sales(bronze, keep).withColumn("superseded", lit(False))
    appended_sales = clean_sales(bronze.filter(isnull(MERGED_IN_COLUMN)), keep)
    updates = materialize(
        get_latest_merged_versions(bronze.filter(isnotnull(MERGED_IN_COLUMN)))
    )
    superseded_keys = updates.select(*BUSINESS_KEY, lit(True).alias("superseded"))
    candidates, unmatched = split_by_keys(appended_sales, updates.select(*BUSINESS_KEY))
    return (
        lookup_join(candidates, superseded_keys, BUSINESS_KEY)
        .unionByName(unmatched, allowMissingColumns=True)
        .unionByName(
            updates.withColumnRenamed("versions", "copies"), allowMissingColumns=True
        )
        .fillna({"superseded": False})
    )


def classify_merge_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each incoming row as inserted, replayed or updated, with old and new revenue."""
    values = struct(*VERSION_VALUE_COLUMNS)
    existing = target.groupBy(*BUSINESS_KEY).agg(
        count("*").alias("replaced_rows"),
        F.min(values).alias("old_values"),
        round_total(completed_revenue()).alias("old_revenue"),
    )
    replaced_count = col("replaced_rows")
    outcome = (
        when(replaced_count.isNull(), "inserted")
        .when((replaced_count == 1) & (col("old_values") == values), "replayed")
        .otherwise("updated")
    )
    new_revenue = when(is_completed(), round_total(as_total(col("amount")))).otherwise(
        0.0
    )
    return updates.join(existing, list(BUSINESS_KEY), "left").select(
        *BUSINESS_KEY,
        outcome.alias("outcome"),
        zeroifnull(replaced_count).alias("replaced_rows"),
        col("status").alias("new_status"),
        zeroifnull("old_revenue").alias("old_revenue"),
        new_revenue.alias("new_revenue"),
    )
