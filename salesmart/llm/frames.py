"""DataFrame helpers that avoid shuffling text and spread skewed groups across tasks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from salesmart.operators.joins import lookup_join, flag_possible_matches
from salesmart.session import default_settings
from salesmart.sources.storage import (
    escape_glob,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the shared folder and clean up its shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def checkpoint_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build()``, then delete the intermediate tables it created."""
    folder = create_scratch_folder(spark)
    with short_lived_scratch(spark):
        rows = build()
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with helper columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing fields of the same name."""
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def prefiltered_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, shuffling only rows that may match.

    ``lookup`` must have one row per join key and is read twice.
    """
    candidates = (
        flag_possible_matches(rows, col(key), lookup.select(key))
        .filter("possible")
        .select("row.*")
    )
    return lookup_join(candidates, lookup, key, "inner")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` whose key is in the single-column ``keys`` table (null-safe semi join).

    An approximate membership filter passes all matches and a few false positives, which a key-only
    anti join identifies. A second filter, built from those false positives, confirms most matches
    during the scan. Only the remaining rows are shuffled.
    """
    (key,) = keys.columns
    keys = checkpoint_table(keys.distinct())
    candidates = (
        flag_possible_matches(rows, col(key), keys).filter("possible").select("row.*")
    )
    false_positives = checkpoint_table(
        lookup_join(candidates.select(key), keys, key, "left_anti")
    )
    flagged = flag_possible_matches(candidates, col(key), false_positives)
    verified = lookup_join(
        flagged.filter("possible").select("row.*"), keys, key, "inner"
    )
    return flagged.filter("NOT possible").select("row.*").union(verified)


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the ``members`` whose ``bucket`` has more than one row, adding the bucket ``size``."""
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return prefiltered_join(members, checkpoint_table(bucket_sizes), "bucket")


def build_bucket_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Group ``members`` into tiles of up to about ``tile_rows`` that cover all same-bucket pairs.

    ``members`` has ``bucket``, the bucket ``size``, ``node`` and any other columns. Large buckets
    are hash-partitioned, and each pair of partitions forms a tile that a separate task can search.
    """
    num_partitions = ceil(2 * col("size") / tile_rows)
    replicated = members.select(
        "bucket",
        struct(*members.drop("bucket", "size").columns).alias("member"),
        num_partitions.alias("parts"),
        pmod(xxhash64("node"), num_partitions).alias("own"),
        explode(sequence(lit(0), num_partitions - 1)).alias("other"),
    )
    return (
        replicated.filter("own != other OR parts = 1")
        .groupBy("bucket", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("member").alias("members"))
        .select("members")
    )
