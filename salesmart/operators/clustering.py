"""Z-order clustering, so Parquet statistics enable data skipping on any of several columns."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, unix_date, xxhash64

DEFAULT_COLUMNS = ("seller_id", "product_id")
RANK_BITS = 8
MAX_COLUMNS = 7
ROWS_PER_FILE = 1_000_000


def _as_sortable_double(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.typeName()
    if dtype == "string":
        raise ValueError(
            f"Cannot cluster on {name}: only numbers, dates and times have ranks."
        )
    return (unix_date(name) if dtype == "date" else col(name)).cast("double")


def _interleave_rank_bits(
    num_buckets: int, column_index: int, num_columns: int
) -> list[int]:
    """Return each bucket's rank with its bits shifted to this column's positions in the Z-value."""
    ranks = ((bucket << RANK_BITS) // num_buckets for bucket in range(num_buckets))
    return [
        sum(
            (rank >> bit & 1) << (bit * num_columns + column_index)
            for bit in range(RANK_BITS)
        )
        for rank in ranks
    ]


def with_z_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_z``, the Z-order value computed from the quantile ranks of ``columns``.

    Using ranks rather than raw values weights columns equally, even with sparse or skewed ids.
    """
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"Cluster on 1 to {MAX_COLUMNS} columns, not {len(columns)}.")
    numeric_cols = {
        f"_number_{name}": _as_sortable_double(df, name) for name in columns
    }
    bucket_cols = [f"_bucket_{name}" for name in columns]
    numeric_df = df.withColumns(numeric_cols)
    num_buckets = 2**RANK_BITS
    quantiles = numeric_df.approxQuantile(
        list(numeric_cols),
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    splits = [
        [-math.inf, *sorted(set(bounds) or {0.0}), math.inf] for bounds in quantiles
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(numeric_cols), outputCols=bucket_cols
    )
    z_components = [
        lit(_interleave_rank_bits(len(bounds) - 1, index, len(columns)))[
            col(bucket).cast("int")
        ]
        for index, (bucket, bounds) in enumerate(zip(bucket_cols, splits))
    ]
    ranked = bucketizer.transform(numeric_df.fillna(-math.inf, list(numeric_cols)))
    return ranked.select(
        *df.columns, sum(z_components, lit(0).cast("bigint")).alias("_z")
    )


def cluster_by_z_order(
    df: DataFrame,
    partition_by: Sequence[str],
    columns: Sequence[str],
    key: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
    pack: Callable[[DataFrame], DataFrame] = lambda df: df,
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Range-partition and sort ``df`` by ``partition_by`` and Z-value, one task per output file.

    When a single Z-value spans several files, its rows are distributed by a hash of ``key``.
    ``pack`` optionally shrinks the rows before the shuffle, and ``unpack`` then restores them.
    """
    row_count = df.count()
    if row_count == 0:
        return df
    sort_keys = [*partition_by, "_z"]
    return (
        with_z_value(df, columns)
        .transform(pack)
        .repartitionByRange(
            math.ceil(row_count / rows_per_file), *sort_keys, xxhash64(*key)
        )
        .transform(unpack)
        .sortWithinPartitions(*sort_keys)
        .drop("_z")
    )


def get_file_stats(
    table: DataFrame, partition_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count and the min/max of ``columns`` for each file of a stored table."""
    bounds = {
        f"{prefix}_{name}": agg_func(name)
        for name in columns
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    }
    file_stats = table.groupBy(
        *partition_by, col("_metadata.file_path").alias("path")
    ).agg(
        count("*").alias("fact_rows"),
        *(bound.alias(name) for name, bound in bounds.items()),
    )
    file_number = row_number().over(Window.partitionBy(*partition_by).orderBy("path"))
    return file_stats.select(
        *partition_by, file_number.alias("file_number"), "fact_rows", *bounds
    )
