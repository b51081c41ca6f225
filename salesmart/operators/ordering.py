"""Distributed exact ranks, running totals and medians.

An unpartitioned window and Spark's exact ``median`` process a whole table or group in one task.
These functions range-partition the rows evenly and combine only the per-partition totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, spark_partition_id

from salesmart.operators.joins import lookup_join
from salesmart.session import create_local_df
from salesmart.sources.storage import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range bounds are resampled on each evaluation, so materialize to keep partition ids stable.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, object]]:
    """Return ``df`` with an inclusive running total of each measure, and the grand totals.

    ``order_by`` must uniquely order the rows, and measures must not be null.
    """
    partitioned = _range_partition(df.withColumns(dict(measures)), order_by)
    sums = partitioned.groupBy("_slice").agg(
        *(F.sum(name).alias(f"_{name}") for name in measures)
    )
    totals, offset_rows = dict.fromkeys(measures, 0), []
    for partition_id, *subtotals in sorted(sums.collect()):
        offset_rows.append((partition_id, *totals.values()))
        totals = {
            name: totals[name] + subtotal for name, subtotal in zip(measures, subtotals)
        }

    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        (col(f"_{name}") + F.sum(name).over(window)).alias(name) for name in measures
    ]
    offsets = create_local_df(df.sparkSession, offset_rows, sums.schema)
    return (
        partitioned.join(offsets, "_slice").select(*df.columns, *running_cols),
        totals,
    )


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the count of rows with a higher ``value_col`` (must be non-null).

    ``df`` is read twice. Equal values are pre-aggregated so that ties do not cause skew.
    """
    value_counts = df.groupBy(value_col).agg(count("*").alias("_tied"))
    totals, _ = compute_running_totals(
        value_counts, [desc(value_col)], {"reached": col("_tied")}
    )
    ranks = totals.select(
        value_col, (col("reached") - col("_tied") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, value_col)


def compute_exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` and the row count (``rows``) per ``group_col``.

    Null values are ignored. For an even count, the median is the mean of the two middle values.
    """
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(group_col, value_col)
        .agg(count("*").alias("_rows"))
    )
    partitioned = _range_partition(histogram, [group_col, value_col])

    def contains_median(start: Column, end: Column) -> Column:
        """Check whether positions ``start`` to ``end`` include either middle position."""
        return (end * 2 >= col("rows")) & (start * 2 <= col("rows") + 2)

    group_window = Window.partitionBy(group_col)
    median_partitions = (
        partitioned.groupBy(group_col, "_slice")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("rows", F.sum("_rows").over(group_window))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows"),
        )
        .filter(contains_median(col("_before") + 1, col("_before") + col("_rows")))
        .drop("_rows")
    )
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(value_col)
    return (
        partitioned.join(median_partitions, [group_col, "_slice"])
        .withColumn("_last", col("_before") + F.sum("_rows").over(partition_window))
        .filter(contains_median(col("_last") - col("_rows") + 1, col("_last")))
        .groupBy(group_col, "rows")
        .agg(avg(value_col).alias("median"))
    )
