"""Approximate aggregations that merge bounded-size sketches instead of shuffling rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat_ws,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from salesmart.columns import ORDER_KEY, PERIOD
from salesmart.functions.periods import month_label, period_index
from salesmart.functions.sales import is_completed

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_METRICS = ("sellers", "products", "orders")


def build_period_sketches(valid_sales: DataFrame) -> DataFrame:
    """Build seller, product and order HLL sketches per file month. Duplicates have no effect."""
    key_cols = ("seller_id", "product_id", concat_ws(":", *ORDER_KEY))
    return valid_sales.groupBy(*PERIOD).agg(
        *(
            hll_sketch_agg(col, HLL_PRECISION).alias(name)
            for name, col in zip(_DISTINCT_METRICS, key_cols)
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts by month, year and overall (``all``)."""
    spans = array(
        month_label(period_index()), format_string("%04d", "ref_year"), lit("all")
    )
    return (
        sketches.withColumn("span", explode(spans))
        .groupBy("span")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_METRICS
            )
        )
    )


def estimate_ticket_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate completed sale amount quantiles per ``state``, within a relative ``rank_error``."""
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        fact.filter(is_completed())
        .groupBy("state")
        .agg(
            count("*").alias("sale_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_products(
    valid_sales: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products that account for at least ``min_share`` of a file month's completed rows.

    There are no false negatives, and no returned product has a share below ``min_share - error``.
    Each estimated count is accurate to within ``error`` times the month's completed row count.
    """
    if not 0 < error < min_share:
        raise ValueError(
            "The error has to be positive and smaller than the share looked for."
        )
    # With m counters, the sketch error is at most 3.5 / m of the row count, here below error / 2.
    num_counters = math.ceil(8 / error)
    share_threshold = min_share - error / 2
    top_products = call_function(
        "approx_top_k",
        F.col("product_id"),
        lit(min(num_counters, math.ceil(1 / (min_share - error)))),
        lit(num_counters),
    )
    return (
        valid_sales.filter(is_completed())
        .groupBy(*PERIOD)
        .agg(count("*").alias("rows"), top_products.alias("leaders"))
        .select(
            *PERIOD, "rows", inline("leaders").alias("product_id", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("rows") * share_threshold)
        .drop("rows")
    )
