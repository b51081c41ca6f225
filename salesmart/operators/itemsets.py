"""Exact frequent itemset mining for products that are bought together.

Uses Apriori (Agrawal and Srikant, 1994), extending frequent itemsets one product at a time.
Spark's FP-growth is not used because it has no limit on itemset size, so ten identical orders
of sixty lines would effectively never finish, and it needs each order collected into one array.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from salesmart.columns import ORDER_KEY
from salesmart.functions.sales import is_completed
from salesmart.operators.joins import lookup_join, salted_join
from salesmart.sources.storage import materialize

MIN_ORDERS = 10
MAX_SET_SIZE = 4

# An order's product set is identified by a 128-bit digest, stored in two columns.
_DIGEST_COLUMNS = ("digest_high", "digest_low")


def find_frequent_itemsets(
    sales: DataFrame, min_orders: int = MIN_ORDERS, max_size: int = MAX_SET_SIZE
) -> DataFrame:
    """Return all sets of 2 to ``max_size`` products in at least ``min_orders`` completed orders.

    Each order counts once per itemset, so ``sales`` may contain duplicates.
    """
    if min_orders < 1 or max_size < 2:
        raise ValueError("Sets need at least two products and at least one order.")
    items = _find_candidate_items(sales, min_orders)
    # One row per order and frequent itemset: a sorted prefix (``stem``) plus a larger product id.
    order_itemsets = items.withColumn("stem", array().cast("array<bigint>"))
    levels = []
    for size in range(2, max_size + 1):
        candidates = materialize(_extend_itemsets(order_itemsets))
        frequent = materialize(
            candidates.groupBy("stem", "product_id")
            .agg(F.sum("weight").alias("orders"))
            .filter(col("orders") >= min_orders)
        )
        levels.append(frequent)
        if size < max_size:
            keys = frequent.select("stem", "product_id")
            order_itemsets = materialize(
                lookup_join(candidates, keys, keys.columns, "left_semi")
            )

    products = array_append("stem", col("product_id"))
    return reduce(DataFrame.unionByName, levels).select(
        array_join(products.cast("array<string>"), ",").alias("products"),
        F.size(products).alias("set_size"),
        "orders",
    )


def _find_candidate_items(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return the frequent products of each multi-product order, with its ``order_size``.

    Single-product orders cannot contain a pair, so they do not count towards support. Orders
    with identical product sets are deduplicated, with their count in ``weight``.
    """
    items = materialize(
        sales.filter(is_completed()).select(*ORDER_KEY, "product_id").distinct()
    )
    digest = [
        bit_xor(xxhash64(lit(name), "product_id")).alias(name)
        for name in _DIGEST_COLUMNS
    ]
    orders = (
        items.groupBy(*ORDER_KEY)
        .agg(count("*").alias("order_size"), *digest)
        .filter(col("order_size") > 1)
        .groupBy("order_size", *_DIGEST_COLUMNS)
        .agg(F.min(struct(*ORDER_KEY)).alias("first"), count("*").alias("weight"))
        .select("first.*", "order_size", "weight")
    )
    weighted_items = materialize(lookup_join(items, orders, ORDER_KEY, "inner"))
    support = weighted_items.groupBy("product_id").agg(F.sum("weight").alias("orders"))
    frequent_products = support.filter(col("orders") >= min_orders).select("product_id")
    return materialize(
        lookup_join(weighted_items, frequent_products, "product_id", "left_semi")
    )


def _extend_itemsets(order_itemsets: DataFrame) -> DataFrame:
    """Generate candidates by self-joining each order's frequent itemsets on their prefix."""
    extensions = order_itemsets.drop("weight").withColumnRenamed("product_id", "added")
    return (
        salted_join(order_itemsets, extensions, [*ORDER_KEY, "stem"], "order_size")
        .filter(col("product_id") < col("added"))
        .select(
            *ORDER_KEY,
            "order_size",
            "weight",
            array_append("stem", col("product_id")).alias("stem"),
            col("added").alias("product_id"),
        )
    )
