"""Tests that results stay correct and partitions stay balanced on synthetic data with skewed keys."""

import statistics
from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, rand, spark_partition_id, when

from salesmart.operators import itemsets, joins, misfiled
from salesmart.operators.cleaning import get_valid_rows
from salesmart.operators.components import find_connected_components
from salesmart.operators.joins import TILE_ROWS, lookup_join, salted_join
from salesmart.operators.ordering import compute_exact_medians, compute_running_totals
from salesmart.queries import bronze_sql
from salesmart.queries.bronze import misfiled_copies, resent_file_groups
from salesmart.session import create_local_df
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    collect_sorted_rows,
    sale,
    settings,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


def count_rows_per_partition(df) -> list[int]:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_splits_hot_key_across_partitions(spark, how):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        join_key, rand(1).alias("value")
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
    with settings(spark, low_thresholds):
        partition_sizes = count_rows_per_partition(
            lookup_join(skewed_df, lookup_df, "key", how)
        )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8_000


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark):
    group_size = 16 * TILE_ROWS
    group_columns = {"key": col("id") % 1, "size": lit(group_size)}
    left_df = spark.range(group_size).withColumns(group_columns)
    right_df = (
        spark.range(2).withColumns(group_columns).withColumnRenamed("id", "other")
    )
    joined_df = salted_join(left_df, right_df, ["key"], "size")
    assert collect_sorted_rows(joined_df, "id", "other") == [
        (a, b) for a in range(group_size) for b in range(2)
    ]
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_medians_are_exact_when_group_spans_many_partitions(spark):
    rng = Random(3)
    groups = {
        "hot": [rng.random() for _ in range(3000)],
        "tied": [1.0] * 500 + [2.0] * 500,
        **{f"of {size}": [rng.random() for _ in range(size)] for size in range(1, 30)},
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_exact_medians(
        create_local_df(spark, rows, "name string, value double"), "name", "value"
    )
    assert collect_sorted_rows(medians_df, "name", "rows", "median") == sorted(
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    )


def test_running_totals_accumulate_across_partitions(spark):
    result_df, totals = compute_running_totals(
        spark.range(500), [desc("id")], {"total": col("id")}
    )
    descending_ids = range(499, -1, -1)
    assert collect_sorted_rows(result_df) == sorted(
        zip(descending_ids, accumulate(descending_ids))
    )
    assert totals == {"total": sum(descending_ids)}


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain = [f"chain {number:03d}" for number in range(60)]
    Random(4).shuffle(chain)
    star = [f"star {number:03d}" for number in range(200)]
    edges = [*zip(chain, chain[1:]), *((node, star[-1]) for node in star[:-1])]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    edges_df = create_local_df(spark, directed_edges, "node string, parent string")
    assert collect_sorted_rows(find_connected_components(edges_df)) == [
        (node, min(nodes)) for nodes in (chain, star) for node in sorted(nodes)[1:]
    ]


@pytest.mark.parametrize("min_orders", [3, 5])
def test_frequent_itemsets_count_large_and_identical_orders(
    bronze, monkeypatch, min_orders
):
    monkeypatch.setattr(joins, "TILE_ROWS", 6)
    rng = Random(5)
    order_sizes = [14, 13, 12, 11, *(rng.randint(1, 5) for _ in range(60))]
    orders = [sorted(rng.sample(range(15), size)) for size in order_sizes]
    orders += [orders[1], *[list(range(20, 28))] * 30]
    order_lines = [
        sale(str(n), product_id=str(item))
        for n, items in enumerate(orders)
        for item in items
    ]
    support_counts = Counter(
        itemset
        for items in orders
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    result_df = itemsets.find_frequent_itemsets(
        get_valid_rows(bronze(*order_lines, *order_lines)), min_orders
    )
    assert collect_sorted_rows(result_df) == sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= min_orders
    )


def test_large_orders_are_pruned_to_frequent_itemset_candidates(bronze):
    order_lines = [
        sale(f"alone {n}", product_id=str(n % 1000 + 2)) for n in range(10_000)
    ]
    for order_index in range(30):
        items = [
            0,
            1,
            *(2 + (order_index * 250 + offset) % 1000 for offset in range(250)),
        ]
        order_lines += [
            sale(f"large {order_index}", product_id=str(item))
            for item in [*items, 2000 + order_index]
        ]
    sales_df = get_valid_rows(bronze(*order_lines))
    assert (
        collect_sorted_rows(itemsets._find_candidate_items(sales_df, 10), "product_id")
        == [(0,)] * 30 + [(1,)] * 30
    )
    assert collect_sorted_rows(itemsets.find_frequent_itemsets(sales_df)) == [
        ("0,1", 2, 30)
    ]


def test_pairs_from_large_duplicate_file_group_are_spread_across_partitions(
    bronze, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    duplicates = [
        sale(order_id, seller_id) for seller_id in range(120) for order_id in "ABC"
    ]
    partition_sizes = count_rows_per_partition(
        misfiled.find_misfiled_duplicates(get_valid_rows(bronze(*duplicates)))
    )
    assert (
        sum(partition_sizes) == 120 * 119 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_finds_all_misfiled_pairs_despite_common_lines_and_many_duplicates(
    spark, tmp_path
):
    rng, rows = Random(6), []
    for file_index in range(150):
        shared_order_ids = range(3 + file_index % 3) if file_index < 40 else []
        order_ids = [
            "everywhere",
            *(shared_order_ids or rng.sample(range(16), rng.randint(1, 10))),
        ]
        rows += [
            sale(str(order_id), rng.choice([1, 1, file_index]), suffix=file_index)
            for order_id in order_ids
        ]
        rows += [
            sale(str(order_id), file_index % 7, suffix=f"_{file_index}")
            for order_id in order_ids
        ]
    data_dir = write_tables(tmp_path, bronze_sales=rows)
    result_df = misfiled_copies(spark, data_dir)
    assert result_df.count() > 1000
    assert_matches_sql(result_df, data_dir, bronze_sql.MISFILED_COPIES)
