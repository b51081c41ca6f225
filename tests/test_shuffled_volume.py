"""Tests that shuffle and scan optimizations for large builds do not change the results."""

import re
from unittest.mock import Mock

import pytest

from salesmart import tables
from salesmart.clock import to_utc
from salesmart.columns import GOLD_COLUMNS
from salesmart.operators import joins
from salesmart.operators.facts import abridged
from salesmart.plans import gold, silver
from salesmart.sources.bronze import BronzeLayer
from tests.support import make_dataframe, collect_sorted_rows, sale
from tests.test_large_tables import get_query_plan, count_sales_shuffles


@pytest.fixture
def last_plan(warehouse, monkeypatch):
    """Return a function that gets the query plan of a table's most recent overwrite."""
    monkeypatch.setattr(warehouse, "overwrite", Mock(wraps=warehouse.overwrite))
    calls = warehouse.overwrite.call_args_list
    return lambda table: get_query_plan(dict(call.args for call in calls)[table])


@pytest.mark.parametrize(("arrivals", "scans"), [("", 1), ("C", 2)])
def test_retry_rescans_for_invalid_rows_only_if_bronze_has_new_data(
    spark, warehouse, bronze, monkeypatch, arrivals, scans
):
    bronze_layer = BronzeLayer(warehouse)
    run_ts = to_utc()
    register_dfs = [
        make_dataframe(spark, f"{kind}_register", []) for kind in ("seller", "product")
    ]
    bronze_layer.add_table(bronze(sale("A"), sale("B", amount="0")), run_ts)
    monkeypatch.setattr(silver, "invalid_rows", Mock(wraps=silver.invalid_rows))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver, "refresh_silver", Mock(side_effect=OSError))
        silver.rebuild_silver(warehouse, *register_dfs, run_ts)
    for order_id in arrivals:
        bronze_layer.add_table(bronze(sale(order_id, amount="0")), run_ts)

    assert silver.rebuild_silver(warehouse, *register_dfs, run_ts).silver_rows == 1
    quarantined = collect_sorted_rows(warehouse.read(tables.QUARANTINE), "order_id")
    assert quarantined == [(order_id,) for order_id in f"B{arrivals}"]
    assert silver.invalid_rows.call_count == scans


@pytest.fixture
def mostly_tea(spark, warehouse, bronze) -> None:
    """Build silver skewed to product 10, with one sale each of four others (one unregistered)."""
    sellers_df = make_dataframe(spark, "seller_register", [(1, "ana", "sp")])
    product_names = {"10": "tea", "11": "jam", "12": None, "13": "oil"}
    products_df = make_dataframe(
        spark, "product_register", [(*entry, "food") for entry in product_names.items()]
    )
    rare_product_sales = [
        sale("Z", product_id=str(product_id), discount="1.5")
        for product_id in range(11, 15)
    ]
    silver.refresh_silver(
        warehouse,
        bronze(*map(sale, "ABCDEF"), *rare_product_sales),
        sellers_df,
        products_df,
    )


@pytest.mark.parametrize(("room", "whole"), [(1 << 20, ["Jam"]), (300, ["Jam", "Oil"])])
def test_clustering_shuffles_only_names_missing_from_broadcast_lookup(
    warehouse, mostly_tea, last_plan, monkeypatch, room, whole
):
    fact_df = gold.build_star(warehouse)
    renamed_df = warehouse.read(tables.GOLD_PRODUCTS).replace("Jam", "Jelly")
    warehouse.rewrite(tables.GOLD_PRODUCTS, renamed_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    monkeypatch.setattr(gold, "abridged", Mock(wraps=abridged))

    assert collect_sorted_rows(
        gold.cluster_fact(warehouse), *fact_df.columns
    ) == collect_sorted_rows(fact_df)
    call = gold.abridged.call_args
    plan = last_plan(tables.GOLD_SALES_CLUSTERED)
    shuffled_names_df = (
        abridged(*call.args, **call.kwargs).select("product_name").dropna()
    )
    assert collect_sorted_rows(shuffled_names_df) == [(name,) for name in whole]
    assert count_sales_shuffles(plan) == 1 and plan.index("Sort") < plan.index(
        "BroadcastHashJoin"
    )


def test_gold_shuffles_only_sales_of_products_excluded_from_broadcast(
    warehouse, mostly_tea, monkeypatch
):
    expected = collect_sorted_rows(gold.build_star(warehouse), *GOLD_COLUMNS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 300)
    monkeypatch.setattr(gold, "balanced", Mock(wraps=gold.balanced))

    assert collect_sorted_rows(gold.build_star(warehouse), *GOLD_COLUMNS) == expected
    _, shuffled_df = gold.balanced.call_args.args
    assert collect_sorted_rows(shuffled_df, "product_id") == [
        (11,),
        (12,),
        (13,),
        (14,),
    ]
