"""Corrections persist, and incremental refreshes match a full rebuild. All rows are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from salesmart import tables
from salesmart.plans import gold, silver
from salesmart.plans.revisions import reload_from_landing
from salesmart.queries import answers
from salesmart.session import run_concurrently
from salesmart.sources.bronze import BronzeLayer
from tests.support import (
    SimulatedFailure,
    parse_utc,
    make_dataframe,
    interrupted,
    collect_sorted_rows,
    sale,
)

FEBRUARY = (2025, 2)
MOMENT = parse_utc("2026-01-05")
COMPARED_TABLES = (
    tables.SILVER_SALES,
    tables.UNREGISTERED_IDS,
    tables.GOLD_SALES,
    tables.GOLD_SELLERS,
    tables.GOLD_PRODUCTS,
    tables.MONTHLY_REVENUE,
    tables.TOP_PRODUCTS_BY_REVENUE,
    tables.TOP_SELLERS,
    tables.REVENUE_BY_STATE,
)


def read_compared_tables(warehouse) -> list[list[tuple]]:
    return [
        collect_sorted_rows(warehouse.read(table).drop("silver_ts", "gold_ts"))
        for table in COMPARED_TABLES
    ]


def make_register_dfs(
    spark, sellers=((1, "ana", "sp"),), products=(("10", "tea", "food"),)
) -> list:
    return [
        make_dataframe(spark, "seller_register", sellers),
        make_dataframe(spark, "product_register", products),
    ]


def rebuild_tables(warehouse, *register_rows) -> list[list[tuple]]:
    silver.rebuild_silver(
        warehouse, *make_register_dfs(warehouse.spark, *register_rows), MOMENT
    )
    gold.build_gold(warehouse, run_ts=MOMENT)
    return read_compared_tables(warehouse)


def test_refresh_detects_merge_at_build_timestamp_and_skips_unchanged_periods(
    warehouse, bronze
):
    BronzeLayer(warehouse).add_table(
        bronze(sale("A"), sale("B", period=FEBRUARY)), MOMENT
    )
    rebuild_tables(warehouse)
    silver.merge_batch(warehouse, bronze(sale("A", amount="99")), MOMENT)
    # Corrupt February's files so that the refresh fails if it reads that partition.
    for file in Path(warehouse.root).glob("*_fact_sales/*/ref_month=2/*.parquet"):
        file.write_bytes(b"unreadable")

    assert gold.refresh_changed_periods(warehouse, run_ts=MOMENT) == [(2025, 1)]
    assert collect_sorted_rows(warehouse.read(tables.TOP_SELLERS)) == [
        (1, "Ana", 109.0)
    ]


def test_analytics_queries_reflect_merged_corrections(
    spark, warehouse, refresh, bronze
):
    refresh(
        *(sale(str(month), 1, (2025, month), amount="50") for month in (1, 2, 3)),
        sale("X")
    )
    corrections = [sale("1", amount="80"), sale("3", 1, (2025, 3), amount="20")]
    silver.merge_batch(warehouse, bronze(*corrections, sale("X", status="cancelled")))
    gold.refresh_changed_periods(warehouse)
    expected = {
        answers.monthly_revenue: [
            (2025, 1, 80.0, 1),
            (2025, 2, 50.0, 1),
            (2025, 3, 20.0, 1),
        ],
        answers.avg_ticket: [(50.0,)],
        answers.top5_products_revenue: [(10, "Tea", 150.0)],
        answers.top5_products_qty: [(10, "Tea", 3)],
        answers.top5_sellers: [(1, "Ana", 150.0)],
        answers.recurring_sellers: [("Recorrente", 1)],
        answers.cancel_pct: [(4, 1, 25.0)],
        answers.revenue_by_state: [("SP", 150.0)],
        answers.seller_mom: [
            (1, 2025, 2, 50.0, 80.0, -37.5),
            (1, 2025, 3, 20.0, 50.0, -60.0),
        ],
        answers.consecutive_drops: [(1, 2025, 3, 20.0, 50.0, 80.0)],
    }
    tasks = (
        lambda query=query: collect_sorted_rows(query(spark, warehouse.root))
        for query in expected
    )
    assert run_concurrently(spark, *tasks) == list(expected.values())
    inactive_df = answers.inactive_sellers(
        spark, warehouse.root, as_of=date(2025, 4, 15)
    )
    assert collect_sorted_rows(inactive_df) == [(1, "Ana", date(2025, 3, 15), 31)]


def test_register_changes_propagate_to_existing_sales_after_retry(
    spark, warehouse, bronze
):
    rows = [sale(), sale(seller=2, period=FEBRUARY), sale(seller=3, period=(2025, 3))]
    BronzeLayer(warehouse).add_table(
        bronze(*rows, sale(seller=4, period=(2025, 4))), MOMENT
    )
    rebuild_tables(warehouse, [(1, "ana", "sp"), (3, "cy", "ba"), (4, "di", "am")])
    sellers = [
        (1, "ana", None),
        (2, "bo", "rj"),
        (2, "zo", "rj"),
        (4, "di", "am"),
        (None, "", ""),
    ]
    with interrupted("swap_files", tables.SILVER_SALES), pytest.raises(
        SimulatedFailure
    ):
        silver.refresh_registers(warehouse, *make_register_dfs(spark, sellers))

    silver.refresh_registers(warehouse, *make_register_dfs(spark, sellers))

    assert gold.refresh_changed_periods(warehouse) == [(2025, 1), FEBRUARY, (2025, 3)]
    refreshed_tables = read_compared_tables(warehouse)
    assert refreshed_tables[-1] == [("AM", 10.0), ("RJ", 10.0), (None, 20.0)]
    assert refreshed_tables == rebuild_tables(warehouse, sellers)
