"""Tests for building and maintaining the gold tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesmart import tables
from salesmart.clock import to_utc
from salesmart.columns import GOLD_COLUMNS
from salesmart.operators import answers, revenue
from salesmart.operators.cleaning import clean_sales
from salesmart.operators.dimensions import build_date_dimension
from salesmart.plans import gold
from salesmart.plans.silver import merge_batch
from salesmart.queries import answers_sql, gold_sql
from salesmart.queries.answers import inactive_sellers
from salesmart.queries.gold import gold_fact_clustering
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    parse_utc,
    make_dataframe,
    interrupted,
    collect_sorted_rows,
    sale,
    snapshot_mtimes,
    write_tables,
)

SQL_BY_TABLE = {
    tables.GOLD_SELLERS: gold_sql.GOLD_DIM_SELLER,
    tables.GOLD_PRODUCTS: gold_sql.GOLD_DIM_PRODUCT,
    tables.MONTHLY_REVENUE: answers_sql.MONTHLY_REVENUE,
    tables.TOP_PRODUCTS_BY_REVENUE: answers_sql.TOP5_PRODUCTS_REVENUE,
    tables.TOP_PRODUCTS_BY_QUANTITY: answers_sql.TOP5_PRODUCTS_QTY,
    tables.TOP_SELLERS: answers_sql.TOP5_SELLERS,
    tables.REVENUE_BY_STATE: answers_sql.REVENUE_BY_STATE,
    tables.INACTIVE_SELLERS: answers_sql.INACTIVE_SELLERS,
    tables.SELLER_MOM: answers_sql.SELLER_MOM,
    tables.CONSECUTIVE_DROPS: answers_sql.CONSECUTIVE_DROPS,
}
REFRESHED_TABLES = (
    tables.GOLD_SALES,
    tables.GOLD_SELLERS,
    tables.GOLD_PRODUCTS,
    tables.MONTHLY_REVENUE,
)


def read_refreshed_tables(warehouse) -> list[list[tuple]]:
    return [
        collect_sorted_rows(warehouse.read(table).drop("gold_ts"))
        for table in REFRESHED_TABLES
    ]


def test_incremental_refresh_matches_full_rebuild_after_failure(
    warehouse, refresh, bronze
):
    refresh(sale("moves"), sale("stays", period=(2025, 2)))
    gold.build_gold(warehouse)
    year_dir = Path(warehouse.path(tables.GOLD_SALES)) / "ref_year=2025"
    mtimes_before = snapshot_mtimes(year_dir / "ref_month=2")
    march = (2025, 3)
    merge_batch(
        warehouse,
        bronze(sale("moves", 1, march), sale("new", 2, march, product_id="11")),
    )

    with interrupted("swap_files", tables.GOLD_SALES), pytest.raises(SimulatedFailure):
        gold.refresh_changed_periods(warehouse)
    assert gold.refresh_changed_periods(warehouse) == [(2025, 1), march]
    assert gold.refresh_changed_periods(warehouse) == []

    assert snapshot_mtimes(year_dir / "ref_month=2") == mtimes_before
    assert not (year_dir / "ref_month=1").exists()
    refreshed = read_refreshed_tables(warehouse)
    assert refreshed[-1] == [(2025, 2, 10.0, 1), (2025, 3, 20.0, 2)]
    gold.build_gold(warehouse)
    assert refreshed == read_refreshed_tables(warehouse)


def test_late_seller_registration_is_persisted_and_idempotent(
    spark, warehouse, refresh
):
    refresh(sale(seller=2))
    gold.build_star(warehouse)
    updates_df = make_dataframe(
        spark, "seller_updates", [(2, " bo ", "rj", parse_utc("2026-01-05"))]
    )

    outcomes = [
        collect_sorted_rows(gold.register_late_sellers(warehouse, updates_df))[1]
        for _ in range(2)
    ]

    assert outcomes == [
        (2, "Bo", "RJ", False, "resolved"),
        (2, "Bo", "RJ", False, "unchanged"),
    ]
    assert collect_sorted_rows(warehouse.read(tables.GOLD_SELLERS))[1] == (
        2,
        "Bo",
        "RJ",
        False,
    )


def test_clustering_preserves_fact_rows_and_enables_file_skipping(
    spark, warehouse, sample_dir
):
    file_stats_df = gold_fact_clustering(
        spark, sample_dir, warehouse.root, rows_per_file=200
    )

    clustered_df = warehouse.read(tables.GOLD_SALES_CLUSTERED)
    assert_matches_sql(
        clustered_df.select(*GOLD_COLUMNS), sample_dir, gold_sql.GOLD_STAR_BUILD
    )
    files = list(
        Path(warehouse.path(tables.GOLD_SALES_CLUSTERED)).glob("*/*/*.parquet")
    )
    row_counts = sorted((pq.read_metadata(file).num_rows,) for file in files)
    assert collect_sorted_rows(file_stats_df, "fact_rows") == row_counts
    for column in ("seller_id", "product_id"):
        bounds = collect_sorted_rows(file_stats_df, f"min_{column}", f"max_{column}")
        lookup_keys = collect_sorted_rows(clustered_df.select(column).distinct())
        files_scanned = sum(
            low <= value <= high for (value,) in lookup_keys for low, high in bounds
        )
        assert files_scanned / len(lookup_keys) < 0.6 * len(files)


def test_clustering_empty_fact_table_produces_no_files(spark, empty_dir):
    assert gold_fact_clustering(spark, empty_dir).isEmpty()


def test_daily_revenue_handles_partial_year_calendar_across_year_boundary(
    spark, bronze
):
    days = ["2024-02-29", "2024-12-25", "2025-01-01"]
    sales_df = clean_sales(bronze(*(sale(sale_date=day) for day in days)))
    date_range = (date(2024, 12, 31), date(2025, 1, 1))
    assert collect_sorted_rows(
        revenue.daily_revenue(
            sales_df, build_date_dimension(spark, date_range), date_range
        )
    ) == [
        (20241231, "2024-12-31", 2024, 12, "December", 4, "Tuesday", 0.0, 10.0, 20.0),
        (20250101, "2025-01-01", 2025, 1, "January", 1, "Wednesday", 10.0, 10.0, 10.0),
    ]


def test_inactive_sellers_as_of_date_defaults_to_today(spark, tmp_path):
    seller = inactive_sellers(
        spark, write_tables(tmp_path, bronze_sales=[sale()])
    ).first()
    assert seller.days_inactive == pytest.approx(
        (to_utc().date() - seller.last_sale).days, abs=1
    )


def test_extreme_amount_does_not_fail_jobs_or_affect_unrelated_totals(
    warehouse, refresh
):
    # Synthetic outlier: a 44-digit document number pasted as the amount, plus an extreme discount.
    outlier = sale("pasted", period=(2025, 2), amount="3" * 44, discount="1e300")
    refresh(sale(amount="0.01"), outlier, sale(period=(2025, 2)))
    fact_df = gold.build_gold(warehouse)

    outlier_amount = pytest.approx(float("3" * 44))
    assert collect_sorted_rows(
        warehouse.read(tables.MONTHLY_REVENUE), "total_revenue"
    ) == [(0.01,), (outlier_amount,)]
    assert warehouse.read(tables.SELLER_MOM).first().mom_pct / 1e4 == outlier_amount
    assert answers.average_ticket(fact_df).first().avg_ticket * 3 == outlier_amount
    assert (
        revenue.build_revenue_cube(fact_df).filter("rolled_up = 7").first().net_revenue
        == -1e300
    )
