"""Tests for the silver jobs on small synthetic datasets, including deliberately malformed rows."""

from pathlib import Path

import pytest

from salesmart import tables
from salesmart.operators.cleaning import clean_sales
from salesmart.operators.mending import find_recoverable_sales
from salesmart.plans import silver
from salesmart.queries.silver import silver_dim_products, silver_dim_sellers
from tests.support import (
    SimulatedFailure,
    parse_utc,
    interrupted,
    collect_sorted_rows,
    sale,
    snapshot_mtimes,
    write_files,
)

JANUARY = (2025, 1)
FEBRUARY = (2025, 2)
MARCH = (2025, 3)


def read_silver_sales(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.read(tables.SILVER_SALES), "order_id", "ref_month", "status"
    )


@pytest.mark.parametrize(
    ("keep", "kept"),
    [
        ("first_file", (1.0, "1_2025_01_sales.csv", 4)),
        ("max_discount", (2.0, "1_2025_01_sales_v2.csv", 4)),
    ],
)
def test_deduplication_ignores_formatting_differences(bronze, keep, kept):
    duplicates_df = bronze(
        sale(suffix="_v3", discount="2"),
        sale(suffix="_v2", discount="2.0", amount="1e1", product_id=" 010"),
        sale(discount="NaN", status=" Completed"),
        sale(discount="1", quantity="+1"),
    )
    assert collect_sorted_rows(
        clean_sales(duplicates_df, keep), "discount", "source_file", "copies"
    ) == [kept]


def test_discount_column_is_optional_in_bronze(bronze):
    assert collect_sorted_rows(
        clean_sales(bronze(sale()).drop("discount")), "discount"
    ) == [(None,)]


def test_refresh_reconciles_row_counts_and_overwrites_fact_table(warehouse, refresh):
    refresh(sale("earlier", period=MARCH))
    report = refresh(
        sale("A"),
        sale("A"),
        sale("B", seller=2, sale_date="2024-01-15"),
        sale("C", product_id="11"),
        sale("D", amount="free"),
    )

    counts = (
        report.rejected_rows,
        report.duplicate_rows,
        report.silver_rows,
        report.late_rows,
    )
    assert (report.input_rows, counts) == (5, (1, 1, 3, 1))
    assert collect_sorted_rows(report.unregistered) == [("product", 11), ("seller", 2)]
    flag_columns = ["seller_registered", "product_registered", "late_arriving"]
    assert collect_sorted_rows(
        warehouse.read(tables.SILVER_SALES), "order_id", *flag_columns
    ) == [
        ("A", True, True, False),
        ("B", False, True, True),
        ("C", True, False, False),
    ]


def test_registers_load_from_csv_with_extra_columns(spark, tmp_path):
    files = {
        "seller_register.csv": (
            'state,seller_id,seller_name,tier\n sp ,07,"  ÉCO, o\'neil ",x\n,,"",\n'
        ),
        "product_register.csv": "product_id,product_name,category\nn/a,TEA-pot,\thome  WARE\n",
    }
    data_dir = write_files(tmp_path, files)
    assert collect_sorted_rows(silver_dim_sellers(spark, data_dir)) == [
        ("SP", 7, "Éco, O'neil", "x"),
        (None, None, "", None),
    ]
    assert collect_sorted_rows(silver_dim_products(spark, data_dir)) == [
        (None, "Tea-pot", "\thome  Ware")
    ]


def test_register_csv_preserves_newlines_in_quoted_fields(spark, tmp_path):
    register_csv = 'seller_id,seller_name,state\n1,"ana\nmaria",sp\n2,bo,rj\n'
    data_dir = write_files(tmp_path, {"seller_register.csv": register_csv})
    assert collect_sorted_rows(silver_dim_sellers(spark, data_dir)) == [
        (1, "Ana\nmaria", "SP"),
        (2, "Bo", "RJ"),
    ]


def test_quarantine_appends_each_run_and_counts_by_first_rejection_reason(
    warehouse, bronze
):
    bronze_df = bronze(
        sale(), sale(None, amount="x"), sale(amount="NaN", status="?"), sale(amount="0")
    )
    for run_date in ("2026-01-01", "2026-01-02"):
        _, counts_by_reason = silver.quarantine_invalid(
            warehouse, bronze_df, parse_utc(run_date)
        )
    assert counts_by_reason == {"missing_order_id": 1, "bad_amount": 2}
    assert warehouse.read(tables.QUARANTINE).count() == 6


def test_only_sales_missing_from_silver_are_recoverable(bronze):
    bronze_df = bronze(
        sale("mended", amount="R$ 12,5", sale_date="31/01/2025", status="Canceled\xa0"),
        sale("resent", amount="10,00"),
        sale("resent"),
        sale("ambiguous", amount="1,000"),
    )
    assert collect_sorted_rows(
        find_recoverable_sales(bronze_df), "order_id", "amount", "status"
    ) == [("mended", 12.5, "cancelled")]


def test_merge_replaces_all_versions_and_rewrites_only_affected_partitions(
    warehouse, refresh, bronze
):
    refresh(sale("A"), sale("A", status="pending"), sale("B", period=FEBRUARY))
    february_dir = (
        Path(warehouse.path(tables.SILVER_SALES)) / "ref_year=2025" / "ref_month=2"
    )
    mtimes_before = snapshot_mtimes(february_dir)
    batch_df = bronze(
        sale("A", status="cancelled"),
        sale("A", period=MARCH, status="refunded"),
        sale("B", period=MARCH, quantity="0"),
        sale("C", period=MARCH),
    )
    expected = [("A", 3, "refunded"), ("B", 2, "completed"), ("C", 3, "completed")]

    assert silver.merge_batch(warehouse, batch_df) == silver.MergeReport(
        1, 3, 2, [JANUARY, MARCH]
    )
    assert read_silver_sales(warehouse) == expected
    assert silver.merge_batch(warehouse, batch_df).periods == [MARCH]
    assert read_silver_sales(warehouse) == expected
    assert snapshot_mtimes(february_dir) == mtimes_before


def test_merge_can_be_retried_after_failure_during_file_swap(
    warehouse, refresh, bronze
):
    refresh(sale("A"), sale("B"))
    batch_df = bronze(sale("A", status="refunded"))
    with interrupted("swap_files", tables.SILVER_SALES), pytest.raises(
        SimulatedFailure
    ):
        silver.merge_batch(warehouse, batch_df)
    # Worst case: the partition's old files are deleted before the new ones are in place.
    for file in Path(warehouse.path(tables.SILVER_SALES)).rglob("*.parquet"):
        file.unlink()

    silver.merge_batch(warehouse, batch_df)

    assert read_silver_sales(warehouse) == [("A", 1, "refunded"), ("B", 1, "completed")]


def test_point_in_time_restore_writes_to_separate_table(warehouse, refresh, bronze):
    rows = [
        sale("A", _bronze_ts=parse_utc("2025-02-01")),
        sale("B", _bronze_ts=parse_utc("2025-03-01")),
    ]
    refresh(*rows)
    silver.restore_silver(warehouse, bronze(*rows), parse_utc("2025-03-01"))
    assert collect_sorted_rows(
        warehouse.read(tables.SILVER_SALES_AS_OF), "order_id"
    ) == [("A",)]
    assert len(read_silver_sales(warehouse)) == 2
