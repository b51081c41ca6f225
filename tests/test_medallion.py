"""End-to-end tests on a small synthetic landing directory, via the Python API and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from salesmart import cli
from salesmart.queries.analytics import daily_revenue_calendar, frequent_product_sets
from salesmart.queries.answers import inactive_sellers
from salesmart.queries.estimates import seller_churn_model
from salesmart.sources.bronze import BronzeLayer
from tests.support import (
    add_table_file,
    parse_utc,
    collect_sorted_rows,
    make_sales_csv,
    write_files,
)

ORDER_IDS = [f"O{number}" for number in range(100)]
LANDING_FILES = {
    "dim_seller.csv": "seller_id,seller_name,state\n1,ana,sp\n",
    "dim_product.csv": "product_id,product_name,category\n10,tea,food\n",
    "1_2025_01_sales.csv": make_sales_csv(*ORDER_IDS),
    "1_2025_01_sales_v2.csv": make_sales_csv("O1", ""),
    "report.csv": "",
}
ORDER_DATE = date(2025, 1, 15)
EXPECTED_METRICS = (100, 1, 1, ORDER_DATE, ORDER_DATE, 1000.0, 10.0, 0.0)


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(tmp_path / "landing", LANDING_FILES)


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.root], spark
    )


def test_failed_quality_gate_query_returns_gate_exit_code(spark, empty_dir):
    assert (
        cli.main(["query", "quality_monitor", "--data", empty_dir], spark)
        == cli.EXIT_GATE_FAILED
    )


def test_stream_skips_files_listed_in_imported_ledger(
    warehouse, landing, command, tmp_path
):
    add_table_file(
        tmp_path,
        "ingest_ledger",
        [("1_2025_01_sales.csv", 1, 2025, 1, 100, "2025-02-01")],
    )
    command("adopt", "--ledger", tmp_path / "ingest_ledger.parquet")
    command("watch", "--landing", landing)
    assert collect_sorted_rows(BronzeLayer(warehouse).rows(), "order_id") == [
        ("O1",),
        (None,),
    ]


def test_query_arguments_are_parsed_to_declared_types():
    assert cli.parse_query_arguments(inactive_sellers, ["as_of=2025-01-15"]) == {
        "as_of": ORDER_DATE
    }
    with pytest.raises(SystemExit, match="needs --set cutoff"):
        cli.parse_query_arguments(seller_churn_model, [])
    assert cli.parse_query_arguments(frequent_product_sets, ["min_orders=3"]) == {
        "min_orders": 3
    }
    assignments = ["calendar=2025-01-15,2025-01-15", "warehouse_dir=a=b"]
    assert cli.parse_query_arguments(daily_revenue_calendar, assignments) == {
        "calendar": (ORDER_DATE, ORDER_DATE),
        "warehouse_dir": "a=b",
    }
    for invalid_assignment in ("min_order=3", "min_orders=many"):
        with pytest.raises(SystemExit, match="min_order"):
            cli.parse_query_arguments(frequent_product_sets, [invalid_assignment])
