"""Tests for reports against hand-computed values, on synthetic sales with ties, gaps and null states."""

from datetime import date

import pytest

from salesmart.operators.answers import top_products_by_revenue
from salesmart.queries import bronze, inputs
from tests.support import collect_sorted_rows, sale, make_sales_csv, write_tables

JANUARY_15, FEBRUARY_15, MAY_15 = (date(2025, month, 15) for month in (1, 2, 5))
SALES = [
    sale("A", amount="50", discount="5"),
    sale("A", amount="50", discount="5", suffix="_v2"),
    sale(
        "B",
        1,
        (2025, 2),
        product_id="20",
        amount="30",
        discount="-1",
        sale_date="2025-01-31",
    ),
    sale("C", 1, (2025, 5), product_id="20", amount="20", quantity="3"),
    sale("D", 2, product_id="30", quantity="4", discount="11"),
    sale("D", 2, product_id="30", quantity="4", status="cancelled"),
    sale("E", 3, (2025, 2), product_id="30"),
    sale("F", 3, (2025, 2), amount="free"),
]
OTHER_TABLES = {
    "seller_register": [
        (1, "ana", "sp"),
        (2, "bo", None),
        (2, "zo", "rj"),
        (4, "di", "am"),
    ],
    "product_register": [
        ("10", "tea", "food"),
        ("20", "pot", "home"),
        ("?", "lid", "home"),
    ],
    "ingest_ledger": [
        ("1_2025_01_sales.csv", 1, 2025, 1, 1, "2025-02-03T09:00:00"),
        ("2_2025_01_sales.csv", 2, 2025, 1, 5, "2025-03-12T09:00:00"),
        ("1_2025_05_sales.csv", 1, 2025, 5, 1, "2025-06-01T09:00:00"),
    ],
    "rejected_files": [
        ("/landing/2_2025_01_sales.csv", "read_error", "2025-02-03T09:00:00"),
        (
            "/landing/2_2025_01_sales.csv",
            "missing_required_columns",
            "2025-02-04T09:00:00",
        ),
    ],
    "landing_files": [
        {"file_name": "1_2025_01_sales.csv", "content": make_sales_csv("N")}
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"), bronze_sales=SALES, **OTHER_TABLES
    )


def test_top_products_breaks_ties_by_lowest_id(spark, data_dir):
    sales_df = inputs.sales(spark, data_dir)
    products_df = inputs.products(spark, data_dir)
    assert collect_sorted_rows(
        top_products_by_revenue(sales_df, products_df, top=1)
    ) == [(10, "Tea", 50)]
