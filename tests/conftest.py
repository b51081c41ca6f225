"""Fixtures for a shared Spark session, test data directories and an empty warehouse per test."""

import os
from pathlib import Path

import pytest

from salesmart.plans.silver import refresh_silver
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import make_dataframe, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    session = build_session(
        "salesmart-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 40,000 sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to a small dataset with ties, duplicates, nulls and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def bronze(spark):
    """Return a function that builds a bronze DataFrame from the given rows."""
    return lambda *rows: make_dataframe(spark, "bronze_sales", rows)


@pytest.fixture
def refresh(spark, warehouse, bronze):
    """Build silver from the given bronze rows, with seller 1 and product 10 registered."""
    sellers = make_dataframe(
        spark, "seller_register", [(1, "ana", "sp"), (None, "nobody", None)]
    )
    products = make_dataframe(
        spark, "product_register", [("010", "tea", "food"), ("?", "none", None)]
    )
    return lambda *rows: refresh_silver(warehouse, bronze(*rows), sellers, products)
