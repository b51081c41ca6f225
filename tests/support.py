"""Test helpers for building input tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesmart.columns import SALE_COLUMNS
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import Table

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")

_BRONZE_SCHEMA = {
    **dict.fromkeys([*SALE_COLUMNS, "channel", "note"], TEXT),
    "_seller_id": LONG,
    "_ref_year": pa.int32(),
    "_ref_month": pa.int32(),
    "_source_file": TEXT,
    "_bronze_ts": TIME,
}
_SELLER_SCHEMA = {"seller_id": LONG, "seller_name": TEXT, "state": TEXT}
SCHEMAS = {
    "bronze_sales": _BRONZE_SCHEMA,
    "bronze_increment": _BRONZE_SCHEMA,
    "landing_files": {"file_name": TEXT, "modified_at": TIME, "content": TEXT},
    "ingest_ledger": {
        "filename": TEXT,
        **dict.fromkeys(["seller_id", "ref_year", "ref_month", "row_count"], LONG),
        "processed_at": TEXT,
    },
    "rejected_files": dict.fromkeys(
        ["filename", "rejection_reason", "rejected_at"], TEXT
    ),
    "seller_register": _SELLER_SCHEMA,
    "product_register": dict.fromkeys(["product_id", "product_name", "category"], TEXT),
    "seller_updates": {**_SELLER_SCHEMA, "received_at": TIME},
    "quality_rules": {
        **dict.fromkeys(["rule_name", "metric", "comparison"], TEXT),
        "threshold": pa.float64(),
        "critical": pa.bool_(),
    },
}

SALES_CSV_HEADER = ",".join(SALE_COLUMNS)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sale(order="A", seller=1, period=(2025, 1), suffix="", **changes) -> dict:
    """Build a valid bronze row dated within ``period``, with column overrides from ``changes``."""
    year, month = period
    return {
        "order_id": order,
        "product_id": "10",
        "quantity": "1",
        "amount": "10.00",
        "status": "completed",
        "sale_date": f"{year}-{month:02d}-15",
        "_seller_id": seller,
        "_ref_year": year,
        "_ref_month": month,
        "_source_file": f"{seller}_{year}_{month:02d}_sales{suffix}.csv",
        "_bronze_ts": parse_utc("2025-06-01"),
        **changes,
    }


def make_sales_csv(
    *orders: str, day: str = "2025-01-15", status: str = "completed"
) -> str:
    """Return the contents of a well-formed sales CSV with one line per order."""
    return "\n".join(
        [
            SALES_CSV_HEADER,
            *(f"{order},10,1,10.00,,{status},{day}" for order in orders),
            "",
        ]
    )


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named schema from dicts or from tuples in column order."""
    columns = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def add_table_file(folder: Path | str, name: str, rows: Iterable[dict | tuple]) -> None:
    """Append rows to an input table in ``folder`` as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_table_file(folder, name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files to a landing folder byte for byte and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def snapshot_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each file under ``folder`` to its modification time, to detect what a job changed."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if getattr(value, "tzinfo", 0)
            else value
        )

    def sort_key(row: tuple) -> list:
        values = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [
            (value is None, value != value, value if value == value else 0)
            for value in values
        ]

    return sorted(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns)),
        key=sort_key,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last and timestamps as naive UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the result of ``run_sql`` in the same format as ``collect_sorted_rows``."""
    return _to_sorted_tuples(run_sql(data_dir, query))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-13)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns, types and rows match the SQL result, within floating-point tolerance."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert get_column_types(actual) == get_column_types(expected), (
        data_dir,
        get_column_types(actual),
        get_column_types(expected),
    )
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (data_dir, actual_row, expected_row)
    assert len(actual) == len(expected), (data_dir, len(actual), len(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Exercise large-table code paths on small inputs: no auto-broadcast joins or partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


class SimulatedFailure(RuntimeError):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def interrupted(
    method: str, table: Table, times: int = 1, after: bool = False
) -> Iterator[None]:
    """Make the next ``times`` calls to a ``Warehouse`` method fail for ``table``.

    The failure is raised before the method runs, or after it completes if ``after`` is set.
    """
    original = getattr(Warehouse, method)
    remaining_failures = iter(range(times))

    def inject_failure(warehouse, target, *args):
        if target != table or next(remaining_failures, None) is None:
            return original(warehouse, target, *args)
        if after:
            original(warehouse, target, *args)
        raise SimulatedFailure(f"{method} of {table.name}")

    with patch.object(Warehouse, method, inject_failure):
        yield
