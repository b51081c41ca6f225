"""Track which periods of a derived table are stale relative to its upstream table.

Jobs mark periods stale before writing, so a failure may cause extra refreshes but never a missed
one. ``None`` means all periods, and is the initial state of a table that has never been built.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from salesmart import tables
from salesmart.sources.warehouse import Warehouse, build_partition_filter

UPSTREAM_TABLES = {
    tables.GOLD_SALES: tables.SILVER_SALES,
    tables.SELLER_TOTALS: tables.GOLD_SALES,
    tables.PRODUCT_TOTALS: tables.GOLD_SALES,
}


def get_stale_periods(warehouse: Warehouse, table: tables.Table) -> list[tuple] | None:
    """Return the periods that changed upstream since the table was last refreshed."""
    periods = json.loads(warehouse.bookmark(f"stale_{table.name}") or "null")
    return periods and list(map(tuple, periods))


def set_stale_periods(
    warehouse: Warehouse, table: tables.Table, periods: list | None
) -> None:
    """Record the periods that the next ``renew`` call must rewrite for the table."""
    warehouse.set_bookmark(f"stale_{table.name}", json.dumps(periods))


def mark_downstream_stale(
    warehouse: Warehouse, source: tables.Table, periods: Iterable[tuple] | None
) -> None:
    """Mark periods as stale in all tables derived directly from ``source``."""
    for table in (
        table for table in UPSTREAM_TABLES if UPSTREAM_TABLES[table] == source
    ):
        existing = get_stale_periods(warehouse, table)
        combined = (
            None if None in (existing, periods) else sorted({*existing, *periods})
        )
        set_stale_periods(warehouse, table, combined)


def renew(
    warehouse: Warehouse, table: tables.Table, derive: Callable[[DataFrame], DataFrame]
) -> list[tuple] | None:
    """Refresh and return a table's stale periods, scanning only the matching upstream partitions.

    Rows are written with the partitioning that ``derive`` produces.
    """
    stale_periods = get_stale_periods(warehouse, table)
    source_df = warehouse.read(UPSTREAM_TABLES[table])
    mark_downstream_stale(warehouse, table, stale_periods)
    if stale_periods is None:
        warehouse.overwrite(table, derive(source_df))
    elif stale_periods:
        changed_df = source_df.filter(build_partition_filter(table, stale_periods))
        warehouse.rewrite(table, derive(changed_df), stale_periods)
    set_stale_periods(warehouse, table, [])
    return stale_periods
