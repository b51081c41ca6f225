"""Tests that jobs on a persisted warehouse avoid unnecessary shuffles and file listings."""

import io
import re
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path
from threading import Barrier, Lock

import pyarrow.parquet as pq
import pytest

from salesmart import tables
from salesmart.columns import MERGED_IN_COLUMN
from salesmart.operators import joins
from salesmart.operators.upsert import flag_superseded_sales
from salesmart.plans import gold, silver
from salesmart.plans.revisions import reload_from_landing
from salesmart.queries.streams import stream_silver_upsert
from salesmart.session import SMALL_SPLITS, default_settings, run_concurrently
from salesmart.sources import storage
from salesmart.sources.bronze import BronzeLayer
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import sales as sales_streams
from salesmart.streaming.landing import ingest_arrivals
from tests.support import (
    LARGE_TABLE_CONF,
    make_dataframe,
    collect_sorted_rows,
    sale,
    make_sales_csv,
    settings,
    write_files,
    write_tables,
)

_STDOUT_LOCK = Lock()


def get_query_plan(df) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_sales_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange\nInput .*amount#", plan))


@pytest.fixture(autouse=True)
def registers_beyond_sparks_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def written(monkeypatch) -> dict[tables.Table, list[str]]:
    """Capture the query plan of each write, keyed by table."""
    plans = defaultdict(list)

    def wrap_write(write_fn):
        def record_plan(warehouse, table, df, *args):
            plans[table].append(get_query_plan(df))
            return write_fn(warehouse, table, df, *args)

        return record_plan

    for method in ("overwrite", "replace_files"):
        monkeypatch.setattr(Warehouse, method, wrap_write(getattr(Warehouse, method)))
    return plans


@pytest.mark.parametrize(("room", "shuffles"), [(1 << 20, 0), (0, 3)])
def test_gold_shuffles_sales_only_if_dimension_exceeds_broadcast_limit(
    warehouse, refresh, written, monkeypatch, room, shuffles
):
    refresh(sale("A"), sale("B", seller=2, product_id="11"))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    fact_df = gold.build_star(warehouse)
    assert collect_sorted_rows(fact_df, "state", "product_name") == [
        ("SP", "Tea"),
        (None, None),
    ]
    assert count_sales_shuffles(*written[tables.GOLD_SALES]) == shuffles


def test_rebuild_prefilters_sales_before_joining_corrections(bronze):
    appended_df = bronze(sale("A"), sale("B")).selectExpr(
        "*", f"int(null) AS {MERGED_IN_COLUMN}"
    )
    merged_df = bronze(sale("A", amount="5")).selectExpr(
        "*", f"2 AS {MERGED_IN_COLUMN}"
    )
    sales_df = flag_superseded_sales(appended_df.union(merged_df))
    assert "bit_or" in get_query_plan(sales_df)
    assert collect_sorted_rows(sales_df, "order_id", "amount", "superseded") == [
        ("A", 5.0, False),
        ("A", 10.0, True),
        ("B", 10.0, False),
    ]


def test_jobs_sharing_a_default_setting_run_concurrently(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    barrier = Barrier(2, timeout=20)

    def job() -> str:
        with default_settings(spark, {key: 5}):
            barrier.wait()
            return spark.conf.get(key)

    assert run_concurrently(spark, job, job) == ["5", "5"]
    assert spark.conf.get(key, None) is None


def test_merge_rewrites_unchanged_rows_without_shuffle(
    warehouse, refresh, bronze, written
):
    refresh(sale("A"), sale("B"))
    silver.merge_batch(warehouse, bronze(sale("A", amount="5")))
    silver_df = warehouse.read(tables.SILVER_SALES)
    assert collect_sorted_rows(silver_df, "order_id", "amount") == [
        ("A", 5.0),
        ("B", 10.0),
    ]
    plan = written[tables.SILVER_SALES][-1]
    assert plan.index("Scan parquet") < plan.index(" Exchange")


@pytest.fixture
def landing_dir(tmp_path) -> str:
    files = {
        f"{seller_id}_2025_01_sales.csv": make_sales_csv("A") for seller_id in range(40)
    }
    return write_files(tmp_path / "landing", files)


@pytest.fixture
def lookups(spark, monkeypatch) -> list[int]:
    """Capture the partition discovery parallelism in effect for each `scan_files` call."""
    parallelism_per_call = []
    scan_files = storage.scan_files

    def record_parallelism(*args):
        parallelism = spark.conf.get(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        )
        parallelism_per_call.append(int(parallelism))
        return scan_files(*args)

    monkeypatch.setattr(storage, "scan_files", record_parallelism)
    return parallelism_per_call


def test_stream_reads_files_once_and_caps_listing_parallelism(
    spark, warehouse, landing_dir, lookups
):
    ingest_arrivals(warehouse, landing_dir)
    assert BronzeLayer(warehouse).rows().count() == 40
    assert lookups == [spark.sparkContext.defaultParallelism] * 2


def test_register_refresh_updates_flags_without_shuffling_sales(
    spark, warehouse, refresh, written
):
    refresh(sale("A"), sale("B", seller=2))
    sellers_df = make_dataframe(
        spark, "seller_register", [(2, "bo", "rj"), (2, "bo", "sp")]
    )
    products_df = make_dataframe(spark, "product_register", [("10", "tea", "food")])
    assert silver.refresh_registers(warehouse, sellers_df, products_df) == [(2025, 1)]
    silver_df = warehouse.read(tables.SILVER_SALES)
    assert collect_sorted_rows(silver_df, "order_id", "seller_registered") == [
        ("A", False),
        ("B", True),
    ]
    assert count_sales_shuffles(written[tables.SILVER_SALES][-1]) == 0


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, warehouse, chosen, codec
):
    table = tables.Table("numbers")
    with settings(spark, chosen):
        warehouse.overwrite(table, spark.range(5, numPartitions=1))
    (file,) = Path(warehouse.path(table)).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_large_partition_is_split_into_files_by_seller(
    spark, warehouse, refresh, monkeypatch
):
    monkeypatch.setattr(silver, "ROWS_PER_SLICE", 20)
    with settings(spark, LARGE_TABLE_CONF):
        report = refresh(
            *(
                sale(order_id, seller_id)
                for seller_id in range(20)
                for order_id in "ABCDE"
            )
        )
    silver_df = warehouse.read(tables.SILVER_SALES)
    seller_file_pairs = set(
        collect_sorted_rows(silver_df, "seller_id", "_metadata.file_path")
    )
    assert report.silver_rows == silver_df.count() == 100
    assert (
        len(seller_file_pairs) == 20
        and len({file for _, file in seller_file_pairs}) > 1
    )


def test_silver_shuffles_sales_only_to_deduplicate_and_repartition(refresh, written):
    assert refresh(sale("A"), sale("A"), sale("B", seller=2)).silver_rows == 2
    assert count_sales_shuffles(*written[tables.SILVER_SALES]) == 2


def test_stream_backlog_is_partitioned_by_size_not_core_count(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, bronze_sales=[sale(str(order_id)) for order_id in range(2000)]
    )
    (file,) = Path(data_dir, "bronze_sales.parquet").iterdir()
    monkeypatch.setitem(
        SMALL_SPLITS, "spark.sql.files.maxPartitionBytes", file.stat().st_size // 5
    )
    partition_counts = []
    fold_into = sales_streams.fold_into

    def record_partition_count(warehouse, table, df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        fold_into(warehouse, table, df, *args)

    monkeypatch.setattr(sales_streams, "fold_into", record_partition_count)
    assert stream_silver_upsert(spark, data_dir).count() == 2000
    assert min(partition_counts) >= 5


def test_seller_and_product_totals_are_shuffled_once(warehouse, refresh, written):
    refresh(sale("A"), sale("B", period=(2025, 2)))
    gold.build_gold(warehouse)
    assert collect_sorted_rows(warehouse.read(tables.TOP_PRODUCTS_BY_REVENUE)) == [
        (10, "Tea", 20.0)
    ]
    for table in (tables.SELLER_TOTALS, tables.PRODUCT_TOTALS):
        assert [plan.count(") Exchange") for plan in written[table]] == [1]
