"""Streaming jobs produce the same tables regardless of batching, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from salesmart import tables
from salesmart.columns import SALE_KEY
from salesmart.queries import silver_sql, streams, streams_sql
from salesmart.queries.inputs_sql import build_statement
from salesmart.sources import storage
from salesmart.sources.bronze import BronzeLayer
from salesmart.streaming.landing import ingest_arrivals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_table_file,
    assert_matches_sql,
    parse_utc,
    interrupted,
    collect_sorted_rows,
    sale,
    make_sales_csv,
    snapshot_mtimes,
    collect_sql_rows,
    write_files,
    write_tables,
)

NUM_BATCHES = 3


def run_batches_with_replay(query, warehouse, base_dir, fault, in_time_order=False):
    """Restart ``query`` for each input batch. The second fails after a write and is replayed."""
    inputs = generate_edge_case_tables()
    streaming_inputs = {
        name: inputs.pop(name) for name in ("bronze_sales", "ingest_ledger")
    }
    if in_time_order:
        streaming_inputs["bronze_sales"].sort(key=lambda row: row["_bronze_ts"])
        streaming_inputs["ingest_ledger"].sort(key=lambda entry: entry[-1])
    else:
        Random(2).shuffle(streaming_inputs["bronze_sales"])

    data_dir = write_tables(base_dir / "data", **inputs)
    for batch_index in range(NUM_BATCHES):
        for name, rows in streaming_inputs.items():
            start, end = (
                len(rows) * bound // NUM_BATCHES
                for bound in (batch_index, batch_index + 1)
            )
            add_table_file(data_dir, name, rows[start:end])
        if batch_index == 1:
            with interrupted(*fault, after=True), pytest.raises(
                StreamingQueryException
            ):
                query(warehouse.spark, data_dir, warehouse.root)
        else:
            result_df = query(warehouse.spark, data_dir, warehouse.root)
    return result_df, data_dir


@pytest.mark.parametrize(
    ("query", "fault"),
    [
        (streams.stream_silver_upsert, ("swap_files", tables.LIVE_ORDER_LINES)),
        (streams.stream_revenue_by_state, ("append", tables.LIVE_TOTALS)),
        (streams.stream_seller_activity, ("replace_files", tables.LIVE_SELLER_SPELLS)),
        (streams.stream_ingest_monitor, ("rewrite", tables.LIVE_INGEST_MONITOR)),
        (streams.stream_load_confirmation, ("replace_files", tables.LIVE_LOADS)),
    ],
)
def test_restarted_stream_matches_batch_result(warehouse, tmp_path, query, fault):
    in_time_order = query is streams.stream_load_confirmation
    result_df, data_dir = run_batches_with_replay(
        query, warehouse, tmp_path, fault, in_time_order
    )
    assert_matches_sql(
        result_df, data_dir, getattr(streams_sql, query.__name__.upper())
    )


def test_dedup_emits_sales_and_quarantines_invalid_rows_exactly_once(
    warehouse, tmp_path
):
    fault = ("append", tables.LIVE_SALES)
    sales_df, data_dir = run_batches_with_replay(
        streams.stream_sales_dedup, warehouse, tmp_path, fault
    )

    assert_matches_sql(
        sales_df.drop("discount", "source_file"), data_dir, streams_sql.FLAGGED_SALES
    )
    columns = [*SALE_KEY, "discount", "source_file"]
    valid_rows = collect_sql_rows(
        data_dir, build_statement(f"SELECT {', '.join(columns)} FROM valid")
    )
    assert set(collect_sorted_rows(sales_df, *columns)) <= set(valid_rows)
    quarantine_df = warehouse.read(tables.QUARANTINE).drop("run_ts")
    assert_matches_sql(quarantine_df, data_dir, silver_sql.SALES_QUARANTINE)


def test_landing_files_are_ingested_or_rejected_exactly_once(warehouse, tmp_path):
    # Synthetic files. One name includes brackets because Spark treats them as a glob pattern.
    valid_files = {
        "1_2025_01_sales [a].csv": make_sales_csv("A"),
        "2_2025_01_sales.csv": make_sales_csv("B"),
    }
    invalid_files = {
        "3_2025_01_sales.csv": "",
        "4_2025_01_sales.csv": "order_id\n",
        "_hidden.csv": "x",
    }
    landing_dir = write_files(tmp_path / "landing", valid_files | invalid_files)
    fault = interrupted("append", tables.INGEST_LEDGER, after=True)
    with fault, pytest.raises(StreamingQueryException):
        ingest_arrivals(warehouse, landing_dir)
    shared_dir = Path(storage.get_shared_folder(warehouse.spark).removeprefix("file:"))
    scratch_dirs_before = set(shared_dir.glob("scratch-*"))

    write_files(Path(landing_dir), {"5_2025_01_sales.csv": make_sales_csv("C", "C")})
    write_files(
        Path(landing_dir) / "year=2024",
        {"6_2024_01_sales.csv": make_sales_csv("archived")},
    )
    for _ in range(2):
        ingest_arrivals(warehouse, landing_dir)

    assert collect_sorted_rows(BronzeLayer(warehouse).rows(), "order_id") == [
        ("A",),
        ("B",),
        ("C",),
        ("C",),
    ]
    assert collect_sorted_rows(BronzeLayer(warehouse).ledger(), "row_count") == [
        (1,),
        (1,),
        (2,),
    ]
    rejected_files = collect_sorted_rows(
        warehouse.read(tables.REJECTED_FILES), "filename"
    )
    assert [Path(path).name for (path,) in rejected_files] == sorted(invalid_files)
    assert set(shared_dir.glob("scratch-*")) == scratch_dirs_before


def test_ingest_with_trigger_interval_polls_until_stopped(spark, warehouse, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {})
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(
            ingest_arrivals, warehouse, landing_dir, every="1 second"
        )
        while not (spark.streams.active or ingest_future.done()):
            time.sleep(0.1)
        (streaming_query,) = spark.streams.active
        try:
            for seller_id, order_id in ((1, "A"), (2, "B")):
                (tmp_path / "upload").write_text(make_sales_csv(order_id))
                (tmp_path / "upload").rename(
                    f"{landing_dir}/{seller_id}_2025_01_sales.csv"
                )
                streaming_query.processAllAvailable()
        finally:
            streaming_query.stop()
        ingest_future.result()
    assert collect_sorted_rows(BronzeLayer(warehouse).rows(), "order_id") == [
        ("A",),
        ("B",),
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_silver_upsert, tables.LIVE_ORDER_LINES),
        (streams.stream_seller_activity, tables.LIVE_SELLER_SPELLS),
    ],
)
def test_batch_does_not_rewrite_files_of_other_sellers(
    spark, warehouse, tmp_path, query, table
):
    data_dir = write_tables(tmp_path / "data", bronze_sales=[sale(seller=1)])
    query(spark, data_dir, warehouse.root)
    initial_mtimes = snapshot_mtimes(warehouse.path(table))
    for day in ("2025-01-10", "2025-01-20"):
        add_table_file(data_dir, "bronze_sales", [sale(seller=2, sale_date=day)])
        result_df = query(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(result_df, "seller_id") == [(1,), (2,)]
    assert initial_mtimes.items() <= snapshot_mtimes(warehouse.path(table)).items()


def test_ledger_entry_older_than_watermark_is_logged(
    spark, warehouse, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "data")
    for event_time in (
        "2025-06-10T00:00:00",
        "2025-06-11T00:00:00",
        "2025-06-09T12:00:00",
    ):
        add_table_file(
            data_dir, "bronze_sales", [sale(_bronze_ts=parse_utc(event_time))]
        )
        add_table_file(
            data_dir,
            "ingest_ledger",
            [("1_2025_01_sales.csv", 1, 2025, 1, 1, event_time)],
        )
        assert "came too late" not in caplog.text
        streams.stream_load_confirmation(
            spark, data_dir, warehouse.root, disorder="1 hour"
        )
    assert "came too late" in caplog.text
