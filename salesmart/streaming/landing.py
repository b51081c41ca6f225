"""Streaming ingestion of landing files."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmart import tables
from salesmart.clock import make_batch_name, to_utc
from salesmart.operators import routing
from salesmart.plans.bronze import audit_rejects, load_files, read_files
from salesmart.session import default_settings
from salesmart.sources import landing
from salesmart.sources.bronze import BronzeLayer
from salesmart.sources.storage import get_file_listing_settings, materialize
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import await_jobs, start_job

FILES_PER_BATCH = 10_000
# A long-running job lists the whole folder only at this interval, to audit files the stream skips.
BATCHES_PER_AUDIT = 100


def ingest_arrivals(
    warehouse: Warehouse,
    landing_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Validate and load new files exactly once, until caught up or at trigger interval ``every``.

    Each micro-batch is one load with its ledger entries. Replays are idempotent because files in
    the ledger are skipped. The stream sees each file name once, so files must arrive atomically.
    Batch ingestion, which can alternate with this job, picks up files that are corrected in place.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark duplicates a batch's files for each file name that contains a bracket or asterisk.
        listing_df = materialize(batch_df.distinct())
        filenames_df = listing_df.select(col("file_name").alias("filename"))
        ledger_df = (
            BronzeLayer(warehouse).ledger().join(filenames_df, "filename", "left_semi")
        )
        files_df, lines_df = read_files(
            listing_df, ledger_df, warehouse.read_batches(tables.ROUTED_FILES, [])
        )
        _audit_new_rejects(warehouse, files_df)
        load_files(warehouse, files_df, to_utc(), lines=lines_df)
        if every and batch_id % BATCHES_PER_AUDIT == 0:
            _audit_ignored_files(warehouse, landing_dir)

    file_stream = landing.stream_files(warehouse.spark, landing_dir, files_per_batch)
    # A file stream uses the caller's session settings as they are when it lists its files.
    with default_settings(warehouse.spark, get_file_listing_settings(warehouse.spark)):
        await_jobs(
            start_job(warehouse, "landing_ingest", file_stream, load_batch, every=every)
        )
    _audit_ignored_files(warehouse, landing_dir)


def _audit_new_rejects(warehouse: Warehouse, files_df: DataFrame) -> None:
    audited_df = warehouse.read(tables.REJECTED_FILES).select(
        col("filename").alias("path")
    )
    new_rejects_df = files_df.filter(routing.is_rejected()).join(
        audited_df.distinct(), "path", "left_anti"
    )
    if not new_rejects_df.isEmpty():
        now = to_utc()
        audit_rejects(
            warehouse, new_rejects_df, now, make_batch_name(now, uuid.uuid4().hex)
        )


def _audit_ignored_files(warehouse: Warehouse, landing_dir: str) -> None:
    """Record empty and hidden files as rejected, since Spark's file stream skips them."""
    is_ignored = (col("file_size") == 0) | col("file_name").rlike("^[_.]")
    ignored_df = landing.list_files(warehouse.spark, landing_dir).filter(is_ignored)
    _audit_new_rejects(
        warehouse,
        routing.route_by_name(ignored_df).fillna(routing.MISSING_COLUMNS, "outcome"),
    )
