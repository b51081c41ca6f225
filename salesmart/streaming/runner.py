"""Shared helpers for running streaming jobs and mitigating key skew in stateful operators."""

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.session import default_settings, is_local, create_local_df
from salesmart.sources.storage import get_file_listing_settings, short_lived_scratch
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# State grows with the data, so store it in RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job buffers rows until a watermark passes, so an empty micro-batch has nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, object]:
    settings = get_file_listing_settings(spark)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    return _STATE_STORE_SETTINGS | settings


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``write_batch``.

    The query resumes from the checkpoint for ``name``. It stops once the available input is
    processed, unless ``every`` sets a processing-time trigger interval. After a failure Spark
    replays the last batch with the same batch ID, so ``write_batch`` must be idempotent.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's session disables adaptive query execution, and with it skew join
        # handling. The union moves the batch into the warehouse's session.
        with short_lived_scratch(spark):
            write_batch(
                create_local_df(spark, [], batch_df.schema).union(batch_df), batch_id
            )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, _get_stream_settings(spark)):
        return writer.start()


def await_jobs(*jobs: StreamingQuery) -> None:
    """Wait for jobs to terminate, logging a warning for each batch that dropped late rows.

    If one job fails, the others are stopped and its error is raised.
    """
    last_batch_ids = dict.fromkeys(jobs, -1)
    try:
        all_terminated = False
        while not all_terminated:
            all_terminated = all([job.awaitTermination(1) for job in jobs])
            last_batch_ids = {
                job: _warn_of_late_rows(job, batch_id)
                for job, batch_id in last_batch_ids.items()
            }
    finally:
        for job in jobs:
            job.stop()


def _warn_of_late_rows(job: StreamingQuery, last_batch_id: int) -> int:
    """Log counts of late rows dropped after ``last_batch_id`` and return the last ID checked."""
    batches = [
        p for p in job.recentProgress if p.batchId > last_batch_id and p.numInputRows
    ]
    for progress in batches:
        if late_count := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.warning(
                "Batch %d dropped %d rows that came too late.",
                progress.batchId,
                late_count,
            )
    return max((progress.batchId for progress in batches), default=last_batch_id)


def deduplicate_within_arrow_batches(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle and without state.

    Streaming deduplication has no map-side combine, so all duplicates of a key would be shuffled
    to one task. This limits them to one per Arrow batch of several thousand rows.
    """
    key_names = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_names)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_names, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key. With no watermark, arbitrarily late duplicates are detected."""
    return deduplicate_within_arrow_batches(df, key_columns).dropDuplicates(
        list(key_columns)
    )
