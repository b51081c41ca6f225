"""Read and write operations for a warehouse of plain Parquet tables.

Every write is safe to retry. A table or batch becomes visible only once Spark has written its
success marker, so jobs never read partial output from a failed attempt. Each table supports only
one writer at a time.
"""

import json
from collections.abc import Iterable, Sequence
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, substring_index, xxhash64
from pyspark.sql.types import StructType

from salesmart.session import SMALL_SPLITS, default_settings, create_local_df
from salesmart.sources import storage
from salesmart.tables import Table

_SUCCESS_MARKER = "_SUCCESS"
BATCH_COLUMN = "_batch"
_BATCH_PREFIX = f"{BATCH_COLUMN}="
_STAGING = "staging"
_SUPERSEDED = "superseded"
_BOOKMARKS = "bookmarks"
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"

# Keeping one writer open per partition avoids sorting rows that are already clustered. One
# month's late-arriving sales can span many periods.
_WRITE_SETTINGS = {**SMALL_SPLITS, "spark.sql.maxConcurrentOutputFileWriters": 24}


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its last write did not finish."""


def build_partition_filter(table: Table, partitions: Iterable[tuple]) -> Column:
    """Build a predicate that selects the given partitions and allows partition pruning."""
    partition_keys = ["/".join(map(str, values)) for values in partitions]
    return concat_ws("/", *table.partition_by).isin(partition_keys)


def relative_file_path(table: Table) -> Column:
    """Return each row's file path relative to the table. Filtering on it prunes other files."""
    return substring_index("_metadata.file_path", "/", -1 - len(table.partition_by))


def balanced(table: Table, rows: DataFrame, slices: int = 1) -> DataFrame:
    """Rebalance rows for writing: small partitions become one file and large ones are split.

    Spark splits partitions at arbitrary rows. Hashing into ``slices`` buckets first keeps rows with
    the same ``sort_by`` value in one file, which improves compression and aggregation.
    """
    sort_columns = [*table.partition_by, *table.sort_by]
    if slices > 1:
        bucketed_df = rows.withColumn(
            "_slice", pmod(xxhash64(*table.sort_by), lit(slices))
        )
        rebalanced_df = bucketed_df.hint(
            "rebalance", *table.partition_by, "_slice"
        ).drop("_slice")
    else:
        rebalanced_df = rows.hint("rebalance", *table.partition_by)
    return (
        rebalanced_df.sortWithinPartitions(*sort_columns)
        if sort_columns
        else rebalanced_df
    )


class Warehouse:
    """The tables below ``root``; by default a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else storage.generate_unique_path(spark, "warehouse")
        )

    def path(self, table: Table) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{table.name}"

    def batch_path(self, table: Table, batch: str) -> str:
        """Return the path of one batch of an append-only table."""
        return f"{self.path(table)}/{_BATCH_PREFIX}{batch}"

    def table_names(self, prefix: str = "") -> list[str]:
        """Return the names of stored tables that start with ``prefix``."""
        marker_paths = storage.glob(self.spark, self.root, f"*/{_SUCCESS_MARKER}")
        batch_paths = storage.glob(self.spark, self.root, f"*/{_BATCH_PREFIX}*")
        names = {path.split("/")[-2] for path in marker_paths + batch_paths}
        return sorted(name for name in names if name.startswith(prefix))

    def has(self, table: Table) -> bool:
        """Return whether an overwrite-mode table has been fully written."""
        return storage.exists(self.spark, f"{self.path(table)}/{_SUCCESS_MARKER}")

    def batches(self, table: Table, marker: str = _SUCCESS_MARKER) -> list[str]:
        """Return the sorted names of batches with ``marker`` (completed batches by default)."""
        marker_paths = storage.glob(
            self.spark, self.path(table), f"{_BATCH_PREFIX}*/{marker}"
        )
        return sorted(
            path.split("/")[-2].removeprefix(_BATCH_PREFIX) for path in marker_paths
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table. An append-only table with no batches returns an empty DataFrame."""
        if table.appended:
            return self.read_batches(table, self.batches(table))
        if not self.has(table) or self._pending(table):
            raise IncompleteTableError(
                f"{self.path(table)} is incomplete; run its job again."
            )
        return self._scan([self.path(table)], table.schema)

    def read_batches(
        self, table: Table, batches: Sequence[str], all_columns: bool = False
    ) -> DataFrame:
        """Read batches with the declared schema, or merge schemas if ``all_columns`` is set."""
        if not batches:
            return create_local_df(self.spark, [], table.schema)
        folders = [self.batch_path(table, batch) for batch in batches]
        return self._scan(folders, None if all_columns else table.schema)

    def read_numbered(
        self, table: Table, batches: Sequence[str], all_columns: bool = False
    ) -> DataFrame:
        """Read numbered batches like ``read_batches``, adding the number as ``BATCH_COLUMN``."""
        schema = f"{table.schema}, {BATCH_COLUMN} int"
        if not batches:
            return create_local_df(self.spark, [], schema)
        folders = [self.batch_path(table, batch) for batch in batches]
        return self._scan(
            folders, None if all_columns else schema, basePath=self.path(table)
        )

    def append(self, table: Table, rows: DataFrame, batch: str) -> DataFrame:
        """Append a batch idempotently and return it as stored."""
        folder = self.batch_path(table, batch)
        _write_parquet(rows, folder)
        return self._scan([folder], rows.schema)

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return it as stored. ``rows`` must not read from that table."""
        if self._pending(table):
            storage.write_marker(self.spark, self._journal(table))
        _write_parquet(rows, self.path(table), table.partition_by)
        return self._scan([self.path(table)], rows.schema)

    def rewrite(
        self, table: Table, rows: DataFrame, partitions: Iterable[tuple] = ((),)
    ) -> None:
        """Overwrite partitions or an unpartitioned table. ``rows`` may read from that table."""
        self.recover(table)
        folders = {_build_partition_path(table, values) for values in partitions}
        files = self._files(table, self.path(table))
        self.replace_files(
            table, rows, [file for file in files if dirname(file) in folders]
        )

    def replace_files(
        self, table: Table, rows: DataFrame, stale_files: Sequence[str]
    ) -> None:
        """Replace ``stale_files`` with ``rows``. See ``relative_file_path`` for the path format.

        The rows are written once, to a staging folder, and journaled before the table is modified.
        A failure before that leaves the table unchanged; after it, ``recover`` completes the swap.
        """
        if not self.has(table):
            self.overwrite(table, rows)
            return
        with storage.staging_folder(
            self.spark, f"{self.root}/{_STAGING}"
        ) as staging_dir:
            _write_parquet(rows, staging_dir, table.partition_by)
            entry = {"folder": staging_dir, "outdated": list(stale_files)}
            storage.write_marker(self.spark, self._journal(table), json.dumps(entry))
            self.recover(table)

    def recover(self, table: Table) -> None:
        """Complete any pending file replacement. Writers call this before reading the table."""
        if entry := self._pending(table):
            self.swap_files(table, entry["folder"], entry["outdated"])
            storage.write_marker(self.spark, self._journal(table))

    def swap_files(
        self, table: Table, staging_dir: str, stale_files: Sequence[str]
    ) -> None:
        """Move staged files into a table and archive the stale ones.

        If all files in a partition are stale, its whole folder is archived. This is idempotent.
        """
        table_dir = self.path(table)
        archive_dir = f"{self.root}/{_SUPERSEDED}/{table.name}/{basename(staging_dir)}"
        for file in self._files(table, staging_dir):
            storage.move(self.spark, f"{staging_dir}/{file}", f"{table_dir}/{file}")
        current_files = set(self._files(table, table_dir))
        retained_dirs = {"", *map(dirname, current_files.difference(stale_files))}
        files_to_archive = current_files.intersection(stale_files)
        for path in {
            file if dirname(file) in retained_dirs else dirname(file)
            for file in files_to_archive
        }:
            storage.move(self.spark, f"{table_dir}/{path}", f"{archive_dir}/{path}")

    def bookmark(self, name: str) -> str:
        """Return a job's saved bookmark value, or an empty string if it is not set."""
        return storage.read_marker(self.spark, f"{self.root}/{_BOOKMARKS}/{name}")

    def set_bookmark(self, name: str, value: str) -> None:
        """Save a bookmark value for a job's next run."""
        storage.write_marker(self.spark, f"{self.root}/{_BOOKMARKS}/{name}", value)

    def _journal(self, table: Table) -> str:
        return f"{self.root}/{_STAGING}/{table.name}.json"

    def _pending(self, table: Table) -> dict | None:
        text = storage.read_marker(self.spark, self._journal(table))
        return json.loads(text) if text else None

    def _files(self, table: Table, folder: str) -> list[str]:
        depth = len(table.partition_by)
        paths = storage.glob(self.spark, folder, "*=*/" * depth + "*.parquet")
        return ["/".join(path.split("/")[-1 - depth :]) for path in paths]

    def _scan(
        self, folders: Sequence[str], schema: str | StructType | None, **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(**options)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.parquet(*map(storage.escape_glob, folders))


def _write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    writer = (
        rows.write.mode("overwrite")
        .option(
            "compression", rows.sparkSession.conf.get(_CODEC_CONFIG_KEY, None) or "zstd"
        )
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        writer.parquet(folder, partitionBy=list(partition_by) or None)


def _build_partition_path(table: Table, values: Sequence) -> str:
    return "/".join(
        f"{name}={value}" for name, value in zip(table.partition_by, values)
    )
