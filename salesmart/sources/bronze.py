"""The bronze table and its ingest ledger, committed together for each load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, zeroifnull

from salesmart.columns import MERGED_IN_COLUMN
from salesmart.operators.bronze_rows import (
    ledger_entries_from_bronze,
    with_extra_columns,
)
from salesmart.operators.joins import lookup_join
from salesmart.sources import storage
from salesmart.sources.warehouse import BATCH_COLUMN, Warehouse
from salesmart.tables import BRONZE_SALES, INGEST_LEDGER

# Marks a load that resets both tables. Contains the path of an adopted external table, if any.
RESET_MARKER = "_RESET"
# Marks a load that supersedes all earlier rows and ledger entries with the same file names.
REPLACES_MARKER = "_REPLACES"

# Bookmark that stores the ID of the first load merged into silver.
_MERGED_FROM = "merged_from"


class BronzeLayer:
    """Manage loads as numbered batches of both tables, with the ledger batch as the commit record.

    Rows without a ledger batch are uncommitted and ignored. The next load reuses their ID and
    overwrites them, so a failure between the two writes causes no data loss or duplicates.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def loads(self, marker: str | None = None) -> list[str]:
        """Return sorted IDs of loads committed since the last reset, optionally by ``marker``."""
        committed = set(self.warehouse.batches(INGEST_LEDGER))
        last_reset = max(
            committed.intersection(self.warehouse.batches(BRONZE_SALES, RESET_MARKER)),
            default="",
        )
        if marker:
            committed.intersection_update(self.warehouse.batches(BRONZE_SALES, marker))
        return sorted(load_id for load_id in committed if load_id >= last_reset)

    def next_load(self) -> str:
        """Return the zero-padded ID of the next load to commit."""
        return f"{int(max(self.warehouse.batches(INGEST_LEDGER), default=0)) + 1:09d}"

    def ledger(self) -> DataFrame:
        """Return one ledger entry per loaded file. The ledger is empty before the first load."""
        ledger_df = self.warehouse.read_numbered(INGEST_LEDGER, self.loads())
        return self._without_replaced(ledger_df, "filename")

    def rows(self, all_columns: bool = False) -> DataFrame:
        """Read the bronze table. With ``all_columns``, include extra columns from any header."""
        df = self.stored_rows(self.loads(), all_columns)
        if not all_columns:
            return df
        extra_columns = (
            self.ledger().select(explode("extra_columns")).distinct().collect()
        )
        return with_extra_columns(df, sorted(name for (name,) in extra_columns))

    def stored_rows(
        self, load_ids: Sequence[str], all_columns: bool = False
    ) -> DataFrame:
        """Read the given loads. With ``all_columns``, extra values remain in a single map column.

        ``MERGED_IN_COLUMN`` is present only if the warehouse uses incremental merges.
        """
        spark = self.warehouse.spark
        reset_ids = self.loads(RESET_MARKER)
        df = self.warehouse.read_numbered(BRONZE_SALES, load_ids, all_columns)
        for reset_id in set(reset_ids).intersection(load_ids):
            if path := storage.read_marker(spark, self._marker(reset_id, RESET_MARKER)):
                external_df = spark.read.parquet(
                    storage.escape_glob(path), mergeSchema=all_columns
                )
                external_df = external_df.withColumn(BATCH_COLUMN, lit(int(reset_id)))
                combined_df = df.unionByName(external_df, allowMissingColumns=True)
                df = combined_df if all_columns else combined_df.select(*df.columns)

        merged_from = self.warehouse.bookmark(_MERGED_FROM)
        if not merged_from:
            return self._without_replaced(df.drop(MERGED_IN_COLUMN), "_source_file")
        # Rows written by a reset or replacement load keep their stored MERGED_IN_COLUMN value.
        load_id = col(BATCH_COLUMN)
        rewritten_ids = [*map(int, reset_ids + self.loads(REPLACES_MARKER))]
        stored_merged_in = (
            col(MERGED_IN_COLUMN) if MERGED_IN_COLUMN in df.columns else None
        )
        merged_in = when(
            (load_id >= int(merged_from)) & ~load_id.isin(rewritten_ids), load_id
        ).otherwise(stored_merged_in)
        return self._without_replaced(
            df.withColumn(MERGED_IN_COLUMN, merged_in), "_source_file"
        )

    def merge_from(self, load_id: str) -> None:
        """Treat loads from ``load_id`` onward as upserts, keeping any earlier merge bookmark."""
        merged_from = self.warehouse.bookmark(_MERGED_FROM)
        if not merged_from or load_id < merged_from:
            self.warehouse.set_bookmark(_MERGED_FROM, load_id)

    def forget_merges(self) -> None:
        """Clear the merge bookmark so that loads are no longer treated as upserts."""
        self.warehouse.set_bookmark(_MERGED_FROM, "")

    def stage(self, df: DataFrame) -> DataFrame:
        """Write the next load's rows without committing them, and return them as stored."""
        return self.warehouse.append(BRONZE_SALES, df, self.next_load())

    def commit(
        self, ledger_df: DataFrame, marker: str | None = None, marker_text: str = ""
    ) -> str:
        """Commit the staged rows by writing their ledger entries, and return the load ID.

        With ``RESET_MARKER``, the load replaces both tables on commit. Earlier load folders are no
        longer read but remain on disk until deleted manually. For a reset, ``marker_text`` may be
        the path of an external Parquet table to include in the load without copying it.
        """
        load_id = self.next_load()
        empty_ledger_df = self.warehouse.read_batches(INGEST_LEDGER, [])
        if marker:
            storage.write_marker(
                self.warehouse.spark, self._marker(load_id, marker), marker_text
            )
        self.warehouse.append(
            INGEST_LEDGER, ledger_df.to(empty_ledger_df.schema), load_id
        )
        return load_id

    def add_table(
        self, df: DataFrame, run_ts: datetime, marker: str | None = None
    ) -> str:
        """Load rows that already have the bronze schema, with one ledger entry per file."""
        return self.commit(ledger_entries_from_bronze(self.stage(df), run_ts), marker)

    def _without_replaced(self, df: DataFrame, file_column: str) -> DataFrame:
        if replacement_ids := self.loads(REPLACES_MARKER):
            ledger_df = self.warehouse.read_numbered(INGEST_LEDGER, replacement_ids)
            by_file = ledger_df.groupBy(col("filename").alias(file_column))
            df = lookup_join(
                df, by_file.agg(F.max(BATCH_COLUMN).alias("_since")), file_column
            )
            df = df.filter(col(BATCH_COLUMN) >= zeroifnull("_since"))
        return df.drop(BATCH_COLUMN, "_since")

    def _marker(self, load_id: str, marker: str) -> str:
        return f"{self.warehouse.batch_path(BRONZE_SALES, load_id)}/{marker}"
