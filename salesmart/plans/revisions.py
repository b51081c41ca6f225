"""Jobs that reload files revised by sellers after ingestion."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart import tables
from salesmart.clock import to_utc
from salesmart.columns import MERGED_IN_COLUMN
from salesmart.operators.bronze_rows import build_bronze_rows, build_ledger_entries
from salesmart.operators.joins import lookup_join
from salesmart.operators.revisions import find_skipped_revisions
from salesmart.plans.bronze import inspect_files
from salesmart.plans.gold import refresh_changed_periods
from salesmart.plans.silver import merge_loads
from salesmart.sources import landing
from salesmart.sources.bronze import REPLACES_MARKER, BronzeLayer
from salesmart.sources.storage import materialize
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def reload_revised_files(
    warehouse: Warehouse,
    files: DataFrame,
    lines: DataFrame,
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Reload and return the routed ``files`` whose sales have changed since ingestion.

    All bronze rows and ledger entries for those file names are replaced in one commit, and the old
    rows are saved to an audit table. Silver and gold then match a full rebuild, although only the
    orders in those files are reprocessed. Pending loads are also merged into silver. After a
    failure at any point, rerunning completes the reload.
    """
    bronze = BronzeLayer(warehouse)
    run_ts = to_utc(run_ts)
    stored_rows = bronze.stored_rows(bronze.loads(), all_columns=True)
    revisions = find_skipped_revisions(files, lines, bronze.ledger(), stored_rows)
    revised_files = materialize(files.join(revisions, "file_name", "left_semi"))
    load = None
    if not revised_files.isEmpty():
        file_names = revised_files.select(col("file_name").alias("_source_file"))
        old_rows = lookup_join(stored_rows, file_names, "_source_file", "left_semi")
        old_rows = warehouse.append(
            tables.BRONZE_REMOVED, old_rows, f"load-{bronze.next_load()}"
        )
        new_rows = build_bronze_rows(revised_files, lines, run_ts)
        if MERGED_IN_COLUMN in old_rows.columns:
            # Preserve each merged file's precedence so corrections apply in the original order.
            merge_order = old_rows.groupBy("_source_file").agg(
                F.max(MERGED_IN_COLUMN).alias(MERGED_IN_COLUMN)
            )
            new_rows = lookup_join(new_rows, merge_order, "_source_file")
        bronze.stage(new_rows)
        load = bronze.commit(
            build_ledger_entries(revised_files, run_ts), REPLACES_MARKER
        )
        log.info("Load %s replaces the rows of revised files.", load)
    merge_loads(warehouse, run_ts, since=load)
    refresh_changed_periods(warehouse, as_of, run_ts)
    return revised_files


def reload_from_landing(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run ``reload_revised_files`` on a folder, reading only ingested files with a new size or mtime."""
    ledger = BronzeLayer(warehouse).ledger()
    file_names = ledger.select(col("filename").alias("file_name"))
    loaded_files = landing.list_files(warehouse.spark, landing_dir).join(
        file_names, "file_name", "left_semi"
    )
    routed_files = inspect_files(
        loaded_files, ledger, warehouse.read_batches(tables.ROUTED_FILES, [])
    )
    candidate_files = routed_files.filter(col("header").isNotNull())
    lines = materialize(landing.read_lines(candidate_files).select("file_id", "line"))
    return reload_revised_files(
        warehouse, landing.still_as_listed(candidate_files), lines, as_of, run_ts
    )
