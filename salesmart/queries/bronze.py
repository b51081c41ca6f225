"""Audit and repair queries for landing files and the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import load_audit, misfiled, resent_files, revisions, routing
from salesmart.plans.bronze import repair_bronze
from salesmart.queries import inputs
from salesmart.sources.extracts import read_table
from salesmart.sources.landing import archived_headers, archived_lines
from salesmart.sources.warehouse import Warehouse


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per seller and file month."""
    return load_audit.profile_bronze(inputs.bronze(spark, data_dir))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct CSV header that sellers send, with its missing and extra columns."""
    files = archived_headers(read_table(spark, data_dir, "landing_files"))
    return routing.header_drift(routing.route_by_name(files))


def skipped_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files whose sales have changed but that ingestion skips as already loaded."""
    archive = read_table(spark, data_dir, "landing_files")
    return revisions.find_skipped_revisions(
        routing.route_by_content(routing.route_by_name(archived_headers(archive))),
        archived_lines(archive),
        inputs.ledger(spark, data_dir),
        inputs.bronze(spark, data_dir),
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is in bronze and the ledger exactly once, with equal row counts."""
    bronze = inputs.bronze(spark, data_dir)
    ledger = inputs.ledger(spark, data_dir)
    return load_audit.reconcile_ledger(bronze, ledger)


def bronze_repair_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite bronze by period without duplicate file loads; return before and after row counts."""
    return repair_bronze(
        Warehouse(spark, warehouse_dir), inputs.bronze(spark, data_dir)
    )


def rejected_files_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file ever rejected, showing whether it has since been loaded."""
    rejected = read_table(spark, data_dir, "rejected_files")
    return load_audit.rejection_backlog(rejected, inputs.ledger(spark, data_dir))


def missing_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months between each seller's first and last delivery."""
    return load_audit.find_missing_deliveries(inputs.ledger(spark, data_dir))


def delivery_lag(
    spark: SparkSession,
    data_dir: str,
    due_within_days: int = load_audit.DUE_WITHIN_DAYS,
) -> DataFrame:
    """Measure file arrival lag after month end, to show when a month's figures are reliable."""
    return load_audit.delivery_lag(inputs.ledger(spark, data_dir), due_within_days)


def ingest_volume_alerts(
    spark: SparkSession, data_dir: str, factor: float = load_audit.VOLUME_ALERT_FACTOR
) -> DataFrame:
    """Find seller-months with a spike or drop in delivered row count."""
    return load_audit.detect_volume_anomalies(inputs.ledger(spark, data_dir), factor)


def misfiled_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files duplicated under another seller's id, whose sales are double-counted."""
    return misfiled.find_misfiled_duplicates(inputs.read_valid_rows(spark, data_dir))


def resent_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share sales and so must be reprocessed or withdrawn together."""
    return resent_files.group_resent_files(inputs.read_valid_rows(spark, data_dir))
