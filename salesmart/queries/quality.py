"""Quality gate reports, which return the check results where a pipeline run would abort."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmart.operators import quality
from salesmart.operators.facts import flag_sales
from salesmart.plans import monitor
from salesmart.plans.gold import build_star
from salesmart.queries import inputs
from salesmart.sources.extracts import read_table
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _get_gate_outcomes(run_gate: Callable[[], DataFrame]) -> DataFrame:
    try:
        return run_gate()
    except monitor.QualityGateError as error:
        log.warning("%s", error)
        return error.outcomes


def quality_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema, run and log the seven standard checks, and return their outcomes."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.build_silver(warehouse, data_dir)
    build_star(warehouse)
    outcomes = _get_gate_outcomes(lambda: monitor.monitor_gold(warehouse))
    return outcomes.select("check_name", "result", "threshold", "status")


def quality_rules_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate and log the checks defined in the ``quality_rules`` table."""
    fact = flag_sales(
        inputs.sales(spark, data_dir),
        inputs.read_seller_entries(spark, data_dir),
        inputs.read_product_entries(spark, data_dir),
    )
    warehouse = Warehouse(spark, warehouse_dir)
    rules = read_table(spark, data_dir, "quality_rules")
    return _get_gate_outcomes(
        lambda: monitor.enforce_rules(warehouse, fact, rules)
    ).select(
        col("check_name").alias("rule_name"),
        "metric",
        "result",
        "threshold",
        "status",
        "aborts",
    )


def run_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one row summarising all sales to the run history, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    return monitor.record_run_metrics(warehouse, inputs.sales(spark, data_dir)).drop(
        "run_ts"
    )


def seller_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cancellation, registration and date checks for each seller."""
    sales = inputs.sales(spark, data_dir)
    sellers = inputs.read_seller_entries(spark, data_dir)
    return quality.seller_gate(sales, sellers)
