"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from salesmart import tables
from salesmart.operators import answers as answer_operators
from salesmart.plans.gold import build_star
from salesmart.queries import analytics, answers, bronze, inputs, quality, silver
from salesmart.sources.warehouse import build_partition_filter
from tests.support import LARGE_TABLE_CONF, sale, settings

# Expected number of shuffles for each query that runs as a single plan.
EXPECTED_SHUFFLE_COUNTS = {
    answers.avg_ticket: 2,
    answers.cancel_pct: 2,
    answers.recurring_sellers: 3,
    bronze.bronze_profile: 1,
    silver.dedup_max_discount: 1,
    silver.cleaning_funnel: 2,
    silver.silver_profile: 2,
    quality.seller_quality_gate: 3,
    analytics.seller_mom_calendar: 3,
    analytics.revenue_restatement: 3,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_bronze_is_scanned_once_with_column_pruning_and_no_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    (read_schema,) = re.findall(r"bronze_sales\.parquet.*ReadSchema: (.*)", plan)
    assert "note" not in read_schema and "channel" not in read_schema
    assert not re.search("Python|Arrow|Cartesian|Broadcast", plan)
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[query]


def test_aggregates_independent_of_deduplication_order_skip_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(answers.avg_ticket(spark, sample_dir))
    assert "Sort" not in plan and "_source_file" not in plan and "discount" not in plan


def test_each_column_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(inputs.sales(spark, sample_dir))
    for column in ("product_id", "quantity", "amount", "sale_date"):
        assert plan.count(f"RLIKE({column}#") == 1


def test_seller_windows_run_on_monthly_totals(spark, sample_dir, plan_of):
    plan = plan_of(answer_operators.consecutive_drops(inputs.sales(spark, sample_dir)))
    assert plan.count("Window") == 1
    assert plan.index("Window") < plan.index("partial_sum")


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(analytics.top_products_by_state(spark, sample_dir))
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan))
        == plan.count("Window [")
        == 3
    )


def test_period_filter_prunes_partitions(warehouse, refresh, plan_of):
    refresh(sale())
    fact_df = warehouse.read(tables.SILVER_SALES)
    plan = plan_of(
        fact_df.filter(
            build_partition_filter(tables.SILVER_SALES, [(2025, 1), (2025, 2)])
        )
    )
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


def test_warehouse_query_reads_gold_fact_table(spark, warehouse, refresh, plan_of):
    refresh(sale())
    build_star(warehouse)
    plan = plan_of(answers.avg_ticket(spark, warehouse.root))
    assert "gold_fact_sales" in plan and "bronze" not in plan
    assert "EqualTo(status,completed)" in plan and plan.count("Exchange") == 1
