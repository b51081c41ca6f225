"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from salesmart.functions import money, parsing, periods
from salesmart.session import create_local_df
from tests.support import collect_sorted_rows, settings


def assert_maps_to_expected(spark, column_fn, cases: dict, data_type="string"):
    df = create_local_df(spark, list(enumerate(cases)), f"place int, value {data_type}")
    results = collect_sorted_rows(df.select("place", column_fn(col("value"))))
    assert dict(zip(cases, (result for _, result in results))) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_integer(spark, either_ansi_mode):
    valid_cases = {
        "7": 7,
        " +007\t": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [None, "", "2.0", "1e3", "1 2", "7L", "٣", "\xa07", str(2**63)]
    assert_maps_to_expected(
        spark, parsing.parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_decimal(spark, either_ansi_mode):
    valid_cases = {"1.5": 1.5, " .5 ": 0.5, "5.": 5.0, "-2E+2": -200.0, "1e-3": 0.001}
    invalid_inputs = [
        None,
        "",
        ".",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1e",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert_maps_to_expected(
        spark, lambda text: parsing.finite_or_null(parsing.parse_decimal(text)), cases
    )


def test_parse_date(spark, either_ansi_mode):
    invalid_inputs = [
        None,
        "2025-02-29",
        "2025-1-3",
        "2025",
        " 2025-01-03",
        "2025-01-03 09:00:00",
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert_maps_to_expected(spark, parsing.parse_date, cases)


def test_timestamps_without_offset_default_to_utc(spark):
    cases = {
        "2025-03-02T04:10:09.250000": datetime(2025, 3, 2, 4, 10, 9, 250_000),
        "2025-03-02 04:10Z": datetime(2025, 3, 2, 4, 10),
        "2025-03-02T04:10:00-03:00": datetime(2025, 3, 2, 7, 10),
        "2025-03-02T25:00:00": None,
        "now": None,
    }
    assert_maps_to_expected(spark, parsing.parse_utc_time, cases)


def test_month_label_handles_year_boundary(spark):
    december = periods.month_index(2024, 12)
    assert_maps_to_expected(
        spark,
        periods.month_label,
        {december: "2024-12", december + 1: "2025-01"},
        "int",
    )


def test_sums_are_exact_and_round_half_up(spark):
    amounts_df = create_local_df(spark, [(0.335,)] * 3, "amount double")
    assert (
        amounts_df.agg(money.round_total(money.money_sum("amount"))).first()[0] == 1.01
    )


def test_ratios_are_rounded_only_once(spark):
    cases = {
        Decimal("49999996"): 0.0,
        Decimal("50000000"): 0.01,
        Decimal("-50000000"): -0.01,
    }
    assert_maps_to_expected(
        spark,
        lambda numerator: money.rounded_ratio(numerator, lit(10**10)),
        cases,
        "decimal(20,0)",
    )


def test_percentages_round_half_up(spark, either_ansi_mode):
    cases = {123456.79: 61728.4, -0.03: -0.02, 0.0: 0.0, 1e40: 5e39}
    assert_maps_to_expected(
        spark,
        lambda numerator: money.percentage(numerator, lit(200.0)),
        cases,
        "double",
    )
    assert_maps_to_expected(
        spark,
        lambda denominator: money.percentage(lit(1), denominator),
        {0: None, 8: 12.5},
        "int",
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.00499999999996], 0.0),
        ([20000000000000.0, 0.005], 20000000000000.01),
        ([1e18, 0.005, -1e18], 0.01),
        ([9e18] * 20, 1.8e20),
        ([1e300, 1.0], 1e300),
        ([None], 0.0),
    ],
)
def test_two_stage_aggregation_preserves_precision(
    spark, either_ansi_mode, amounts, total
):
    df = create_local_df(spark, [*enumerate(amounts)], "place int, amount double")
    subtotals_df = df.groupBy(col("place") < 2).agg(
        money.money_sum("amount").alias("part")
    )
    assert (
        subtotals_df.agg(money.round_total(money.total_sum(col("part")))).first()[0]
        == total
    )


def test_mean_rounds_correctly_for_large_totals(spark):
    df = create_local_df(spark, [(1.005e16,), (-0.01,)], "amount double")
    assert (
        df.agg(money.rounded_mean(money.money_sum("amount"), lit(10**16))).first()[0]
        == 1.0
    )
