"""Revenue aggregations by date, order and star schema dimension."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    explode,
    grouping_id,
    lit,
    row_number,
    sequence,
    stack,
    substring,
    zeroifnull,
)

from salesmart.columns import ORDER_KEY
from salesmart.functions.money import (
    money_sum,
    net_sum,
    round_total,
    total_sum,
    total_to_double,
)
from salesmart.functions.periods import month_label, period_index, sale_month_index
from salesmart.functions.sales import is_completed
from salesmart.operators.ordering import compute_exact_medians
from salesmart.sources.storage import materialize

DAYS_PER_WEEK = 7


def compute_restatement(sales: DataFrame) -> DataFrame:
    """Compare completed revenue by file month and sale month, with the amounts moved in and out."""
    month_pair_totals = (
        sales.filter(is_completed())
        .groupBy(period_index().alias("filed"), sale_month_index().alias("dated"))
        .agg(money_sum("amount").alias("total"))
    )
    unpivoted_months = stack(lit(2), "filed", lit(True), "dated", lit(False))
    is_reported = col("reported")
    is_moved = col("filed") != col("dated")
    filters = {
        "reported_revenue": is_reported,
        "dated_revenue": ~is_reported,
        "moved_out": is_reported & is_moved,
        "moved_in": ~is_reported & is_moved,
    }
    return (
        month_pair_totals.select("*", unpivoted_months.alias("month", "reported"))
        .groupBy(month_label(col("month")).alias("year_month"))
        .agg(
            *(
                round_total(total_sum(col("total"), filters[name])).alias(name)
                for name in filters
            )
        )
    )


def build_revenue_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of the gold fact table's completed sales over state, category and sale month.

    ``rolled_up`` is the grouping id: bits 4, 2 and 1 are set when the respective dimension is
    rolled up, which distinguishes subtotals from null values.

    Counting distinct orders in a plain cube would shuffle every sale eight times. Instead, one
    row per order is flagged in each group of each grouping set, and the flags are summed like any
    other measure. An order has one seller, so it can span categories and months but not states.
    """
    dimensions = ["state", "category", "year_month"]
    measures = {
        "sale_rows": count("*"),
        "units": F.sum("quantity"),
        "revenue": money_sum("amount"),
        "net_revenue": net_sum(),
    }

    def flag_first_order_row(*partition_cols: str) -> Column:
        sort_cols = [
            name for name in ("year_month", "category") if name not in partition_cols
        ]
        window = Window.partitionBy(*ORDER_KEY, *partition_cols).orderBy(*sort_cols)
        return (row_number().over(window) == 1).cast("int")

    # Order matters: the two low bits of ``rolled_up`` index into these flags.
    flags = {
        "in_cell": lit(1),
        "in_category": flag_first_order_row("category"),
        "in_month": flag_first_order_row("year_month"),
        "in_all": flag_first_order_row(),
    }
    money_cols = ["revenue", "net_revenue"]
    totals = [
        (total_sum if name in money_cols else F.sum)(col(name)).alias(name)
        for name in measures | flags
    ]
    cube = (
        fact.filter(is_completed())
        .groupBy(*ORDER_KEY, *dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .repartition(*ORDER_KEY)
        .withColumns(flags)
        .groupBy(*dimensions)
        .agg(*totals)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *totals)
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "sale_rows",
        array(*flags)[col("rolled_up") % len(flags)].alias("orders"),
        "units",
        *(round_total(col(name)).alias(name) for name in money_cols),
    )


def daily_revenue(
    sales: DataFrame, dim_date: DataFrame, calendar: tuple[date, date]
) -> DataFrame:
    """Add daily, trailing 7-day and year-to-date revenue to the date dimension for ``calendar``.

    The trailing and year-to-date totals include sales from before the calendar's start date.
    """
    start, end = calendar
    lookback_start = min(
        start - timedelta(DAYS_PER_WEEK - 1), start.replace(month=1, day=1)
    )
    daily_totals = (
        sales.filter(is_completed() & col("sale_date").between(lookback_start, end))
        .groupBy("sale_date")
        .agg(money_sum("amount").alias("total"))
    )
    rolling_totals = (
        daily_totals.withColumn(
            "age", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("sale_date", "age").cast("string").alias("date"))
        .agg(
            total_sum(col("total"), col("age") == 0).alias("of_day"),
            total_sum(col("total")).alias("of_week"),
        )
    )
    ytd_window = Window.partitionBy(substring("date", 1, 4)).orderBy("date")
    totals = {
        "revenue": col("of_day"),
        "revenue_7d": col("of_week"),
        "revenue_ytd": total_sum(col("of_day"), over=ytd_window),
    }
    return (
        dim_date.join(rolling_totals, "date", "full")
        .withColumns(
            {name: zeroifnull(round_total(total)) for name, total in totals.items()}
        )
        .filter(col("date_id").isNotNull())
        .select(*dim_date.columns, *totals)
    )


def order_value_stats(sales: DataFrame) -> DataFrame:
    """Return mean and exact median order value by the month of the order's first completed line."""
    orders = materialize(
        sales.filter(is_completed())
        .groupBy(*ORDER_KEY)
        .agg(
            F.min(sale_month_index()).alias("month"),
            money_sum("amount").alias("total"),
            count("*").alias("lines"),
        )
        .select(
            "month", "total", "lines", total_to_double(col("total")).alias("ticket")
        )
    )
    means = orders.groupBy("month").agg(
        (total_to_double(total_sum(col("total"))) / count("*")).alias("avg_ticket"),
        avg("lines").alias("avg_lines"),
    )
    return means.join(compute_exact_medians(orders, "month", "ticket"), "month").select(
        month_label(col("month")).alias("year_month"),
        col("rows").alias("orders"),
        "avg_ticket",
        col("median").alias("median_ticket"),
        "avg_lines",
    )
