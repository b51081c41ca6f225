"""Seller trend metrics, computed from sales aggregated by seller and file month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from salesmart.functions.money import (
    negate_total,
    percentage,
    round_total,
    total_sum,
    total_to_double,
)
from salesmart.functions.periods import month_label, period_columns, period_index
from salesmart.functions.sales import completed_revenue, is_cancelled, is_completed
from salesmart.operators.answers import (
    INACTIVE_AFTER_DAYS,
    days_since,
    seller_month_revenue,
)
from salesmart.operators.dimensions import UNKNOWN
from salesmart.operators.ordering import with_rank
from salesmart.sources.storage import materialize


def aggregate_seller_months(sales: DataFrame) -> DataFrame:
    """Aggregate status counts, revenue and last completed sale by seller and ``month`` index."""
    return sales.groupBy("seller_id", period_index().alias("month")).agg(
        count("*").alias("sales"),
        count_if(is_completed()).alias("completed"),
        count_if(is_cancelled()).alias("cancelled"),
        completed_revenue().alias("total"),
        total_to_double(completed_revenue()).alias("revenue"),
        F.max(when(is_completed(), col("sale_date"))).alias("last_sale"),
    )


def build_scorecard(
    sales: DataFrame, sellers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute revenue, rank, activity, cancellation and revenue decline metrics for each seller.

    ``sellers`` must have one row per registered ID. As in the gold dimension, sellers without sales
    are included, and unregistered sellers are named Unknown.
    """
    revenue_window = Window.partitionBy("seller_id", col("completed") > 0).orderBy(
        "month"
    )
    current, lag_1, lag_2 = (
        lag(round_total(col("total")), n).over(revenue_window) for n in range(3)
    )
    totals = (
        aggregate_seller_months(sales)
        .withColumn("second_drop", (current < lag_1) & (lag_1 < lag_2))
        .groupBy("seller_id")
        .agg(
            round_total(total_sum(col("total"))).alias("revenue"),
            count("*").alias("active_months"),
            percentage(F.sum("cancelled"), F.sum("sales")).alias("cancel_pct"),
            F.max("last_sale").alias("last_sale"),
            count_if("second_drop").alias("drop_months"),
        )
    )
    is_unregistered = col("registered").isNull()
    seller_name = when(is_unregistered, UNKNOWN).otherwise(col("seller_name"))
    scorecard = (
        sellers.select(
            "seller_id", "seller_name", "state", lit(True).alias("registered")
        )
        .join(totals, "seller_id", "full")
        .withColumns({"seller_name": seller_name, "is_unregistered": is_unregistered})
        .withColumn(
            "inactive", days_since(col("last_sale"), as_of) > INACTIVE_AFTER_DAYS
        )
        .fillna(
            {"revenue": 0.0, "active_months": 0, "drop_months": 0, "inactive": False}
        )
    )
    return with_rank(materialize(scorecard), "revenue", "revenue_rank").select(
        "seller_id",
        "seller_name",
        "state",
        "is_unregistered",
        "revenue",
        "revenue_rank",
        "active_months",
        "cancel_pct",
        "last_sale",
        "inactive",
        "drop_months",
    )


def compute_calendar_growth(sales: DataFrame) -> DataFrame:
    """Compute MoM and YoY revenue growth per seller, filling missing calendar months with zero."""
    seller_window = Window.partitionBy("seller_id")
    revenue_month = col("earned_in")
    fill_end = coalesce(
        lead(revenue_month).over(seller_window.orderBy(revenue_month)) - 1,
        revenue_month,
    )
    filled_months = (
        seller_month_revenue(sales)
        .withColumn("earned_in", period_index())
        .withColumn("until", fill_end)
        .withColumn("month", explode(sequence(revenue_month, "until")))
        .withColumn(
            "revenue", when(col("month") == revenue_month, col("revenue")).otherwise(0)
        )
    )

    def pct_change(months_back: int) -> Column:
        baseline = lag("revenue", months_back).over(seller_window.orderBy("month"))
        return try_divide(F.round(col("revenue") - baseline, 2) * 100, baseline)

    return filled_months.select(
        "seller_id",
        *period_columns(col("month")),
        "revenue",
        pct_change(1).alias("mom_pct"),
        pct_change(12).alias("yoy_pct"),
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down each file month's change in completed revenue from the previous calendar month.

    The five components sum to the change: sellers that are ``new``, have ``returned`` after a gap,
    have ``grown``, have ``shrunk``, or have ``lapsed`` (losing the previous month's revenue).
    Returns one row per month from the first to the last month with completed sales.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    month = col("month")
    revenue = col("revenue")
    total = col("total")
    month_gap = month - lag(month).over(seller_window)
    prev_revenue = lag(revenue).over(seller_window)
    cause = (
        when(month_gap.isNull(), "new")
        .when(month_gap > 1, "returned")
        .when(revenue >= prev_revenue, "grown")
        .otherwise("shrunk")
    )
    next_cause = when(
        lead(month).over(seller_window) == month + 1, lead("cause").over(seller_window)
    )
    classified_months = (
        aggregate_seller_months(sales.filter(is_completed()))
        .withColumn("cause", cause)
        .withColumn("next_cause", next_cause.otherwise("lapsed"))
    )
    # Each month's revenue is added to that month's change and subtracted from the next month's.
    current_entry = (month, "cause", total)
    reversal_entry = (month + 1, "next_cause", negate_total(total))
    change = col("change")
    causes = ("new", "returned", "grown", "shrunk", "lapsed")
    filters = {"revenue": change["rough"] > 0} | {
        name: col("cause") == name for name in causes
    }
    # The last row only holds lapses after the final sales month. Its lead is null, so explode drops it.
    month_range = sequence(month, lead(month).over(Window.orderBy(month)) - 1)
    is_gap_month = col("shown") > month
    return (
        classified_months.select(
            stack(lit(2), *current_entry, *reversal_entry).alias(
                "month", "cause", "change"
            )
        )
        .groupBy(month)
        .agg(
            *(
                round_total(total_sum(change, condition)).alias(name)
                for name, condition in filters.items()
            )
        )
        .withColumn("until_next", month_range)
        .withColumn("shown", explode("until_next"))
        .select(
            *period_columns(col("shown")),
            *(
                when(is_gap_month, 0).otherwise(col(name)).alias(name)
                for name in filters
            ),
        )
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly seller retention, with cohorts defined by each seller's first sales month."""
    cohort_month = F.min("month").over(Window.partitionBy("seller_id"))
    activity = (
        aggregate_seller_months(sales)
        .withColumn("started", cohort_month)
        .groupBy("started", (col("month") - col("started")).alias("months_since"))
        .agg(count("*").alias("active_sellers"))
    )
    # All sellers in a cohort are active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_sellers").over(Window.partitionBy("started"))
    return activity.select(
        month_label(col("started")).alias("cohort"),
        "months_since",
        "active_sellers",
        cohort_size.alias("cohort_sellers"),
        (col("active_sellers") / cohort_size).alias("retention"),
    )
