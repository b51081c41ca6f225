"""Queries for the eleven standard business questions.

``sales`` may be cleaned bronze rows, the silver fact or the gold fact. ``sellers`` and
``products`` have one row per registered id. Every query aggregates first, so joins and windows
process one row per dimension member or month, regardless of seller skew. Small results are
sorted; per-seller results are left unsorted to avoid an extra shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lag, lit, struct, when

from salesmart.clock import to_utc
from salesmart.columns import PERIOD
from salesmart.functions.money import (
    as_total,
    money_sum,
    percentage_change,
    round_total,
    rounded_mean,
    total_sum,
)
from salesmart.functions.periods import period_index
from salesmart.functions.sales import cancelled_percentage, is_cancelled, is_completed
from salesmart.operators.dimensions import UNKNOWN
from salesmart.operators.facts import with_state

TOP_N = 5
INACTIVE_AFTER_DAYS = 30


def condense(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pre-aggregate completed sales on the ``by`` columns, with an exact ``total`` per group.

    The result can replace ``sales`` in any query on completed sales that groups by these
    columns or a subset of them, so several queries can share one scan of the fact table.
    """
    if "total" not in sales.columns:
        sales = sales.withColumns(
            {"total": as_total(col("amount")), "sale_rows": lit(1)}
        )
    return (
        sales.filter(is_completed())
        .groupBy(*by)
        .agg(
            lit("completed").alias("status"),
            total_sum(col("total")).alias("total"),
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("quantity").alias("quantity"),
            F.max("sale_date").alias("sale_date"),
        )
    )


def _total_revenue() -> Column:
    return round_total(col("total")).alias("total_revenue")


def _top_n(df: DataFrame, key: str, measure: str, top: int) -> DataFrame:
    return df.orderBy(desc(measure), key).limit(top)


def _aggregate_top_n(
    sales: DataFrame, key: str, measure: str, measure_expr: Column, top: int
) -> DataFrame:
    return _top_n(
        condense(sales, [key]).select(key, measure_expr.alias(measure)),
        key,
        measure,
        top,
    )


def _with_seller_name(df: DataFrame, sellers: DataFrame) -> DataFrame:
    seller_names = sellers.select("seller_id", struct("seller_name").alias("entry"))
    name = when(col("entry").isNull(), UNKNOWN).otherwise(col("entry.seller_name"))
    return df.join(seller_names, "seller_id", "left").select(
        "seller_id", name.alias("seller_name"), *df.drop("seller_id").columns
    )


def _top_products(
    sales: DataFrame, products: DataFrame, measure: str, measure_expr: Column, top: int
) -> DataFrame:
    joined = _aggregate_top_n(sales, "product_id", measure, measure_expr, top).join(
        products, "product_id", "left"
    )
    return _top_n(
        joined.select("product_id", "product_name", measure), "product_id", measure, top
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return the revenue and count of completed sales per file month."""
    monthly_totals = condense(sales, PERIOD).withColumnRenamed(
        "sale_rows", "total_orders"
    )
    return monthly_totals.select(*PERIOD, _total_revenue(), "total_orders").orderBy(
        *PERIOD
    )


def average_ticket(sales: DataFrame) -> DataFrame:
    """Return the mean amount of completed sales, per order line rather than per order."""
    mean = rounded_mean(money_sum("amount"), count("*"))
    return sales.filter(is_completed()).agg(mean.alias("avg_ticket"))


def top_products_by_revenue(
    sales: DataFrame, products: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top products by completed revenue. Unregistered ones appear with a null name."""
    return _top_products(sales, products, "total_revenue", _total_revenue(), top)


def top_products_by_quantity(
    sales: DataFrame, products: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top products by units in completed sales, breaking ties by lowest id."""
    return _top_products(sales, products, "total_quantity", col("quantity"), top)


def top_sellers(sales: DataFrame, sellers: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top sellers by completed revenue, breaking ties by lowest id."""
    top_totals = _aggregate_top_n(
        sales, "seller_id", "total_revenue", _total_revenue(), top
    )
    return _top_n(
        _with_seller_name(top_totals, sellers), "seller_id", "total_revenue", top
    )


def recurring_sellers(sales: DataFrame) -> DataFrame:
    """Count sellers with sales in multiple file months (Recorrente) and in only one (Novo)."""
    is_recurring = F.min(period_index()) < F.max(period_index())
    seller_types = sales.groupBy("seller_id").agg(
        when(is_recurring, "Recorrente").otherwise("Novo").alias("tipo")
    )
    return seller_types.groupBy("tipo").agg(count("*").alias("quantidade"))


def cancelled_share(sales: DataFrame) -> DataFrame:
    """Return the total sales count, the cancelled count and the cancellation percentage."""
    return sales.agg(
        count("*").alias("total"),
        F.sum(is_cancelled().cast("int")).alias("cancelados"),
        cancelled_percentage().alias("pct_cancelados"),
    )


def revenue_by_state(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return completed revenue per seller state, grouping sellers without a state under null."""
    state_totals = condense(
        with_state(condense(sales, ["seller_id"]), sellers), ["state"]
    )
    return state_totals.select("state", _total_revenue()).orderBy(desc("total_revenue"))


def days_since(start_date: Column, as_of: date | None) -> Column:
    """Return the number of days from ``start_date`` to ``as_of`` (default: today in UTC)."""
    return datediff(lit(as_of or to_utc().date()), start_date)


def inactive_sellers(
    sales: DataFrame,
    sellers: DataFrame,
    as_of: date | None = None,
    after_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """Return sellers whose last completed sale is more than ``after_days`` days before ``as_of``.

    ``as_of`` defaults to today in UTC.
    """
    inactive = (
        sales.filter(is_completed())
        .groupBy("seller_id")
        .agg(F.max("sale_date").alias("last_sale"))
        .withColumn("days_inactive", days_since(col("last_sale"), as_of))
        .filter(col("days_inactive") > after_days)
    )
    return _with_seller_name(inactive, sellers)


def seller_month_revenue(sales: DataFrame) -> DataFrame:
    """Return rounded ``revenue`` for each seller and file month with completed sales."""
    monthly_totals = condense(sales, ["seller_id", *PERIOD])
    return monthly_totals.select(
        "seller_id", *PERIOD, _total_revenue().alias("revenue")
    )


def _lagged_revenue(offset: int) -> Column:
    return lag("revenue", offset).over(Window.partitionBy("seller_id").orderBy(*PERIOD))


def month_over_month(sales: DataFrame) -> DataFrame:
    """Compare each seller's monthly revenue with their previous month that had completed sales."""
    prev_revenue = col("prev_revenue")
    return (
        seller_month_revenue(sales)
        .withColumn("prev_revenue", _lagged_revenue(1))
        .filter(prev_revenue.isNotNull())
        .withColumn("mom_pct", percentage_change(col("revenue"), prev_revenue))
    )


def consecutive_drops(sales: DataFrame) -> DataFrame:
    """Return seller months with a second consecutive revenue drop, skipping months without any."""
    return (
        seller_month_revenue(sales)
        .withColumns({"prev1": _lagged_revenue(1), "prev2": _lagged_revenue(2)})
        .filter((col("revenue") < col("prev1")) & (col("prev1") < col("prev2")))
    )
