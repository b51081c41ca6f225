"""Product rankings by state and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rint, row_number, try_divide, when

from salesmart.columns import PERIOD
from salesmart.functions.money import money_sum, round_total
from salesmart.functions.sales import is_completed
from salesmart.operators.answers import TOP_N
from salesmart.operators.facts import with_state
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import compute_running_totals

# Cumulative revenue percentage cutoffs for classes A and B.
ABC_THRESHOLDS = (80, 95)


def top_products_by_state(
    sales: DataFrame, sellers: DataFrame, products: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top products by completed revenue for each seller state and file month."""
    group_cols = ["state", *PERIOD]
    # Filtering on row_number lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_id")
    ranked = (
        with_state(sales.filter(is_completed()).drop("state"), sellers)
        .groupBy(*group_cols, "product_id")
        .agg(round_total(money_sum("amount")).alias("revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    enriched = lookup_join(
        ranked, products.select("product_id", "product_name"), "product_id"
    )
    return enriched.select(
        *group_cols, "place", "product_id", "product_name", "revenue"
    )


def assign_abc_classes(
    sales: DataFrame, thresholds: tuple[int, int] = ABC_THRESHOLDS
) -> DataFrame:
    """Rank products by completed revenue and classify each by the share of those ranked higher."""
    product_revenue = (
        sales.filter(is_completed())
        .groupBy("product_id")
        .agg(round_total(money_sum("amount")).alias("revenue"))
    )
    # Sum whole cents to avoid floating-point error.
    cents = rint(col("revenue") * 100)
    cumulative = col("cumulative")
    ranked, totals = compute_running_totals(
        product_revenue,
        [desc("revenue"), "product_id"],
        {"place": lit(1), "cumulative": cents},
    )
    total = lit(totals["cumulative"])
    below_a, below_b = (
        (cumulative - cents) * 100 < total * threshold for threshold in thresholds
    )
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        try_divide(cumulative, total).alias("cumulative_share"),
        when(below_a, "A").when(below_b, "B").otherwise("C").alias("abc_class"),
    )
