"""Sales data quality audits: rejections, duplicates, key conflicts, late arrivals and outliers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from salesmart.columns import BUSINESS_KEY, PERIOD, SALE_KEY, STATUSES
from salesmart.functions.money import money_sum, net_sum, percentage, round_total
from salesmart.functions.periods import period_index, sale_month_index
from salesmart.functions.sales import (
    completed_revenue,
    is_cancelled,
    is_completed,
    is_implausibly_dated,
    is_late_arriving,
)
from salesmart.operators.cleaning import (
    deduplicate,
    is_valid,
    rejection_reason,
    validation_rules,
)
from salesmart.operators.dimensions import DEFAULT_CALENDAR
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import compute_exact_medians
from salesmart.sources.storage import materialize

PRICE_OUTLIER_FACTOR = 20.0
MIN_SALES_FOR_PRICE = 5


def profile_silver(sales: DataFrame) -> DataFrame:
    """Return row count, total amount (all statuses) and cancellations per seller and file month."""
    return sales.groupBy("seller_id", *PERIOD).agg(
        F.count("*").alias("total_rows"),
        round_total(money_sum("amount")).alias("total_revenue"),
        count_if(is_cancelled()).alias("cancelled"),
    )


def cleaning_funnel(typed_rows: DataFrame) -> DataFrame:
    """Count bronze rows by outcome (``fate``): rejection reason, duplicate, late or timely sale."""
    # Reduce each invalid row's key to its rejection reason, so rows that fail for the same reason
    # are treated as duplicates. A single deduplication pass then counts every outcome.
    reason, copies = col("reason"), col("copies")
    key_cols = {name: when(reason.isNull(), col(name)) for name in SALE_KEY}
    keyed = typed_rows.withColumn("reason", rejection_reason()).withColumns(
        {**key_cols, "status": coalesce(reason, "status")}
    )
    outcome_counts = {
        **{name: when(col("status") == name, copies) for name in validation_rules()},
        "duplicate": when(col("status").isin(*STATUSES), copies - 1),
        "late_sale": when(is_late_arriving(), 1),
        "timely_sale": when(~is_late_arriving(), 1),
    }
    totals = deduplicate(keyed).agg(
        F.sum(copies).alias("all_rows"),
        *(
            zeroifnull(F.sum(count)).alias(outcome)
            for outcome, count in outcome_counts.items()
        ),
    )
    share = percentage(col("bronze_rows"), col("all_rows"))
    outcomes = totals.unpivot("all_rows", list(outcome_counts), "fate", "bronze_rows")
    return outcomes.select("fate", "bronze_rows", share.alias("share_pct"))


def audit_discounts(sales: DataFrame) -> DataFrame:
    """Summarise discounts on completed sales per seller and count negative or excessive ones.

    Discounts are not validated, so a negative or excessive one silently distorts net revenue.
    """
    discount = col("discount")
    total_discount, gross = (
        round_total(money_sum(name)) for name in ("discount", "amount")
    )
    return (
        sales.filter(is_completed())
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("sale_rows"),
            count_if(discount > 0).alias("discounted_rows"),
            count_if(discount < 0).alias("negative_discounts"),
            count_if(discount > col("amount")).alias("excessive_discounts"),
            percentage(total_discount, gross).alias("discount_pct"),
            round_total(net_sum()).alias("net_revenue"),
        )
    )


def duplicates_by_file(typed_rows: DataFrame) -> DataFrame:
    """Count each file's rejected rows, within-file and cross-file duplicates, and retained rows."""
    # Give all invalid rows a null key so that both aggregations below share one shuffle.
    key_cols = [when(col("valid"), col(name)).alias(name) for name in SALE_KEY]
    key_counts = (
        typed_rows.withColumn("valid", is_valid())
        .groupBy(*key_cols, "source_file")
        .agg(F.count("*").alias("rows"))
    )
    is_sale = col("order_id").isNotNull()
    file_counts = key_counts.groupBy("source_file").agg(
        F.sum("rows").alias("bronze_rows"),
        F.sum(when(is_sale, col("rows")).otherwise(0)).alias("valid_rows"),
        count_if(is_sale).alias("sales"),
    )
    retained_counts = (
        key_counts.groupBy(*SALE_KEY)
        .agg(F.min(struct("source_file", "rows"))["source_file"].alias("source_file"))
        .groupBy("source_file")
        .agg(count_if(is_sale).alias("kept_rows"))
    )
    n_valid = col("valid_rows")
    n_distinct = col("sales")
    n_retained = zeroifnull("kept_rows")
    return file_counts.join(retained_counts, "source_file", "left").select(
        "source_file",
        "bronze_rows",
        (col("bronze_rows") - n_valid).alias("rejected_rows"),
        (n_valid - n_distinct).alias("repeats_within"),
        (n_distinct - n_retained).alias("repeats_across"),
        n_retained.alias("kept_rows"),
        try_divide((n_valid - n_retained) * 100, n_valid).alias("duplicate_pct"),
    )


def find_business_key_conflicts(sales: DataFrame) -> DataFrame:
    """Return the order lines that still have multiple versions after deduplication."""
    order_lines = sales.groupBy(*BUSINESS_KEY).agg(
        F.count("*").alias("versions"),
        count_distinct("source_file").alias("files"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *(count_if(col("status") == status).alias(status) for status in STATUSES),
    )
    observed_statuses = [when(col(status) > 0, status) for status in sorted(STATUSES)]
    return order_lines.filter(col("versions") > 1).select(
        *BUSINESS_KEY,
        "versions",
        col("completed").alias("completed_versions"),
        "files",
        concat_ws(",", *observed_statuses).alias("statuses"),
        "min_amount",
        "max_amount",
    )


def summarize_late_arrivals(sales: DataFrame) -> DataFrame:
    """Aggregate late-arriving sales by file month and ``months_late`` (negative if postdated)."""
    months_late = (period_index() - sale_month_index()).alias("months_late")
    return (
        sales.filter(is_late_arriving())
        .groupBy(*PERIOD, months_late)
        .agg(
            F.count("*").alias("late_rows"),
            count_distinct("seller_id").alias("sellers"),
            round_total(completed_revenue()).alias("revenue"),
        )
    )


def find_date_dimension_gaps(
    sales: DataFrame, calendar: tuple[date, date] = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the sale dates that fall outside the date dimension's ``calendar`` range."""
    return (
        sales.filter(~col("sale_date").between(*calendar))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("sale_rows"),
            count_distinct("seller_id").alias("sellers"),
        )
        .withColumn("implausible", is_implausibly_dated())
    )


def compare_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare row counts and completed revenue per file month between two fact table snapshots."""
    previous_totals, current_totals = (
        snapshot.groupBy(*PERIOD).agg(
            F.count("*").alias(f"rows_{suffix}"),
            round_total(completed_revenue()).alias(f"revenue_{suffix}"),
        )
        for suffix, snapshot in (("then", previous), ("now", current))
    )
    measures = ["rows_then", "rows_now", "revenue_then", "revenue_now"]
    joined = previous_totals.join(current_totals, list(PERIOD), "full")
    return joined.fillna(0, measures).select(*PERIOD, *measures)


def find_unit_price_outliers(
    valid: DataFrame,
    factor: float = PRICE_OUTLIER_FACTOR,
    min_sales: int = MIN_SALES_FOR_PRICE,
) -> DataFrame:
    """Return sales whose unit price is over ``factor`` times above or below the product's median.

    ``valid`` may contain duplicates. The second pass over it deduplicates only the outliers.
    """
    price = col("amount") / col("quantity")
    median = col("median_price")
    medians = compute_exact_medians(
        deduplicate(valid).withColumn("price", price), "product_id", "price"
    )
    baseline_prices = medians.filter(col("rows") >= min_sales).select(
        "product_id", col("median").alias("median_price")
    )
    return (
        lookup_join(valid, materialize(baseline_prices), "product_id", "inner")
        .filter((price > median * factor) | (price < median / factor))
        .select(*SALE_KEY, price.alias("unit_price"), median)
        .distinct()
    )
