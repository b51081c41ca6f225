"""Seller churn prediction and revenue forecasting from sales history.

Both models use point-in-time features as of the end of each month with completed sales. They train
on earlier months whose outcome was known by the ``cutoff`` and score the cutoff month, so later
sales only affect the actual outcome column used for evaluation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from salesmart.functions.periods import month_index
from salesmart.models.fitting import fit_logistic_regression, fit_huber_regression
from salesmart.operators.sellers import aggregate_seller_months
from salesmart.sources.storage import materialize

CHURN_HORIZON_MONTHS = 3

# Keeps a forecast finite even for features far outside the training range.
_MAX_LOG_REVENUE = 100.0


def _features() -> dict[str, Column]:
    history = Window.partitionBy("seller_id").orderBy("month")
    trailing_quarter = history.rangeBetween(-2, 0)
    lagged_quarter = history.rangeBetween(-3, -1)
    log_sales = log1p("sales")
    log_revenue = log1p("revenue")
    active_log_revenue = when(col("completed") > 0, log_revenue)
    tenure = col("month") - F.min("month").over(history) + 1
    return {
        "log_sales": log_sales,
        "log_revenue": log_revenue,
        "recent_log_revenue": avg(active_log_revenue).over(trailing_quarter),
        "usual_log_revenue": avg(active_log_revenue).over(history),
        "usual_log_sales": avg(log_sales).over(history),
        "trend": zeroifnull(log_sales - avg(log_sales).over(lagged_quarter)),
        "cancel_share": F.sum("cancelled").over(trailing_quarter)
        / (F.sum("sales").over(trailing_quarter) + 2),
        "regularity": count("*").over(history) / (tenure + 1),
        "newness": 1 / tenure,
    }


def _build_training_and_scoring_sets(
    sales: DataFrame, cutoff: tuple[int, int], horizon: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the seller-months to train on, the seller-months to score, and the feature names."""
    features = _features()
    cutoff_month = month_index(*cutoff)
    horizon_window = (
        Window.partitionBy("seller_id").orderBy("month").rangeBetween(horizon, horizon)
    )
    outcomes = {
        "later_revenue": zeroifnull(F.sum("revenue").over(horizon_window)),
        "later_completed": zeroifnull(F.sum("completed").over(horizon_window)),
    }
    seller_months = materialize(
        aggregate_seller_months(sales)
        .withColumns({**features, **outcomes})
        .filter((col("completed") > 0) & (col("month") <= cutoff_month))
        .select("seller_id", "month", "revenue", *features, *outcomes)
    )
    train_df = seller_months.filter(col("month") + horizon <= cutoff_month)
    return train_df, seller_months.filter(col("month") == cutoff_month), list(features)


def churn_risk(
    sales: DataFrame, cutoff: tuple[int, int], horizon: int = CHURN_HORIZON_MONTHS
) -> DataFrame:
    """Predict how likely sellers active in the cutoff month are to be inactive ``horizon`` months later."""
    train_df, scoring_df, feature_cols = _build_training_and_scoring_sets(
        sales, cutoff, horizon
    )
    went_inactive = col("later_completed") == 0
    examples = train_df.withColumns(
        {"label": went_inactive.cast("int"), "weight": lit(1)}
    )
    return scoring_df.select(
        "seller_id",
        went_inactive.alias("went_inactive"),
        fit_logistic_regression(examples, feature_cols).alias("churn_probability"),
    )


def revenue_forecast(sales: DataFrame, cutoff: tuple[int, int]) -> DataFrame:
    """Return next month's forecast and actual revenue for sellers active in the cutoff month."""
    train_df, scoring_df, feature_cols = _build_training_and_scoring_sets(
        sales, cutoff, 1
    )
    examples = train_df.withColumn("label", log1p("later_revenue"))
    estimate = fit_huber_regression(
        examples, feature_cols, fallback=col("recent_log_revenue")
    )
    clipped = greatest(lit(0.0), least(estimate, lit(_MAX_LOG_REVENUE)))
    return scoring_df.select(
        "seller_id",
        col("revenue").alias("last_revenue"),
        col("later_revenue").alias("actual_revenue"),
        expm1(clipped).alias("forecast"),
    )
