"""Cancellation risk model for sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, log1p, zeroifnull

from salesmart.columns import SALE_KEY
from salesmart.functions.periods import month_index, period_index
from salesmart.functions.sales import is_cancelled
from salesmart.models.fitting import fit_logistic_regression
from salesmart.operators.joins import lookup_join
from salesmart.session import run_concurrently
from salesmart.sources.storage import materialize

# Smoothing: at this many sales, a key's own cancellation rate and the overall rate weigh equally.
_PRIOR_SALES = {"seller_id": 10, "product_id": 50}

_FEATURES = ["seller_id_risk", "product_id_risk", "log_amount", "discounted"]


def cancellation_risk(sales: DataFrame, cutoff: tuple[int, int]) -> DataFrame:
    """Predict ``cancel_probability`` for every sale in a period after the ``cutoff`` month.

    Trains a logistic regression on non-pending sales up to the cutoff, using the amount, discount,
    and seller and product cancellation rates. Statuses after the cutoff don't affect predictions.
    """
    sales = materialize(
        sales.select(*SALE_KEY, "discount", period_index().alias("month"))
    )
    is_after_cutoff = col("month") > month_index(*cutoff)
    is_training = ~is_after_cutoff & (col("status") != "pending")
    (overall_rate,) = (
        sales.filter(is_training)
        .agg((count_if(is_cancelled()) + 1) / (count("*") + 2))
        .first()
    )

    seller_risk, product_risk = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            _leave_one_month_out_log_odds(sales, "seller_id", is_training, overall_rate)
        ),
        lambda: materialize(
            _leave_one_month_out_log_odds(
                sales, "product_id", is_training, overall_rate
            )
        ),
    )
    featurized = lookup_join(sales, seller_risk, ["seller_id", "month"])
    featurized = lookup_join(
        featurized, product_risk, ["product_id", "month"]
    ).withColumns(
        {
            "log_amount": log1p("amount"),
            "discounted": (zeroifnull("discount") > 0).cast("double"),
        }
    )
    # Bin sales with nearly equal features into one weighted example. Every sale still contributes,
    # and the cost of a solver iteration doesn't grow with the data.
    bins = featurized.filter(is_training).groupBy(
        is_cancelled().cast("int").alias("label"),
        *(F.round(name, 1).alias(name) for name in _FEATURES),
    )
    probability = fit_logistic_regression(
        materialize(bins.agg(count("*").alias("weight"))), _FEATURES
    )
    return featurized.filter(is_after_cutoff).select(
        *SALE_KEY, probability.alias("cancel_probability")
    )


def _leave_one_month_out_log_odds(
    sales: DataFrame, key: str, is_training: Column, overall_rate: float
) -> DataFrame:
    """For each key and month, compute the log odds of cancellation in that key's *other* months.

    Leaving a month out keeps a sale's own outcome from leaking into its features.
    """
    monthly_counts = sales.groupBy(key, "month").agg(
        count_if(is_training).alias("settled"),
        count_if(is_training & is_cancelled()).alias("cancelled"),
    )
    settled, cancelled = (
        F.sum(name).over(Window.partitionBy(key)) - col(name)
        for name in ("settled", "cancelled")
    )
    rate = (cancelled + overall_rate * _PRIOR_SALES[key]) / (
        settled + _PRIOR_SALES[key]
    )
    return monthly_counts.select(
        key, "month", log(rate / (1 - rate)).alias(f"{key}_risk")
    )
