"""Seller segmentation by revenue, active months and cancellation rate."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, stddev_pop

from salesmart.functions.money import total_sum, total_to_double
from salesmart.models.fitting import with_feature_vector
from salesmart.operators.sellers import aggregate_seller_months
from salesmart.sources.storage import materialize

NUM_SEGMENTS = 5

_FEATURES = ("log_revenue", "active_months", "cancel_share")
# A feature whose standard deviation is below this is constant apart from floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def segment_sellers(
    sales: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each seller's features and ``segment``, using k-means on unit-variance features."""
    sellers = materialize(
        aggregate_seller_months(sales)
        .groupBy("seller_id")
        .agg(
            log1p(total_to_double(total_sum(col("total")))).alias("log_revenue"),
            count("*").alias("active_months"),
            (F.sum("cancelled") / F.sum("sales")).alias("cancel_share"),
        )
    )
    stddevs = sellers.agg(*map(stddev_pop, _FEATURES)).first()
    scaled_features = {
        f"scaled_{name}": col(name) / stddev
        for name, stddev in zip(_FEATURES, stddevs)
        if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
    }
    if not scaled_features:
        return sellers.withColumn("segment", lit(0))
    featurized = with_feature_vector(
        sellers.withColumns(scaled_features), list(scaled_features)
    )
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return (
        estimator.fit(featurized)
        .transform(featurized)
        .select(*sellers.columns, "segment")
    )
