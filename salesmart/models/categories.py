"""Predict product categories from the words in product names using naive Bayes.

The model is a table of word weights that is joined to the names. Unlike a dense coefficient
matrix, it needs no limit on vocabulary size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from salesmart.operators.joins import lookup_join
from salesmart.session import run_concurrently
from salesmart.sources.storage import materialize

HOLD_OUT_EVERY = 5

_SMOOTHING = 0.1


def predict_categories(
    products: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Return a ``predicted_category`` for each product. ``products`` must have one row per id.

    Labelled products whose id is divisible by ``hold_out_every`` are marked ``held_out`` and
    excluded from training, so they can be used for evaluation. A name with no known words falls
    back to the most common category.
    """
    is_labelled = coalesce("category", lit("")) != ""
    is_holdout = col("product_id") % hold_out_every == 0
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    products = materialize(
        products.select(
            "product_id",
            "category",
            (is_labelled & is_holdout).alias("held_out"),
            when(is_labelled & ~is_holdout, col("category")).alias("label"),
            array_distinct(words).alias("words"),
        )
    )
    examples = products.filter(col("label").isNotNull())
    label_words = examples.select("label", explode("words").alias("word"))
    weight = log1p(count("*") / _SMOOTHING)
    weights, category_counts, vocabulary_size = run_concurrently(
        products.sparkSession,
        lambda: materialize(
            label_words.groupBy("word", "label").agg(weight.alias("weight"))
        ),
        lambda: materialize(
            examples.groupBy("label").agg(
                count("*").alias("examples"),
                F.sum(array_size("words")).alias("mentions"),
            )
        ),
        label_words.select("word").distinct().count,
    )

    # The baseline score treats every word as unseen in the category; the weights correct for words
    # seen in training. Categories that share no words with the name are not considered.
    unseen_log_prob = log(_SMOOTHING / (col("mentions") + _SMOOTHING * vocabulary_size))
    score = log("examples") + col("length") * unseen_log_prob + col("evidence")
    weight_sums = (
        products.withColumn("length", size("words"))
        .select("product_id", "length", explode("words").alias("word"))
        .join(weights, "word")
        .groupBy("product_id", "length", "label")
        .agg(F.sum(col("weight").cast("decimal(18,9)")).alias("evidence"))
    )
    predictions = (
        lookup_join(weight_sums, category_counts, "label")
        .groupBy("product_id")
        .agg(F.max(struct(score.alias("score"), "label"))["label"].alias("best"))
    )
    most_common = category_counts.agg(
        F.max(struct("examples", "label"))["label"]
    ).scalar()
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "category",
        "held_out",
        coalesce("best", most_common).alias("predicted_category"),
    )
