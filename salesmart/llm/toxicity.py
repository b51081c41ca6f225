"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration.

The features count matches against fixed word lists and a lexicon learned from the labels. A lexicon
overfits the texts it was learned from, so the training texts are split into folds and each fold's
features use an out-of-fold lexicon. The trees are trained on all folds except the first, which is
held out for calibration.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    pmod,
    sqrt,
)

from salesmart.llm.batches import as_list_array, iter_text_chunks
from salesmart.llm.frames import checkpoint_table, unpack_row, pack_row
from salesmart.llm.toxicity_features import (
    extract_dense_features,
    extract_distinct_terms,
)
from salesmart.llm.training import sample_labelled_documents
from salesmart.session import create_local_df

# A term's tier is the number of these thresholds its lift reaches. Lift is the lower confidence
# bound of the term's toxicity rate, rescaled so that the prior is 0 and certainty is 1.
TIER_LIFT_THRESHOLDS = (0.2, 0.4, 0.7)
# Weight of the raw GBT score, used to break ties between texts with the same calibrated score.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_training_rows`` caps the labelled sample and ``max_terms`` caps the learned lexicon."""

    max_training_rows: int = 20_000
    max_terms: int = 20_000
    folds: int = 4
    trees: int = 20
    depth: int = 3
    training_tasks: int = 4
    seed: int = 0


def _features(text: Column, lexicon: Mapping[str, int]) -> Column:
    @arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        chunk_features = [
            extract_dense_features(chunk, lexicon).values()
            for chunk in iter_text_chunks(texts)
        ]
        matrix = np.concatenate(
            [np.column_stack(list(columns)) for columns in chunk_features]
        )
        return as_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    return array_to_vector(extract_features_udf(text)).alias("features")


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).withColumn("raw", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. Unless trained on both classes, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: Mapping[str, int] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row's whole ``text`` is toxic, without a shuffle.

        The score depends only on the text, so identical texts tie and null ids have no effect. Null
        text is scored as empty. An existing ``score`` is overwritten; other columns pass through.
        """
        if self.trees is None:
            return unpack_row(documents.select(pack_row()), score=lit(self.prior))
        featurized = documents.select(pack_row(), _features(col("text"), self.lexicon))
        scored = _with_raw_score(featurized, self.trees).select("row", "raw")
        score = (1 - TIE_BREAK) * col("prediction") + TIE_BREAK * col("raw")
        return unpack_row(self.calibration.transform(scored), score=score)


def _lift(toxic_count: Column, total_count: Column, prior: float) -> Column:
    """Return the normalized lift over ``prior`` of the toxicity rate's Wilson lower bound (z = 2)."""
    variance = toxic_count * (total_count - toxic_count) / greatest(total_count, lit(1))
    return ((toxic_count + 2 - 2 * sqrt(variance + 1)) / (total_count + 4) - prior) / (
        1 - prior
    )


def _learn_lexicons(
    sample: DataFrame, prior: float, settings: ToxicitySettings
) -> list[dict]:
    """Return an out-of-fold term-to-tier lexicon for each fold, then one learned from all folds."""

    @arrow_udf("array<string>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_distinct_terms(chunk) for chunk in iter_text_chunks(texts)]
        )

    def out_of_fold_lift(fold: int) -> Column:
        is_other_fold = col("fold") != fold
        return _lift(
            count_if(is_other_fold & (col("label") == 1)),
            count_if(is_other_fold),
            prior,
        )

    top_terms = (
        sample.select(
            "fold", "label", explode_outer(extract_terms_udf("text")).alias("term")
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(array(*map(out_of_fold_lift, range(settings.folds + 1))).alias("lifts"))
        .filter(array_max("lifts") >= TIER_LIFT_THRESHOLDS[0])
        .orderBy(array_max("lifts").desc(), "term")
        .limit(settings.max_terms)
        .collect()
    )
    tiers_by_term = {
        term: np.digitize(lifts, TIER_LIFT_THRESHOLDS).tolist()
        for term, lifts in top_terms
    }
    return [
        {term: tiers[fold] for term, tiers in tiers_by_term.items() if tiers[fold]}
        for fold in range(settings.folds + 1)
    ]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the documents that have a ``label`` in ``labels``: 1 for toxic, 0 for clean."""
    sample = sample_labelled_documents(
        documents, labels, settings.max_training_rows, settings.seed
    )
    sample = sample.withColumn("fold", pmod("family", lit(settings.folds)))
    toxic_count, total_count, num_classes = sample.selectExpr(
        "count_if(label = 1)",
        "count(*)",
        "size(collect_set(label) FILTER (WHERE fold > 0))",
    ).first()
    prior = (toxic_count + 1) / (total_count + 2)
    if num_classes < 2:
        return ToxicityModel(prior)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, prior, settings)
    folds = (
        sample.filter(col("fold") == fold).withColumn(
            "features", _features(col("text"), fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
    )
    examples = checkpoint_table(reduce(DataFrame.union, folds).drop("text"))

    # GBT samples split points per partition, so fix the partitioning and order for reproducibility.
    train_df = examples.filter("fold > 0").repartition(settings.training_tasks, "draw")
    train_df = train_df.sortWithinPartitions("draw", "label").coalesce(
        settings.training_tasks
    )
    estimator = GBTClassifier(
        maxIter=settings.trees, maxDepth=settings.depth, maxBins=128, seed=settings.seed
    )
    gbt_model = estimator.fit(train_df)

    # The endpoints keep the calibration defined for scores the held-out fold doesn't cover.
    endpoints = create_local_df(
        sample.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    holdout_df = _with_raw_score(examples.filter("fold = 0"), gbt_model).select(
        "raw", "label"
    )
    calibration = IsotonicRegression(featuresCol="raw").fit(holdout_df.union(endpoints))
    return ToxicityModel(prior, lexicon, gbt_model, calibration)
