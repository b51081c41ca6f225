"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of equal-length passages, labelled only at the document level. Passages are
encoded with word shape, repetition and hashed bag-of-words features. Gated attention learns a
weight for each passage, and the score is computed from the weighted mean of the passages.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from salesmart.llm.attention import GatedAttention
from salesmart.llm.batches import (
    Words,
    as_list_array,
    as_numpy,
    sizes_to_offsets,
    rolling_hashes,
    expand_group_indices,
    iter_text_chunks,
)
from salesmart.llm.frames import checkpoint_table, unpack_row, pack_row
from salesmart.llm.training import sample_labelled_documents

# Word shape features: the fraction of a passage's words that match each of these.
WORD_PATTERNS = (r"[.?]$", r"[,;:]$", "!", "[0-9]", "[#*$%&|<>{}=_~^]")
WORD_CASES = ("utf8_is_lower", "utf8_is_title", "utf8_is_upper", "utf8_is_alpha")
LENGTH_LIMITS = (1, 2, 3, 5, 8, 12, 20)
SPELLING_BUCKETS = 32


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings for single-process training on whole documents, up to the row and passage limits."""

    max_training_rows: int = 10_000
    max_training_passages: int = 150_000
    passage_words: int = 64
    hidden_units: int = 16
    steps: int = 1500
    seed: int = 0


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. An empty
    text yields one passage.
    """
    words = Words.of(texts)
    text_lengths = np.diff(words.bounds)
    bag_sizes = np.maximum(-(-text_lengths // passage_words), 1)
    text_idx, word_pos = expand_group_indices(text_lengths)
    passage_idx = (
        sizes_to_offsets(bag_sizes)[text_idx]
        + word_pos * bag_sizes[text_idx] // text_lengths[text_idx]
    )
    word_counts = np.bincount(passage_idx, minlength=bag_sizes.sum())

    vocabulary = words.vocabulary
    hashes = words.hashes()
    shape_masks = [
        *(pc.match_substring_regex(vocabulary, pattern) for pattern in WORD_PATTERNS),
        *(pc.call_function(case, [vocabulary]) for case in WORD_CASES),
        *(pc.less_equal(pc.utf8_length(vocabulary), limit) for limit in LENGTH_LIMITS),
    ]

    def flag_duplicates(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return pd.Series(values + group_ids.astype(np.uint64)).duplicated().to_numpy()

    flags = [
        *(as_numpy(mask)[words.codes] for mask in shape_masks),
        (words.codes == np.roll(words.codes, 1)) & (word_pos > 0),
        flag_duplicates(hashes, passage_idx),
        flag_duplicates(rolling_hashes(hashes, 4), text_idx)
        & (word_pos + 4 <= text_lengths[text_idx]),
    ]
    bucket_idx = passage_idx * SPELLING_BUCKETS + (hashes % SPELLING_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        bucket_idx, minlength=len(word_counts) * SPELLING_BUCKETS
    )
    flag_counts = [
        np.bincount(passage_idx[flag], minlength=len(word_counts)) for flag in flags
    ]
    feature_counts = np.column_stack(
        [*flag_counts, bucket_counts.reshape(-1, SPELLING_BUCKETS)]
    )
    features = np.column_stack(
        [feature_counts / np.maximum(word_counts, 1)[:, None], np.log1p(word_counts)]
    )
    return features.astype(np.float32), bag_sizes


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the ``centre`` and ``scale`` that standardise its inputs."""

    network: GatedAttention
    centre: np.ndarray
    scale: np.ndarray
    passage_words: int

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        result = self.network.forward((features - self.centre) / self.scale, bag_sizes)
        attention = as_list_array(
            result.attention.astype(np.float32), sizes_to_offsets(bag_sizes)
        )
        # Round off floating-point noise that depends on the other texts in the batch.
        score = pa.array(result.probability.round(9))
        return pa.StructArray.from_arrays([score, attention], ["score", "attention"])

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and each passage's ``attention`` weight.

        Encodes every passage of every text without a shuffle. Scores depend only on the text, so
        identical texts score the same and null ids have no effect. A null or empty text is treated
        as one empty passage. Other columns are preserved unless an output column overwrites them.
        """

        @arrow_udf("score double, attention array<float>")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(chunk) for chunk in iter_text_chunks(texts)]
            )

        scored = documents.select(pack_row(), predict("text").alias("result"))
        return unpack_row(
            scored, score=col("result.score"), attention=col("result.attention")
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train on the documents with a ``label`` in ``labels``: 1 for high quality, 0 for low.

    If no documents are labelled, the model scores every text 0.5.
    """

    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        chunk_features = (
            extract_passage_features(chunk, settings.passage_words)
            for chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays(
            [
                as_list_array(x.ravel(), sizes_to_offsets(n) * x.shape[1])
                for x, n in chunk_features
            ]
        )

    n_features = extract_passage_features(pa.array([""]), 1)[0].shape[1]
    rng = np.random.default_rng(settings.seed)
    network = GatedAttention.random(n_features, settings.hidden_units, rng)

    sample = sample_labelled_documents(
        documents, labels, settings.max_training_rows, settings.seed
    )
    bags = checkpoint_table(sample.select("draw", "label", encode("text").alias("bag")))
    array_sizes = (
        bags.select("draw", size("bag").alias("values")).toArrow().sort_by("draw")
    )
    within_limit = (
        np.cumsum(array_sizes["values"].to_numpy())
        <= settings.max_training_passages * n_features
    )
    if not within_limit.any():
        return QualityModel(
            network, np.zeros(n_features), np.ones(n_features), settings.passage_words
        )

    draw_cutoff = array_sizes["draw"][within_limit.sum() - 1].as_py()
    train_bags = bags.where(col("draw") <= draw_cutoff).toArrow()
    train_bags = train_bags.sort_by([("draw", "ascending"), ("label", "ascending")])
    features = pc.list_flatten(train_bags["bag"]).to_numpy().reshape(-1, n_features)
    bag_sizes = pc.list_value_length(train_bags["bag"]).to_numpy() // n_features
    # Floor the scale to avoid amplifying low-variance features such as the word hash buckets.
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    bag_labels = train_bags["label"].to_numpy()
    network.train(
        (features - centre) / scale, bag_sizes, bag_labels, rng, settings.steps
    )
    return QualityModel(network, centre, scale, settings.passage_words)
