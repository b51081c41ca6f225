"""Size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from salesmart.llm.expressions import ngram_hashes, text_or_empty, words
from salesmart.llm.frames import checkpoint_table


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` full texts, each with its ``label``, ``family`` and random ``draw``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Invalid rows are skipped, and an id with
    several labels gets the highest. ``family`` is a MinHash of the text, so most near-duplicates
    share it. Only one text per family and label is kept, to avoid overfitting to duplicated texts.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND CAST(label AS double) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("double")).alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    minhash = coalesce(array_min(ngram_hashes(words(col("text")), 5)), xxhash64("text"))
    keyed_text = struct(xxhash64(lit(seed), "text").alias("draw"), "text")
    return checkpoint_table(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy(minhash.alias("family"), "label")
        .agg(F.min(keyed_text).alias("drawn"))
        .select("drawn.*", "label", "family")
    )
