"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables, and processes the full output of the previous stage. All stages
but the last preserve the input columns, including any beyond ``doc_id``, ``text`` and ``source``.
Null text is treated as empty, texts are read in full, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from salesmart.llm.exact_dedup import drop_exact_duplicates
from salesmart.llm.frames import checkpoint_and_cleanup
from salesmart.llm.mixing import SourceMix
from salesmart.llm.packing import tokenize_and_chunk, pack_chunks
from salesmart.llm.quality_rules import drop_low_quality
from salesmart.llm.queries import (
    fit_ngram_ratio,
    read_table,
    assign_round_robin_weights,
)
from salesmart.llm.simhash import SimHashSettings, drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are empty, short, repetitive, or dissimilar to those labelled high quality.

    The filter depends only on a row's text, so duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_ngram_ratio(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 1, 2, 3, 1, ..., treating null as a source.

    Upsampled documents keep their ids. One text per source may be truncated, so ``n_chars`` is
    recomputed.
    """
    mixed_df = SourceMix(docs, assign_round_robin_weights(docs)).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates; return each chunk's token ids and packed offset."""
    chunks_df = tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_chunks(chunks_df).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
