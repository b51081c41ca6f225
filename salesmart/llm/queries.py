"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) for
a subset of the documents, and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lower,
    lpad,
    row_number,
    sha2,
    size,
    transform,
)

from salesmart.llm.chat_trees import format_prefix_trees, decode_conversations
from salesmart.llm.exact_dedup import flag_exact_duplicates
from salesmart.llm.expressions import array_sum, text_or_empty
from salesmart.llm.frames import filter_by_keys
from salesmart.llm.mixing import SourceMix
from salesmart.llm.packing import tokenize_and_chunk, pack_chunks
from salesmart.llm.quality_classifier import fit_quality_model
from salesmart.llm.quality_rules import NgramRatio, evaluate_quality
from salesmart.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from salesmart.llm.simhash import find_near_duplicate_components
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.toxicity import fit_toxicity_model
from salesmart.sources.storage import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def fit_ngram_ratio(documents: DataFrame, labels: DataFrame) -> NgramRatio:
    """Fit the n-gram likelihood ratio of all documents labelled high quality to the full corpus."""
    trusted_ids = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    return NgramRatio.fit(
        filter_by_keys(documents.select("doc_id", "text"), trusted_ids), documents
    )


def assign_round_robin_weights(documents: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    row_num = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", (row_num - 1) % 3 + 1)
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report each document's removed spans."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = array_sum(
        transform("removed_spans", lambda span: span["end"] - span["start"])
    )
    return cleaned.select(
        "doc_id",
        size("removed_spans").cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        "kept_in",
        "removed_spans",
        "text",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, decode them, and hash each conversation's content."""
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    loss_text = array_join("trained_texts", "")
    return decode_conversations(format_prefix_trees(turns)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return SourceMix(documents, assign_round_robin_weights(documents)).shares()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and flag scores >= 0.7. A third of the labels are held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_toxicity_model(
        documents, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(model.score(documents), held_out, threshold=0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and accept scores >= 0.3. A fifth of the labels are held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_quality_model(
        documents, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(model.score(documents), held_out, threshold=0.3)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text SHA-256 and the id retained from its exact-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    flagged = flag_exact_duplicates(documents.select("doc_id", "text", digest))
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate component."""
    components = find_near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern matches, plus all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    packed = pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, pass/fail flags and similarity to high-quality examples."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ngram_model = fit_ngram_ratio(documents, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(documents, ngram_model)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")
