"""Remove repeated passages from a corpus using paragraph-level MinHash LSH.

Distinct paragraphs that collide in a band are verified by exact Jaccard similarity and grouped into
connected components. Exact duplicates are clustered directly, both for paragraphs and for the
anchored spans that detect repeats within them. Spans that share an anchor but differ, such as at
the ends of a copied passage, are compared window by window. The first occurrence in each cluster is
kept and the rest are removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from salesmart.llm.expressions import document_key, let, ngram_hashes, words
from salesmart.llm.frames import (
    prefiltered_join,
    drop_singleton_buckets,
    checkpoint_table,
    checkpoint_and_cleanup,
    unpack_row,
    pack_row,
)
from salesmart.llm.jaccard_links import find_similar_components
from salesmart.llm.passages import PassageSettings, extract_passages, extract_windows
from salesmart.operators.joins import lookup_join


def _fetch_shingle_sets(
    documents: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    """Fetch the distinct ``shingles`` of each paragraph from its ``first`` document."""
    paragraphs_by_doc = paragraphs.groupBy("first.document").agg(
        collect_list(struct("node", "digest", "first.start", "first.end")).alias(
            "wanted"
        )
    )

    def build_shingle_sets(doc_words: Column) -> Column:
        def with_shingles(paragraph: Column) -> Column:
            paragraph_words = F.slice(
                doc_words, paragraph["start"] + 1, paragraph["end"] - paragraph["start"]
            )
            shingles = array_distinct(ngram_hashes(paragraph_words, shingle_words))
            return paragraph.dropFields("start", "end").withField("shingles", shingles)

        return transform("wanted", with_shingles)

    texts = documents.select(document_key().alias("document"), "text")
    matched_docs = prefiltered_join(
        texts, checkpoint_table(paragraphs_by_doc), "document"
    )
    return matched_docs.select(
        inline(let(words(col("text")), build_shingle_sets))
    ).dropDuplicates(["node"])


def _find_paragraph_components(
    documents: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Map the ``digest`` of each paragraph with an LSH collision to its connected ``component``."""
    paragraphs = checkpoint_table(
        passages.groupBy("digest")
        .agg(F.min(struct("document", "start", "end", "bands")).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    banded = paragraphs.select("node", explode("first.bands").alias("bucket"))
    bucket_members = checkpoint_table(drop_singleton_buckets(banded))
    candidates = paragraphs.join(bucket_members, "node", "left_semi")
    shingle_sets = checkpoint_table(
        _fetch_shingle_sets(documents, candidates, settings.shingle_words)
    )
    parents = find_similar_components(
        bucket_members,
        shingle_sets.drop("digest"),
        settings.similarity,
        settings.tile_rows,
    )
    return lookup_join(shingle_sets, parents, "node").selectExpr(
        "digest", "coalesce(parent, node) AS component"
    )


def _cluster_paragraphs(
    documents: DataFrame, paragraphs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the paragraphs with an exact duplicate or LSH collision, each with its ``cluster``."""
    find_components = partial(
        _find_paragraph_components, documents, paragraphs, settings
    )
    repeated_digests = checkpoint_table(
        checkpoint_and_cleanup(documents.sparkSession, find_components)
        .unionByName(paragraphs.select("digest"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(count("*").alias("rows"), F.max("component").alias("component"))
        .filter("rows > 1")
    )
    cluster = coalesce(col("component").cast("string").cast("binary"), "digest")
    matched = prefiltered_join(
        paragraphs.drop("bands", "anchor"), repeated_digests, "digest"
    )
    return matched.select("document", "start", "end", cluster.alias("cluster"))


def _cluster_anchored_spans(spans: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to spans that share an anchor; ``vary`` is true if their words differ."""
    content_hash = xxhash64("digest")
    shared_anchors = checkpoint_table(
        spans.groupBy("anchor")
        .agg(
            count("*").alias("rows"),
            (F.min(content_hash) < F.max(content_hash)).alias("vary"),
        )
        .filter("rows > 1")
    )
    matched = prefiltered_join(spans.drop("bands"), shared_anchors, "anchor")
    return matched.selectExpr("document", "start", "end", "digest AS cluster", "vary")


def _first_occurrence() -> Column:
    return F.min(struct("document", "start", "reach")).alias("first")


def _find_later_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the occurrences beyond the ``reach`` offset of the ``first`` in their ``cluster``."""
    return (
        lookup_join(
            occurrences,
            first_occurrences.select("cluster", "first"),
            "cluster",
            "inner",
        )
        .filter("document != first.document OR start >= first.reach")
        .select(
            "document", "start", "end", col("first.document.doc_id").alias("kept_in")
        )
    )


def _find_repeated_windows(
    documents: DataFrame, spans: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the windows of the distinct ``spans`` that also occur in an earlier span."""
    span_list = collect_list(struct("start", "end")).alias("stretches")
    texts = documents.select(document_key().alias("document"), "text")
    matched_docs = prefiltered_join(
        texts, checkpoint_table(spans.groupBy("document").agg(span_list)), "document"
    )
    windows = checkpoint_table(
        extract_windows(matched_docs, settings).withColumnRenamed("digest", "cluster")
    )
    first_occurrences = windows.groupBy("cluster").agg(
        _first_occurrence(), count("*").alias("rows")
    )
    return _find_later_occurrences(windows, first_occurrences.filter("rows > 1"))


def find_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return all passages except the first of each cluster. Passages in a document may overlap.

    Each row has the ``document`` key, the ``start`` and ``end`` word offsets, and ``kept_in``, the
    id of the document containing the first occurrence.
    """

    def cluster_passages() -> DataFrame:
        passages = checkpoint_table(extract_passages(documents, settings))
        paragraphs = _cluster_paragraphs(
            documents, passages.filter("anchor IS NULL"), settings
        )
        anchored_spans = _cluster_anchored_spans(passages.filter("anchor IS NOT NULL"))
        return anchored_spans.unionByName(paragraphs, allowMissingColumns=True)

    occurrences = checkpoint_and_cleanup(
        documents.sparkSession, cluster_passages
    ).withColumn("reach", col("end"))
    first_occurrences = checkpoint_table(
        occurrences.groupBy("cluster").agg(
            _first_occurrence(), bool_or("vary").alias("vary")
        )
    )
    varying_spans = first_occurrences.filter("vary").selectExpr(
        "first.document", "first.start", "first.reach AS end"
    )
    windows = _find_repeated_windows(documents, varying_spans, settings)
    return _find_later_occurrences(occurrences, first_occurrences).unionByName(windows)


def _word_offsets(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D))
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def _remove_spans(text: str | None, word_spans: pa.StructArray | None) -> dict:
    """Remove sorted word spans; return the remaining text and the merged spans in code points."""
    if word_spans is None:
        return {"text": text, "spans": []}
    starts = word_spans.field("start").to_numpy()
    ends = np.maximum.accumulate(word_spans.field("end").to_numpy())
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    offsets = _word_offsets(text)
    char_starts = offsets[starts[is_boundary[:-1]], 0]
    char_ends = offsets[ends[is_boundary[1:]] - 1, 1]
    spans = list(zip(char_starts.tolist(), char_ends.tolist()))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return {"text": remaining_text, "spans": spans}


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove repeated passages from each row's ``text``, preserving the surrounding whitespace.

    ``removed_spans`` holds their ``start`` and ``end`` code point offsets in the original text.
    ``kept_in`` holds the ids of the documents with each cluster's first occurrence, ordered by id
    (nulls last) and then position. That occurrence may itself be removed as a duplicate of an
    earlier one. Paragraphs are removed whole. An exact repeat of at least ``min_words`` words is
    removed in full, and shorter ones are kept. Neither a passage that overlaps itself nor a single
    run of the same few words counts as a duplicate.

    Null and empty texts are returned unchanged. Rows with the same id and text are treated as one
    document rather than as duplicates, and get the same result. Other columns pass through unless
    an output column overwrites them. Empty input returns no rows.
    """
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    @arrow_udf("text string, spans array<struct<start: int, end: int>>")
    def remove_spans_udf(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
        pairs = zip(texts, word_spans)
        return pa.array(
            (_remove_spans(text.as_py(), spans.values) for text, spans in pairs),
            result_type,
        )

    def collect_spans_by_document() -> DataFrame:
        passages = find_repeated_passages(documents, settings)
        return passages.groupBy("document").agg(
            sort_array(collect_set(struct("start", "end"))).alias("word_spans"),
            sort_array(collect_set("kept_in")).alias("kept_in"),
        )

    removals = checkpoint_and_cleanup(documents.sparkSession, collect_spans_by_document)
    rows = documents.select(pack_row(), document_key().alias("document"))
    rows = rows.join(removals, "document", "left")
    affected_text = when(isnotnull("word_spans"), col("row.text"))
    return unpack_row(
        rows.withColumn("cut", remove_spans_udf(affected_text, "word_spans")),
        text=coalesce("cut.text", "row.text"),
        removed_spans=col("cut.spans"),
        kept_in=coalesce("kept_in", array()),
    )
