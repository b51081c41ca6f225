"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

A text with a unique length, or a unique length and prefix, cannot be a duplicate. Only candidates
that pass both checks are hashed in full. An approximate membership filter selects them during the
scan, because joining them to their groups would shuffle every text. A false positive costs an
extra hash but is still treated as unique. Implemented entirely with DataFrame functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from salesmart.llm.expressions import text_or_empty
from salesmart.llm.frames import checkpoint_table, unpack_row
from salesmart.operators.joins import lookup_join, flag_possible_matches

PREFIX_CHARS = 128


def _with_digests(documents: DataFrame, prefix_chars: int) -> DataFrame:
    """Return each ``row`` with a ``possible`` duplicate flag and, if flagged, a text ``digest``."""
    length = octet_length(text_or_empty()).alias("length")
    prefix_hash = xxhash64(substring(text_or_empty(), 1, prefix_chars)).alias("prefix")
    fingerprints = checkpoint_table(documents.select(length, prefix_hash))

    duplicate_lengths = (
        fingerprints.groupBy("length").count().filter("count > 1").select("length")
    )
    same_length = lookup_join(fingerprints, duplicate_lengths, "length", "left_semi")
    same_prefix = same_length.groupBy("length", "prefix").count().filter("count > 1")
    candidate_keys = checkpoint_table(
        same_prefix.select(xxhash64("length", "prefix").alias("probe"))
    )

    digest = unhex(sha2(coalesce("row.text", lit("")), 256))
    flagged = flag_possible_matches(
        documents, xxhash64(length, prefix_hash), candidate_keys
    )
    return flagged.withColumn("digest", when(col("possible"), digest))


def flag_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return every row without its text, adding ``keep_id``, ``group_size`` and ``kept``.

    In each group of identical texts, exactly one row is kept: the one with the largest ``doc_id``.
    Null text is treated as empty, and null ids sort lowest. Fully identical rows are ordinary
    duplicates, so all count toward ``group_size`` and at most one is kept. Other columns pass
    through unless an output column replaces them. Empty input returns no rows.
    """
    projection = {
        "row": col("row").dropFields("text"),
        "serial": monotonically_increasing_id(),
    }
    rows = checkpoint_table(
        _with_digests(documents, prefix_chars).withColumns(projection)
    )

    sort_key = struct("row.doc_id", "serial")
    candidates = rows.filter("possible")
    groups = candidates.groupBy("digest").agg(
        F.max(sort_key).alias("keeper"), count("*").alias("size")
    )
    unique = rows.filter("NOT possible").withColumns(
        {"keeper": sort_key, "size": lit(1)}
    )
    return unpack_row(
        lookup_join(candidates, groups, "digest").unionByName(unique),
        keep_id=col("keeper.doc_id"),
        group_size=col("size"),
        kept=col("serial") == col("keeper.serial"),
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the original rows that ``flag_exact_duplicates`` marks as kept.

    Texts known to be unique skip the shuffle. For the rest, each task shuffles one row per group.
    """
    rows = _with_digests(documents, prefix_chars)
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("row.doc_id"))
    )
    deduplicated = (
        rows.filter("possible").withColumn("place", row_number).filter("place = 1")
    )
    return (
        rows.filter("NOT possible").select("row.*").union(deduplicated.select("row.*"))
    )
