"""Detect near-duplicate files across sellers with an exact similarity join.

Comparing all files that share a line is quadratic in the number of files containing that line.
Three optimisations avoid this without missing any pair:

1. Only lines that occur under multiple sellers can be shared. The rest are only counted.
2. Files with the same size and the same cross-seller lines are equivalent. They form a group
   (the ``family`` column), and only one representative per group is compared.
3. Prefix filtering (Xiao et al., 2008): with lines sorted by ascending frequency, two similar
   files must have overlapping prefixes. Frequent lines generate no candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from salesmart.columns import SALE_KEY
from salesmart.operators.joins import lookup_join, salted_join
from salesmart.sources.storage import materialize

MIN_SHARED_LINES = 3
MIN_SIMILARITY = 0.5

_FILE_KEY = ["seller_id", "source_file"]
# A line is identified by a 128-bit hash of its values, stored in two columns.
_LINE_KEY = ["line_high", "line_low"]
_BANDS_PER_FREQUENCY = 64
# Tolerance for the pruning filters, so that floating-point error never drops a matching pair.
_EPSILON = 1e-9


def find_misfiled_duplicates(
    valid: DataFrame,
    min_shared: int = MIN_SHARED_LINES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return cross-seller file pairs meeting the shared-line and Jaccard similarity thresholds."""
    if min_shared < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Ask for at least one shared line and a similarity above 0, up to 1."
        )
    threshold = min_similarity * (1 - _EPSILON)
    lines = materialize(_distinct_lines(valid))
    cross_seller_lines = materialize(_find_cross_seller_lines(lines))
    files = materialize(
        _find_candidate_files(lines, cross_seller_lines, min_shared, threshold)
    )
    groups = materialize(_select_group_representatives(files))
    group_lines = materialize(
        lookup_join(cross_seller_lines, groups, _FILE_KEY, "inner")
    )

    candidates = _find_candidate_pairs(group_lines, min_shared, threshold)
    intra_group_pairs = groups.filter(col("mixed")).select(
        "family",
        col("family").alias("other_family"),
        (col("size") * 2).alias("sizes"),
        col("crossing").alias("shared_lines"),
    )
    overlap = col("shared_lines")
    matches = (
        _count_shared_lines(candidates, group_lines)
        .unionByName(intra_group_pairs)
        .withColumn("similarity", overlap / (col("sizes") - overlap))
        .filter((overlap >= min_shared) & (col("similarity") >= min_similarity))
    )
    return _expand_file_pairs(materialize(matches), files, groups)


def _distinct_lines(valid: DataFrame) -> DataFrame:
    value_cols = [name for name in SALE_KEY if name != "seller_id"]
    hash_cols = [xxhash64(lit(name), *value_cols).alias(name) for name in _LINE_KEY]
    return valid.select(*_FILE_KEY, *hash_cols).distinct()


def _find_cross_seller_lines(lines: DataFrame) -> DataFrame:
    """Return lines shared by multiple sellers, with their file count (``holders``) and ``band``.

    Bands bucket lines by ascending frequency. There are few enough bands that a file of any size
    can be ranked by band in a single task.
    """
    file_count = count("*")
    band = floor(log2(file_count)) * _BANDS_PER_FREQUENCY + pmod(
        "line_low", lit(_BANDS_PER_FREQUENCY)
    )
    line_frequencies = (
        lines.groupBy(*_LINE_KEY)
        .agg(
            file_count.alias("holders"),
            band.alias("band"),
            (F.min("seller_id") < F.max("seller_id")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    return lookup_join(lines, materialize(line_frequencies), _LINE_KEY, "inner")


def _find_candidate_files(
    lines: DataFrame, cross_seller_lines: DataFrame, min_shared: int, threshold: float
) -> DataFrame:
    """Return files with enough cross-seller lines for their size, with a ``family`` group key."""
    file_sizes = lines.groupBy(*_FILE_KEY).agg(count("*").alias("size"))
    fingerprints = cross_seller_lines.groupBy(*_FILE_KEY).agg(
        count("*").alias("crossing"), *(bit_xor(name).alias(name) for name in _LINE_KEY)
    )
    return (
        fingerprints.join(file_sizes, _FILE_KEY)
        .filter(col("crossing") >= greatest(lit(min_shared), col("size") * threshold))
        .select(
            *_FILE_KEY,
            "size",
            "crossing",
            concat_ws(":", "size", *_LINE_KEY).alias("family"),
        )
    )


def _select_group_representatives(files: DataFrame) -> DataFrame:
    """Select one file per group. ``owner`` is the seller id, or the group key if sellers differ."""
    is_multi_seller = F.min("seller_id") < F.max("seller_id")
    return (
        files.groupBy("family", "size", "crossing")
        .agg(
            F.min(struct(*_FILE_KEY)).alias("file"),
            count("*").alias("members"),
            is_multi_seller.alias("mixed"),
            when(is_multi_seller, col("family"))
            .otherwise(F.min("seller_id").cast("string"))
            .alias("owner"),
        )
        .select("file.*", "family", "size", "crossing", "members", "mixed", "owner")
    )


def _join_across_owners(
    left: DataFrame, right: DataFrame, keys: list[str], size_col: str
) -> DataFrame:
    """Join on ``keys`` where the left ``owner`` differs from the right ``other_owner``.

    Joining to the distinct owners first avoids generating same-owner row pairs.
    """
    owners = right.select(*keys, size_col, "other_owner").distinct()
    cross_owner = salted_join(left, owners, keys, size_col).filter(
        col("owner") != col("other_owner")
    )
    return salted_join(cross_owner, right, [*keys, "other_owner"], size_col)


def _find_candidate_pairs(
    group_lines: DataFrame, min_shared: int, threshold: float
) -> DataFrame:
    """Use prefix filtering to find the group pairs that could reach the similarity threshold."""

    def can_reach_threshold(max_overlap: Column, combined_size: Column) -> Column:
        return max_overlap * (1 + threshold) >= combined_size * threshold

    # ``left`` counts the lines from a band onwards, bounding the overlap if the first match is there.
    suffix_window = Window.partitionBy("family").orderBy(desc("band"))
    prefix_bands = (
        group_lines.groupBy("family", "size", "band")
        .agg(F.sum(count("*")).over(suffix_window).alias("left"))
        .filter(col("left") >= greatest(lit(min_shared), col("size") * threshold))
        .drop("size")
    )
    attribute_cols = ["family", "owner", "size", "left"]
    prefixes = lookup_join(group_lines, prefix_bands, ["family", "band"], "inner")
    prefixes = materialize(prefixes.select(*_LINE_KEY, "holders", *attribute_cols))

    smaller = prefixes.filter(can_reach_threshold(col("left"), col("size") * 2))
    larger = prefixes.withColumnsRenamed(
        {name: f"other_{name}" for name in attribute_cols}
    )
    combined_size = col("size") + col("other_size")
    return (
        _join_across_owners(smaller, larger, _LINE_KEY, "holders")
        .filter(struct("size", "family") < struct("other_size", "other_family"))
        .filter(can_reach_threshold(least("left", "other_left"), combined_size))
        .select("family", "other_family", "size", combined_size.alias("sizes"))
        .distinct()
    )


def _count_shared_lines(candidates: DataFrame, group_lines: DataFrame) -> DataFrame:
    """Count each pair's shared lines by looking up the smaller file's lines in the larger file."""
    left = group_lines.select("family", "size", *_LINE_KEY)
    right = left.drop("size").withColumnRenamed("family", "other_family")
    probe_lines = salted_join(left, candidates, ["family"], "size")
    shared = lookup_join(probe_lines, right, right.columns, "left_semi")
    return shared.groupBy("family", "other_family", "sizes").agg(
        count("*").alias("shared_lines")
    )


def _expand_file_pairs(
    matches: DataFrame, files: DataFrame, groups: DataFrame
) -> DataFrame:
    """Expand matching groups into file pairs, with the lower seller id first."""
    left = files.select("family", col("seller_id").alias("owner"), "source_file")
    right = left.withColumnsRenamed({name: f"other_{name}" for name in left.columns})
    # Salt each join according to the number of files in the group being expanded.
    group_sizes = groups.select("family", "members")
    join_inputs = (lookup_join(df, group_sizes, "family") for df in (left, matches))
    left_matches = salted_join(*join_inputs, ["family"], "members").drop("members")
    other_group_sizes = group_sizes.withColumnRenamed("family", "other_family")
    pairs = _join_across_owners(
        lookup_join(left_matches, other_group_sizes, "other_family"),
        lookup_join(right, other_group_sizes, "other_family"),
        ["other_family"],
        "members",
    )
    # Pairs within a group appear in both directions, so keep only one.
    is_canonical = (col("family") != col("other_family")) | (
        col("owner") < col("other_owner")
    )
    file_structs = [
        struct(
            col(f"{side}owner").alias("seller"), col(f"{side}source_file").alias("file")
        )
        for side in ("", "other_")
    ]
    first = least(*file_structs)
    second = greatest(*file_structs)
    return pairs.filter(is_canonical).select(
        first["seller"].alias("seller_a"),
        first["file"].alias("file_a"),
        second["seller"].alias("seller_b"),
        second["file"].alias("file_b"),
        "shared_lines",
        "similarity",
    )
