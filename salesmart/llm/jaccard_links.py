"""Connected components of sets that share a bucket and meet an exact Jaccard threshold.

The result matches comparing every colliding pair, without enumerating all pairs. A bucket may hold
a large share of the corpus, so the work is done in three exact steps:

1. Prune sets that cannot reach the threshold. Shingles unique to a set give an upper bound on its
   similarity to any other set. This eliminates buckets whose members only share boilerplate.
2. Compare each set with its bucket's leader, the set with the fewest unique shingles. This
   connects most of a near-duplicate cluster in linear time.
3. Run a tiled all-pairs comparison only on buckets that still span multiple components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, explode, size, struct

from salesmart.llm.frames import build_bucket_tiles, checkpoint_table
from salesmart.operators.components import union_roots, find_connected_components
from salesmart.operators.joins import lookup_join

# Number of distinct shingles per block when accumulating a tile's intersection sizes.
BLOCK_SHINGLES = 4096


def find_similar_components(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the smallest node) as ``parent``.

    ``members`` has ``bucket`` and ``node``. ``shingle_sets`` has each node's distinct ``shingles``.
    """
    candidates = checkpoint_table(
        _find_candidate_members(members, shingle_sets, threshold)
    )
    parents = find_connected_components(
        checkpoint_table(_link_to_leaders(candidates, shingle_sets, threshold))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch["members"]:
                yield _find_tile_edges(tile.values, threshold)

    tiles = build_bucket_tiles(
        _find_unresolved_members(candidates, parents).join(shingle_sets, "node"),
        tile_rows,
    )
    tile_edges = checkpoint_table(
        tiles.mapInArrow(find_edges, "node long, parent long")
    )
    return (
        parents
        if tile_edges.isEmpty()
        else find_connected_components(parents.unionByName(tile_edges))
    )


def _find_candidate_members(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return non-leader members that may reach the threshold, with their bucket's ``leader``."""
    unique_shingles = (
        shingle_sets.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("node").alias("node"))
        .filter("sets = 1")
        .selectExpr("node", "1 AS own", "0 AS total")
    )
    shingle_counts = (
        unique_shingles.union(shingle_sets.selectExpr("node", "0", "size(shingles)"))
        .groupBy("node")
        .agg(F.sum("own").alias("own"), F.sum("total").alias("total"))
    )
    member_stats = checkpoint_table(
        members.select("bucket", "node").join(shingle_counts, "node")
    )
    leaders = member_stats.groupBy("bucket").agg(
        F.min(struct("own", "total", "node")).alias("best")
    )
    upper_bound = (col("total") - col("own")) / (col("total") + col("best.own"))
    return (
        lookup_join(member_stats, leaders, "bucket", "inner")
        .filter((col("node") != col("best.node")) & (upper_bound >= threshold))
        .select("bucket", "node", col("best.node").alias("leader"))
    )


def _link_to_leaders(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = candidates.select("node", "leader").distinct().join(shingle_sets, "node")
    pairs = lookup_join(
        pairs, shingle_sets.selectExpr("node AS leader", "shingles AS theirs"), "leader"
    )
    overlap = size(array_intersect("shingles", "theirs"))
    matches = pairs.filter(
        overlap / (size("shingles") + size("theirs") - overlap) >= threshold
    )
    return matches.selectExpr(
        "greatest(node, leader) AS node", "least(node, leader) AS parent"
    )


def _find_unresolved_members(candidates: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the candidates of buckets where they still span more than one ``component``."""
    labeled = lookup_join(candidates, parents, "node")
    labeled = checkpoint_table(
        labeled.selectExpr("bucket", "node", "coalesce(parent, node) AS component")
    )
    unresolved_buckets = (
        labeled.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            (F.min("component") < F.max("component")).alias("open"),
        )
        .filter("open")
    )
    return lookup_join(labeled, unresolved_buckets.drop("open"), "bucket", "inner")


def _find_tile_edges(members: pa.StructArray, threshold: float) -> pa.RecordBatch:
    """Return a spanning forest over the components connected by similar pairs in one tile."""
    sets = members.field("shingles")
    sizes = sets.value_lengths().to_numpy()
    set_idx = sets.value_parent_indices().to_numpy()
    _, shingle_idx, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_idx] > 1
    set_idx = set_idx[is_shared]
    column_idx = (np.cumsum(counts > 1) - 1)[shingle_idx[is_shared]]

    overlap = np.zeros((len(sets), len(sets)))
    block_idx, column_idx = np.divmod(column_idx, BLOCK_SHINGLES)
    for block_mask in (block_idx == block for block in np.unique(block_idx)):
        incidence = np.zeros((len(sets), column_idx[block_mask].max() + 1), np.float32)
        incidence[set_idx[block_mask], column_idx[block_mask]] = 1
        overlap += incidence @ incidence.T

    left, right = np.nonzero(overlap / (sizes[:, None] + sizes - overlap) >= threshold)
    labels, component_idx = np.unique(
        members.field("component").to_numpy(), return_inverse=True
    )
    roots = labels[
        union_roots(np.arange(len(labels)), component_idx[left], component_idx[right])
    ]
    return pa.record_batch(
        {"node": labels[roots != labels], "parent": roots[roots != labels]}
    )
