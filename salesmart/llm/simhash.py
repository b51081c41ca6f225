"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

For each distinct fingerprint, Hamming distances are computed to a set of fixed reference
fingerprints (pivots). By the triangle inequality, two fingerprints within ``d`` bits differ by at
most ``d`` in every pivot distance. Candidate pairs are pruned in two stages, then verified:

1. Blocking across tasks. Split the 64 bits into ``d + 2`` bands. By the pigeonhole principle, a
   near-duplicate pair agrees on at least two bands, so its pivot distances on those bands are
   identical. The distances on each pair of bands form a bucket key, and only fingerprints in the
   same bucket are compared. This makes the search an equi-join; full 64-bit distances alone are
   not selective enough to partition by.
2. Pivot filtering within a bucket. Pairs are pruned if any of their full 64-bit pivot distances
   differ by more than ``d``.

Neither stage introduces false negatives. Exact duplicates share one fingerprint, large buckets are
tiled across tasks, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from salesmart.llm.batches import splitmix64_finalize
from salesmart.llm.expressions import document_key, text_or_empty
from salesmart.llm.frames import (
    build_bucket_tiles,
    drop_singleton_buckets,
    checkpoint_table,
    pack_row,
)
from salesmart.operators.components import union_roots, find_connected_components
from salesmart.operators.joins import lookup_join, flag_possible_matches

SHINGLE_SEED = 42
# Enough pivots to distinguish unrelated fingerprints about as well as the raw bits of two bands.
CELL_PIVOTS = 16


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching settings. ``pivots`` and ``tile_rows`` affect only performance."""

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    tile_rows: int = 2048

    def pivot_values(self) -> np.ndarray:
        return splitmix64_finalize(np.arange(1, self.pivots + 1, dtype=np.uint64))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
    )
    bits = np.unpackbits(np.fromiter(digests, ">u8").view(np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a non-null text as a signed 64-bit integer.

    A bit is set if it is set in over half the XXH64 hashes of the ASCII-lowercased text's shingles.
    A text shorter than a shingle is treated as one shingle, and a text without words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _blocking_keys(simhash: Column, settings: SimHashSettings) -> Column:
    """Return one bucket key per pair of bands: a hash of the pivot distances on those bits."""
    n_bands = settings.max_distance + 2
    bands = [
        sum(1 << bit for bit in range(64) if bit * n_bands // 64 == k)
        for k in range(n_bands)
    ]
    masks = np.array(
        [band_a | band_b for band_a, band_b in combinations(bands, 2)], np.uint64
    )
    pivots = settings.pivot_values()[:CELL_PIVOTS].view(np.int64).tolist()

    def build_key(mask_idx: int, mask: int) -> Column:
        distances = (
            bit_count(simhash.bitwiseXOR(pivot).bitwiseAND(mask)) for pivot in pivots
        )
        return xxhash64(lit(mask_idx), *distances)

    return array(*map(build_key, count(), masks.view(np.int64).tolist()))


def _search_tiles(tiles: pa.ListArray, settings: SimHashSettings) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs within each tile.

    Fingerprints are sorted by distance to the first pivot, and each is compared with its successors
    until that distance differs by more than ``max_distance``. Already connected pairs are skipped.
    """
    max_distance = settings.max_distance
    tile_idx = tiles.value_parent_indices().to_numpy()
    hashes = tiles.flatten().field("node").to_numpy().view(np.uint64)
    distances = [np.bitwise_count(hashes ^ pivot) for pivot in settings.pivot_values()]
    # Distances are at most 64, so a stride of 256 prevents comparisons across tiles.
    sort_keys = tile_idx * 256 + distances[0]
    order = np.argsort(sort_keys)
    sort_keys, hashes, distance_table = (
        sort_keys[order],
        hashes[order],
        np.stack(distances, 1).view(np.int8)[order],
    )

    roots = np.arange(len(hashes))
    left = np.arange(len(hashes))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(hashes)]
        left = left[sort_keys[left + offset] - sort_keys[left] <= max_distance]
        unlinked = left[roots[left] != roots[left + offset]]
        candidates = unlinked[
            np.abs(distance_table[unlinked] - distance_table[unlinked + offset]).max(
                axis=1
            )
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
            <= max_distance
        ]
        roots = union_roots(roots, matches, matches + offset)

    edges = np.stack([hashes, hashes[roots]]).view(np.int64)[:, hashes != hashes[roots]]
    return pa.record_batch({"node": edges.max(axis=0), "parent": edges.min(axis=0)})


def cluster_fingerprints(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Cluster the distinct fingerprints in ``node`` and add each component's minimum as ``root``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _search_tiles(batch["members"], settings)

    buckets = nodes.select(
        "node", explode(_blocking_keys(col("node"), settings)).alias("bucket")
    )
    tiles = build_bucket_tiles(drop_singleton_buckets(buckets), settings.tile_rows)
    parents = find_connected_components(
        checkpoint_table(tiles.mapInArrow(find_edges, "node long, parent long"))
    )
    joined = lookup_join(nodes, parents, "node")
    return joined.withColumn("root", coalesce("parent", "node")).drop("parent")


def _compute_components(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, ...]:
    """Return the fingerprint per document, root per fingerprint and minimum document key per root."""
    simhash = fingerprint(text_or_empty(), settings.shingle_words)
    fingerprints = checkpoint_table(
        documents.select(document_key().alias("document"), simhash.alias("node"))
    )
    nodes = checkpoint_table(
        fingerprints.groupBy("node").agg(F.min("document").alias("first"))
    )
    clustered = cluster_fingerprints(nodes, settings)
    return (
        fingerprints,
        clustered.drop("first"),
        clustered.groupBy("root").agg(F.min("first").alias("first")),
    )


def find_near_duplicate_components(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null texts and texts without words have fingerprint zero and are clustered normally.
    Duplicate rows are preserved, and rows that share an id are each clustered by their own text.
    Other columns are ignored.
    """
    fingerprints, roots, canonical = _compute_components(documents, settings)
    return lookup_join(
        fingerprints, lookup_join(roots, canonical, "root"), "node"
    ).select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unchanged row per component, choosing one with the smallest ``doc_id``.

    A prefilter flags rows that may need to be dropped, so the remaining rows avoid a shuffle.
    """
    fingerprints, _, canonical = _compute_components(documents, settings)
    canonical = checkpoint_table(canonical.select("first"))
    duplicate_keys = checkpoint_table(
        fingerprints.select("document").exceptAll(canonical)
    )
    flagged = flag_possible_matches(documents, document_key(), duplicate_keys)

    candidates = flagged.filter("possible").select("row.*")
    keyed = candidates.select(pack_row(), document_key().alias("document"))
    # Deduplicate on the checkpointed side's key to reuse the join's partitioning and shuffle once.
    deduplicated = keyed.join(
        canonical, col("document") == col("first")
    ).dropDuplicates(["first"])
    return deduplicated.select("row.*").union(
        flagged.filter("NOT possible").select("row.*")
    )
