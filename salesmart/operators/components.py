"""Connected components of a graph whose nodes are names.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a
star around its smallest node, in a number of iterations logarithmic in its size. The steps use
only aggregations and lookup joins, so no task ever holds a whole component or neighbourhood.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, stack, when

from salesmart.operators.joins import lookup_join
from salesmart.sources.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Each row of ``edges`` connects a ``node`` to a smaller ``parent``. The smallest node of a
    component has no row of its own.
    """
    edges = materialize(_resolve_local_components(edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find on local ``src``-``dst`` edges; return each node's lowest connected index."""
    while (roots[src] != roots[dst]).any():
        edge_roots = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _resolve_local_components(edges: DataFrame) -> DataFrame:
    """Resolve components within each Arrow batch, which avoids most global iterations.

    Connected names tend to sort close together, so few paths cross a batch boundary.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            src, dst = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            roots = union_roots(np.arange(len(nodes)), src, dst)
            children = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(children), nodes.take(roots[children])], batch.schema
            )

    sorted_edges = edges.select("node", "parent").orderBy("parent", "node")
    return sorted_edges.mapInArrow(compress_paths, sorted_edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either no parent, or exactly one parent and no children."""
    endpoints = stack(lit(2), "node", lit(True), "parent", lit(False))
    nodes = (
        edges.select(endpoints.alias("name", "is_child"))
        .groupBy("name")
        .agg(bool_or("is_child").alias("is_child"), count("*").alias("links"))
    )
    return nodes.filter(col("is_child") & (col("links") > 1)).isEmpty()


def _smallest_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    joined = lookup_join(edges, _smallest_parents(edges, "parent"), "parent")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, _smallest_parents(edges, "node"), "node")
        .select(child.alias("node"), col("smallest").alias("parent"))
        .distinct()
    )
