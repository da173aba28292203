"""Connected components of an undirected graph.

Each iteration first contracts every batch of edges into star graphs with the same connectivity,
like a partial aggregation. Each vertex then merges into its lowest-priority neighbour, which
shrinks the graph geometrically (Lacki, Mirrokni and Wlodarczyk, 2018). A vertex's edges never have
to be collected in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `vertex` in `edges` (a, b) to its `leader`, the smallest vertex in its component.

    Vertices with no edge to another vertex are omitted.
    """
    stars, mappings = _contract_to_stars(edges, 0), []
    while True:
        iteration = len(mappings)
        mappings.append(materialize(_select_leaders(stars, iteration)))
        merged = map_to_component_roots(
            map_to_component_roots(stars, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = materialize(merged.filter(F.col("a") != F.col("b")))
        if edges.count() == 0:
            break
        stars = _contract_to_stars(edges.distinct(), iteration + 1)

    leaders = mappings.pop()
    if not mappings:
        return leaders
    for mapping in reversed(mappings):
        leaders = map_to_component_roots(mapping, "leader", leaders)
    leaders = materialize(leaders)
    min_vertices = (
        leaders.groupBy("leader").agg(F.min("vertex")).toDF("vertex", "leader")
    )
    return map_to_component_roots(leaders, "leader", materialize(min_vertices))


def map_to_component_roots(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each vertex in `column` with its `leader`, leaving unmatched values unchanged."""
    lookup = leaders.select(
        F.col("vertex").alias(column), F.col("leader").alias("_leader")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def find_local_roots(num_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest vertex reachable from each vertex of a zero-indexed in-memory graph."""
    root = np.arange(num_vertices)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    return root


def _vertex_priority(vertex_col: str, iteration: int) -> Column:
    """Use the id in iteration 0 to resolve stars at once, then a hash so that chains shrink too."""
    return F.xxhash64(F.lit(iteration), vertex_col) if iteration else F.col(vertex_col)


def _select_leaders(stars: DataFrame, iteration: int) -> DataFrame:
    endpoints = stars.select(F.explode(F.array("a", "b")).alias("vertex"), "b")
    return endpoints.groupBy("vertex").agg(
        F.min_by("b", _vertex_priority("b", iteration)).alias("leader")
    )


def _contract_to_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Link each vertex `a` to the lowest-priority vertex `b` connected to it within its batch."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints, priorities = np.array(
                [c.to_numpy() for c in batch.columns]
            ).reshape(2, -1)
            _, first_indices, ranks = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            vertices = endpoints[first_indices]
            roots = vertices[find_local_roots(len(vertices), *ranks.reshape(2, -1))]
            is_leaf = roots != vertices
            yield pa.record_batch({"a": vertices[is_leaf], "b": roots[is_leaf]})

    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
    priorities = {
        f"{endpoint}_priority": _vertex_priority(endpoint, iteration)
        for endpoint in ("a", "b")
    }
    return materialize(
        edges.withColumns(priorities).mapInArrow(contract_batches, "a bigint, b bigint")
    )
