import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_pandas
from tillroll.operators.components import find_connected_components
from tillroll.operators.rfm import compute_rfm_metrics


def distances_from(points, point):
    return np.linalg.norm(points - point, axis=1)


def make_blobs(rng, centres, cluster_size, cluster_std):
    return np.vstack(
        [rng.normal(centre, cluster_std, (cluster_size, 3)) for centre in centres]
    )


def reference_dbscan(points, radius=0.5, min_points=5):
    neighbours = [
        np.flatnonzero(distances_from(points, point) <= radius) for point in points
    ]
    is_core = np.array([len(indices) >= min_points for indices in neighbours])
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        cluster_id = labels.max() + 1
        frontier = [seed] if labels[seed] < 0 else []
        while frontier:
            neighbour_indices = neighbours[frontier.pop()]
            unassigned = neighbour_indices[labels[neighbour_indices] < 0]
            labels[unassigned] = cluster_id
            frontier.extend(unassigned[is_core[unassigned]])
    return list(labels), list(is_core)


def reference_silhouette_scores(points, labels):
    labels = np.unique(labels, return_inverse=True)[1]
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, distances_from(points, point))
        a = distance_sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(distance_sums / sizes, label).min()
        scores.append(
            (b - a) / max(a, b) if sizes[label] > 1 and max(a, b) > 0 else 0.0
        )
    return pd.Series(scores)


def reference_kmeans_inertia(points, k, seed):
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:k]
    for _ in range(100):
        squared_distances = np.array(
            [distances_from(points, centroid) ** 2 for centroid in centroids]
        )
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=0))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=0).sum()


def make_dbscan_cases():
    rng = np.random.default_rng(3)
    plane = rng.uniform(-1, 1, (500, 3))
    plane -= plane.mean(axis=1, keepdims=True)
    unit_normal = np.ones(3) / 3**0.5
    return {
        "scattered": rng.uniform(-3, 3, (1300, 3)),
        "slanted sheets": np.vstack(
            [plane, plane + 0.499 * unit_normal, plane + 1.005 * unit_normal]
        ),
        "exact radius": [(0, 0, 0)] * 5
        + [(0.5, 0, 0)] * 5
        + [(1.0001, 0, 0)] * 500
        + [(9, 9, 9)],
        "shared border": [(x, 0, 0) for x in [1.3] * 4 + [0.9, 0.45, 0] + [-0.4] * 4],
        "all noise": np.eye(3),
    }


def test_finds_connected_components_in_long_chains(spark, many_partitions):
    edges_df = spark.range(297).selectExpr("id AS a", "id + 3 AS b").repartition("b")
    assert (
        list(to_sorted_pandas(find_connected_components(edges_df), "vertex").leader)
        == [0, 1, 2] * 100
    )
