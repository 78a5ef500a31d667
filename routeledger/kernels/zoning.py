"""k-means on the sphere for one block of collection points."""

from __future__ import annotations

import numpy as np


def cluster(lat: np.ndarray, lng: np.ndarray, zone_count: int, seed: int) -> np.ndarray:
    """Return the zone label of each point. A centroid is the arithmetic mean of its zone's latitudes and longitudes.

    Points are reassigned to their nearest centroid until an assignment repeats, which usually indicates convergence.
    """
    points = _unit_vectors(lat, lng)
    centroids = _init_kmeans_plus_plus(points, zone_count, np.random.default_rng(seed))
    seen = set()
    while True:
        zones = np.unique((points @ centroids.T).argmax(axis=1), return_inverse=True)[1]
        if zones.tobytes() in seen:
            return zones
        seen.add(zones.tobytes())
        sizes = np.bincount(zones)
        centroids = _unit_vectors(
            np.bincount(zones, lat) / sizes, np.bincount(zones, lng) / sizes
        )


def _init_kmeans_plus_plus(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `count` distinct initial centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    chosen = [rng.integers(len(points))]
    sq_distances = ((points - points[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < count and sq_distances.any():
        chosen.append(rng.choice(len(points), p=sq_distances / sq_distances.sum()))
        sq_distances = np.minimum(
            sq_distances, ((points - points[chosen[-1]]) ** 2).sum(axis=1)
        )
    return points[chosen]


def _unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    lat, lng = np.radians(lat), np.radians(lng)
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
