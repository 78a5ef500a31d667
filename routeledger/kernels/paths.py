"""Shortest paths on the street subgraph extracted for one route."""

from __future__ import annotations

import heapq
from collections.abc import Collection
from functools import cached_property

import numpy as np
import pyarrow as pa

from routeledger.functions.units import OVERFLOW_LENGTH_MM
from routeledger.kernels.legs import haversine

_UNREACHED = np.iinfo(np.int64).max

# On large graphs, stops are processed in chunks to keep about this many (stop, node) pairs in memory.
_LABELS_AT_ONCE = 1_000_000


class StreetGraph:
    """Graph of junctions (`node_id`, `lat`, `lng`, `exits`), indexed from 0 by id. Drops edges to outside nodes."""

    def __init__(self, junctions: pa.StructArray):
        *columns, out_edges = junctions.take(
            np.argsort(junctions.field("node_id"))
        ).flatten()
        self.node_ids, self.lat, self.lng = (column.to_numpy() for column in columns)
        self.size = len(self.node_ids)

        dst_ids, length_mm = (
            column.to_numpy() for column in out_edges.flatten().flatten()
        )
        src = out_edges.value_parent_indices().to_numpy()
        dst = np.searchsorted(self.node_ids, dst_ids).clip(max=self.size - 1)
        in_graph = self.node_ids[dst] == dst_ids
        self._src = src[in_graph]
        self._dst = dst[in_graph]
        self._length = length_mm[in_graph].clip(max=OVERFLOW_LENGTH_MM)
        self._first_edge = np.searchsorted(self._src, np.arange(self.size + 1))

    def nearest(self, lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
        """Return the nearest node to each coordinate by great-circle distance, breaking ties by lowest id."""
        chunks = self._in_parts(np.arange(len(lat))[:, None])
        return np.concatenate(
            [
                haversine(lat[chunk], lng[chunk], self.lat, self.lng).argmin(axis=1)
                for chunk in chunks
            ]
        )

    def lengths_mm(self, origins: np.ndarray, targets: np.ndarray) -> pa.Array:
        """Return the origin-by-target shortest path lengths in row-major order, with null for unreachable pairs."""
        unique_origins, inverse = np.unique(origins, return_inverse=True)
        lengths = np.concatenate(
            [
                self._search(chunk)[:, targets]
                for chunk in self._in_parts(unique_origins)
            ]
        )[inverse].ravel()
        return pa.array(lengths, mask=lengths == _UNREACHED)

    def drive(
        self, origin: int, target: int, blocked: Collection[int] = ()
    ) -> tuple[int | None, list[int]]:
        """Return the length and nodes of the shortest path, if any, that avoids edges between two `blocked` nodes.

        Ties are broken by fewest edges, then by lowest predecessor at each node. Dijkstra's algorithm stops as soon
        as the target is settled.
        """
        offsets, dst, length = self._as_lists
        queue, predecessors = [(0, 0, origin, origin)], {}
        while queue:
            distance, edge_count, node, predecessor = heapq.heappop(queue)
            if node in predecessors:
                continue
            predecessors[node] = predecessor
            if node == target:
                path = [target]
                while path[-1] != origin:
                    path.append(predecessors[path[-1]])
                return min(distance, OVERFLOW_LENGTH_MM), path[::-1]
            for edge in range(offsets[node], offsets[node + 1]):
                if dst[edge] not in predecessors and not (
                    node in blocked and dst[edge] in blocked
                ):
                    heapq.heappush(
                        queue,
                        (distance + length[edge], edge_count + 1, dst[edge], node),
                    )
        return None, []

    @cached_property
    def _as_lists(self) -> tuple[list[int], ...]:
        return self._first_edge.tolist(), self._dst.tolist(), self._length.tolist()

    def _in_parts(self, items: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            items, min(len(items), len(items) * self.size // _LABELS_AT_ONCE) or 1
        )

    def _search(self, origins: np.ndarray) -> np.ndarray:
        """Run Bellman-Ford for all origins at once, relaxing edges only from just-improved labels until convergence."""
        distances = np.full(len(origins) * self.size, _UNREACHED)
        frontier = np.arange(len(origins)) * self.size + origins
        distances[frontier] = 0
        degrees = np.diff(self._first_edge)
        last_update = np.empty_like(distances)
        while len(frontier):
            node = frontier % self.size
            degree = degrees[node]
            label = np.repeat(frontier, degree)
            edge = np.arange(len(label)) + np.repeat(
                self._first_edge[node] - degree.cumsum() + degree, degree
            )
            new_distances = np.minimum(
                distances[label] + self._length[edge], OVERFLOW_LENGTH_MM
            )
            target = label - self._src[edge] + self._dst[edge]
            improved = np.flatnonzero(new_distances < distances[target])
            target = target[improved]
            np.minimum.at(distances, target, new_distances[improved])
            last_update[target] = improved
            frontier = target[last_update[target] == improved]
        return distances.reshape(len(origins), self.size)
