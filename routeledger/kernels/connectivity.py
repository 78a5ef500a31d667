"""Connected components and nearest-source search within one graph block. Nodes are indexed from 0 in id order."""

from __future__ import annotations

import heapq

import numpy as np

from routeledger.functions.units import OVERFLOW_LENGTH_MM


def weak_components(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its weakly connected component."""
    root = np.arange(node_count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root


def strong_components(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its strongly connected component (Sharir, 1981)."""
    offsets, predecessors = _build_adjacency(node_count, dst, src)
    labels = [-1] * node_count
    for node in reversed(_dfs_postorder(node_count, src, dst)):
        if labels[node] >= 0:
            continue
        members, labels[node] = [node], node
        for member in members:
            for predecessor in predecessors[offsets[member] : offsets[member + 1]]:
                if labels[predecessor] < 0:
                    labels[predecessor] = node
                    members.append(predecessor)
        label = min(members)
        for member in members:
            labels[member] = label
    return np.array(labels, dtype=np.int64)


def multi_source_dijkstra(
    node_count: int,
    src: np.ndarray,
    dst: np.ndarray,
    cost: np.ndarray,
    sources: list[tuple[int, int, int]],
) -> np.ndarray:
    """Run Dijkstra's algorithm from multiple sources at once.

    Sources and result rows are (cost, source id, node). Each reachable node gets one row with its minimum cost, with
    ties broken by the lowest source id. Costs saturate at `OVERFLOW_LENGTH_MM`.
    """
    offsets, targets, costs = _build_adjacency(node_count, src, dst, cost)
    queue = sorted(sources)
    settled = [False] * node_count
    reached = []
    while queue:
        path_cost, source_id, node = label = heapq.heappop(queue)
        if settled[node]:
            continue
        settled[node] = True
        reached.append(label)
        for edge in range(offsets[node], offsets[node + 1]):
            if not settled[targets[edge]]:
                heapq.heappush(
                    queue,
                    (
                        min(path_cost + costs[edge], OVERFLOW_LENGTH_MM),
                        source_id,
                        targets[edge],
                    ),
                )
    return np.array(reached, dtype=np.int64).reshape(-1, 3)


def _dfs_postorder(node_count: int, src: np.ndarray, dst: np.ndarray) -> list[int]:
    """Return the nodes in depth-first postorder."""
    offsets, targets = _build_adjacency(node_count, src, dst)
    next_edge = offsets[:-1]
    visited = [False] * node_count
    postorder = []
    for start in range(node_count):
        if visited[start]:
            continue
        stack, visited[start] = [start], True
        while stack:
            node = stack[-1]
            if next_edge[node] == offsets[node + 1]:
                postorder.append(stack.pop())
                continue
            target = targets[next_edge[node]]
            next_edge[node] += 1
            if not visited[target]:
                visited[target] = True
                stack.append(target)
    return postorder


def _build_adjacency(
    node_count: int, src: np.ndarray, *edge_attrs: np.ndarray
) -> tuple[list[int], ...]:
    """Return a CSR adjacency list: per-node edge offsets, followed by each edge attribute sorted by source node."""
    order = np.argsort(src)
    offsets = np.searchsorted(src[order], np.arange(node_count + 1))
    return offsets.tolist(), *(attr[order].tolist() for attr in edge_attrs)
