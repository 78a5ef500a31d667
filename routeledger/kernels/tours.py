"""Exact bounds and local search for a single route, or for several routes that share a distance matrix.

`legs` is the square distance matrix. A path is an array of matrix indices from start to end. Functions that take no
path treat the first index as the start and the last as the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from routeledger.kernels.legs import Legs

_NO_WAY = np.iinfo(np.int64).max // 2


def mean_tour_length(legs: Legs) -> float:
    """Return the mean tour length over all visit orders. With n vias, each possible leg occurs in 1/n of them."""
    vias = np.arange(1, len(legs) - 1)
    targets = np.arange(1, len(legs))
    if not len(vias):
        return float(legs[0, 1])
    from_vias = sum(int(legs[via, targets].sum()) for via in vias)
    return (from_vias + int(legs[0, vias].sum() - legs[vias, vias].sum())) / len(vias)


def minimum_spanning_tree_length(legs: Legs) -> int:
    """Return the length of the minimum spanning tree over all stops, ignoring direction (Prim, 1957)."""
    unvisited = np.arange(1, len(legs))
    min_dist = _NO_WAY
    current = total = 0
    while len(unvisited):
        min_dist = np.minimum(
            min_dist, np.minimum(legs[current, unvisited], legs[unvisited, current])
        )
        current = unvisited[min_dist.argmin()]
        total = total + int(min_dist.min())
        unvisited, min_dist = (
            unvisited[unvisited != current],
            min_dist[unvisited != current],
        )
    return total


def optimal_tour_length(legs: Legs) -> int:
    """Return the shortest tour length (Held and Karp, 1962). Runtime is exponential in the number of vias."""
    via_count = len(legs) - 2
    if not via_count:
        return int(legs[0, 1])
    vias = np.arange(via_count)
    subsets = np.arange(1 << via_count)
    members = (subsets[:, None] >> vias) & 1 == 1
    shortest = np.full(members.shape, _NO_WAY)
    shortest[1 << vias, vias] = legs[0, vias + 1]
    for size in range(2, via_count + 1):
        subset, last = np.nonzero(
            members & (members.sum(axis=1, keepdims=True) == size)
        )
        shortest[subset, last] = (
            shortest[subset ^ (1 << last)] + legs[vias + 1, last[:, None] + 1]
        ).min(axis=1)
    return int((shortest[-1] + legs[vias + 1, -1]).min())


def two_opt(legs: Legs, path: np.ndarray) -> np.ndarray:
    """Apply 2-opt: reverse interior segments of `path` until no reversal shortens it (Croes, 1958).

    Reversed segments are costed in their new direction, so one-way streets are respected.
    """
    path, num_starts, unchanged, i = path.copy(), len(path) - 3, 0, 1
    while unchanged < num_starts:
        prev, tail = path[i - 1], path[i:]
        forward = legs[tail[:-1], tail[1:]]
        reversal_cost = np.cumsum(legs[tail[1:-1], tail[:-2]] - forward[:-1])
        delta = (
            legs[prev, tail[1:-1]]
            + reversal_cost
            + legs[tail[0], tail[2:]]
            - legs[prev, tail[0]]
            - forward[1:]
        )
        if delta.min() < 0:
            segment = tail[: delta.argmin() + 2]
            segment[:] = segment[::-1].copy()
            unchanged = 0
        else:
            unchanged += 1
        i = i % num_starts + 1
    return path


def relocate_and_swap_vias(
    legs: np.ndarray,
    forbidden: np.ndarray,
    paths: list[np.ndarray],
    fewest: np.ndarray | int,
    most: np.ndarray | int,
) -> list[np.ndarray]:
    """Relocate and swap vias between paths, running 2-opt after each pass, until no move reduces the total length.

    Relocations never shrink a path below `fewest` vias or grow it beyond `most`. No path may become longer than the
    longest input path, and no relocation or swap may introduce a `forbidden` leg.
    """
    max_length = max(path_length(legs, path) for path in paths)
    costs = np.where(forbidden, _NO_WAY // 4, legs)
    fewest = np.broadcast_to(fewest, len(paths))
    most = np.broadcast_to(most, len(paths))
    paths, optimized, improved = list(paths), [None] * len(paths), True
    while improved:
        improved = False
        try_move = _make_move_operator(legs, costs, paths, fewest, most, max_length)
        for via in np.sort(np.concatenate([path[1:-1] for path in paths])):
            if try_move(via):
                improved = True
                try_move = _make_move_operator(
                    legs, costs, paths, fewest, most, max_length
                )
        paths = [
            path if path is prev else two_opt(legs, path)
            for path, prev in zip(paths, optimized, strict=True)
        ]
        optimized = list(paths)
    return paths


def path_length(legs: Legs, path: np.ndarray) -> int:
    return int(legs[path[:-1], path[1:]].sum())


def _make_move_operator(
    legs: np.ndarray,
    costs: np.ndarray,
    paths: list[np.ndarray],
    fewest: np.ndarray,
    most: np.ndarray,
    max_length: int,
) -> Callable[[int], bool]:
    """Build a function that applies the best improving inter-route relocation or swap for a via.

    The function updates `paths` in place and returns True if it made a move. State that does not depend on the via is
    precomputed, so the function must be rebuilt after each move.
    """
    sizes = np.array([len(path) for path in paths])
    stops = np.concatenate(paths)
    path_ids = np.repeat(np.arange(len(paths)), sizes)
    starts = sizes.cumsum() - sizes
    pos = np.arange(len(stops)) - starts[path_ids]
    pred = np.roll(stops, 1)
    succ = np.roll(stops, -1)
    inbound = legs[pred, stops]
    incident = inbound + np.roll(inbound, -1)
    slack = max_length - np.add.reduceat(inbound * (pos > 0), starts)[path_ids]
    can_insert = (sizes - 2 < most)[path_ids] & (pos > 0)
    is_via = (pos > 0) & (pos < sizes[path_ids] - 1)

    def try_move(via: int) -> bool:
        src = int((stops == via).argmax())
        to_via = costs[:, via][pred]
        from_via = costs[via]
        moves = []
        for is_swap in (
            (False, True)
            if sizes[path_ids[src]] - 2 > fewest[path_ids[src]]
            else (True,)
        ):
            if is_swap:
                src_delta = (costs[pred[src]] + costs[:, succ[src]])[stops] - incident[
                    src
                ]
                dst_delta = to_via + from_via[succ] - incident
                eligible = is_via
            else:
                src_delta = costs[pred[src], succ[src]] - incident[src]
                dst_delta = to_via + from_via[stops] - inbound
                eligible = can_insert
            delta = src_delta + dst_delta
            valid = (
                (delta < 0)
                & eligible
                & (path_ids != path_ids[src])
                & (dst_delta <= slack)
                & (src_delta <= slack[src])
            )
            if len(candidates := valid.nonzero()[0]):
                dst = candidates[delta[candidates].argmin()]
                moves.append((delta[dst], is_swap, dst))
        if not moves:
            return False
        _, is_swap, dst = min(moves)
        src_path = np.delete(paths[path_ids[src]], pos[src])
        dst_path = np.insert(paths[path_ids[dst]], pos[dst], via)
        if is_swap:
            src_path = np.insert(src_path, pos[src], stops[dst])
            dst_path = np.delete(dst_path, pos[dst] + 1)
        paths[path_ids[src]], paths[path_ids[dst]] = src_path, dst_path
        return True

    return try_move
