"""Exact selections on small, bounded point sets already held by the driver.

The two-round algorithms end with at most k * l points per point set (the
union of the parts' picks), which the driver already holds after the first
round.  Running further Spark jobs over a few dozen points would only add job
overhead, so the second round runs here, with the same distance arithmetic
(squared differences summed in coordinate order) and the same tie rules as the
distributed operators.
"""

from __future__ import annotations

import math

import numpy as np

from tallyspace.operators.tiles import sq_distances, sq_distances_to


def greedy_pairs(ids: np.ndarray, x: np.ndarray, k: int) -> list[int]:
    """Greedy farthest pairs: all points (by id) if at most k; else floor(k/2) farthest
    free pairs, ties to the smallest (id_a, id_b), then for odd k the lowest free id."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    n = len(ids)
    if n <= k:
        return [int(i) for i in ids]
    d = sq_distances(x, x)
    free = np.ones(n, dtype=bool)
    picks: list[int] = []
    upper = np.triu(np.ones((n, n), dtype=bool), 1)
    for _ in range(k // 2):
        mask = upper & free[:, None] & free[None, :]
        best = d[mask].max()
        rows, cols = np.nonzero(mask & (d == best))
        # ids are sorted, so row-major order gives the smallest (id_a, id_b) first.
        i, j = rows[0], cols[0]
        picks += [int(ids[i]), int(ids[j])]
        free[i] = free[j] = False
    if k % 2:
        picks.append(int(ids[np.flatnonzero(free)[0]]))
    return picks


def farthest_first(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[list[int], float]:
    """Farthest-first from the lowest id, ties to the lowest id: (picks, final radius)."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    n = len(ids)
    picked = [0]
    d2 = sq_distances_to(x, x[0])
    alive = np.ones(n, dtype=bool)
    alive[0] = False
    while len(picked) < min(k, n):
        idx = np.flatnonzero(alive)
        best = idx[np.lexsort((ids[idx], -d2[idx]))[0]]
        picked.append(int(best))
        alive[best] = False
        d2 = np.minimum(d2, sq_distances_to(x, x[best]))
    rest = d2[alive]
    radius = math.sqrt(rest.max()) if len(rest) else 0.0
    return [int(ids[i]) for i in picked], radius


def diameter(x: np.ndarray) -> float:
    """Largest distance between two rows (0 below two rows)."""
    if len(x) < 2:
        return 0.0
    return math.sqrt(sq_distances(x, x).max())


def mean_distance(x: np.ndarray) -> float | None:
    """Mean distance over unordered pairs of rows (None below two rows)."""
    n = len(x)
    if n < 2:
        return None
    return float(np.sqrt(sq_distances(x, x)[np.triu_indices(n, 1)]).mean())
