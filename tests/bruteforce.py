"""Brute-force NumPy versions of the geometry operators, for comparison in tests.

These follow the definitions literally (all pairs, one pick at a time) and are
only meant for the small tables the tests use.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def sqd(a: np.ndarray, b: np.ndarray) -> float:
    s = 0.0
    for x, y in zip(a, b):
        s = s + (x - y) * (x - y)
    return s


def sq_matrix(x: np.ndarray) -> np.ndarray:
    acc = np.zeros((len(x), len(x)))
    for j in range(x.shape[1]):
        diff = x[:, j][:, None] - x[:, j][None, :]
        acc += diff * diff
    return acc


def valid_points(pv: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """dataset -> (ids sorted ascending, coordinates) of valid typed points."""
    out = {}
    for ds, g in pv.groupby("dataset"):
        lens = [len(c) for c in g["coords"] if c is not None and len(c) > 0]
        if not lens:
            continue
        vals, counts = np.unique(lens, return_counts=True)
        dim = int(vals[np.lexsort((vals, -counts))[0]])
        keep = []
        for pid, c in zip(g["point_id"], g["coords"]):
            if c is None or len(c) != dim:
                continue
            arr = np.array([np.nan if e is None else e for e in c], dtype=float)
            if np.all(np.isfinite(arr)):
                keep.append((pid, arr))
        if keep:
            keep.sort(key=lambda t: t[0])
            out[ds] = (np.array([k[0] for k in keep], dtype=np.int64), np.stack([k[1] for k in keep]))
    return out


def farthest_pair(ids: np.ndarray, x: np.ndarray):
    d = sq_matrix(x)
    best = None
    n = len(ids)
    for i in range(n):
        for j in range(i + 1, n):
            a, b = min(ids[i], ids[j]), max(ids[i], ids[j])
            key = (-d[i, j], a, b)
            if best is None or key < best:
                best = key
    return None if best is None else (int(best[1]), int(best[2]), math.sqrt(-best[0]))


def farthest_first(ids: np.ndarray, x: np.ndarray, k: int):
    """Picks (ids in order), gaps, final radius."""
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    picked = [0]
    gaps = [None]
    dmin = np.array([sqd(x[i], x[0]) for i in range(len(ids))])
    dmin[0] = -1
    while len(picked) < min(k, len(ids)):
        cand = [i for i in range(len(ids)) if i not in picked]
        i = min(cand, key=lambda i: (-dmin[i], ids[i]))
        picked.append(i)
        gaps.append(math.sqrt(dmin[i]))
        for j in range(len(ids)):
            if j not in picked:
                dmin[j] = min(dmin[j], sqd(x[j], x[i]))
        dmin[i] = -1
    rest = [dmin[j] for j in range(len(ids)) if j not in picked]
    radius = math.sqrt(max(rest)) if rest else 0.0
    return [int(ids[i]) for i in picked], gaps, radius


def greedy(ids: np.ndarray, x: np.ndarray, k: int):
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    n = len(ids)
    if n <= k:
        return [int(i) for i in ids]
    d = sq_matrix(x)
    free = set(range(n))
    picks = []
    for _ in range(k // 2):
        best = None
        for i in free:
            for j in free:
                if ids[i] < ids[j]:
                    key = (-d[i, j], ids[i], ids[j])
                    if best is None or key < best:
                        best = key
                        bi, bj = i, j
        picks += [int(ids[bi]), int(ids[bj])]
        free -= {bi, bj}
    if k % 2:
        picks.append(int(min(ids[i] for i in free)))
    return picks


def average_distance(x: np.ndarray):
    n = len(x)
    if n < 2:
        return None
    d = np.sqrt(sq_matrix(x)[np.triu_indices(n, 1)])
    return float(d.mean())
