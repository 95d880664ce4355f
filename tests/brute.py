"""Brute-force NumPy versions of the clustering rules, for checking the Spark jobs on small inputs."""

from __future__ import annotations

import numpy as np


def pair_matrix(x: np.ndarray) -> np.ndarray:
    """Euclidean distances, summing squared differences coordinate by coordinate."""
    n = len(x)
    acc = np.zeros((n, n))
    for j in range(x.shape[1]):
        d = x[:, j][:, None] - x[:, j][None, :]
        acc = acc + d * d
    return np.sqrt(acc)


def dbscan(ids, x, eps, min_pts, mode="symmetric"):
    """Returns dict id -> (cluster, is_core, role)."""
    ids = np.asarray(ids, dtype=np.int64)
    x = np.asarray(x, dtype=float).reshape(len(ids), -1)
    n = len(ids)
    if n == 0:
        return {}
    d = pair_matrix(x)
    near = (d < eps) & ~np.eye(n, dtype=bool)
    larger = ids[None, :] > ids[:, None]
    if mode == "symmetric":
        cnt = near.sum(1)
        core = cnt + 1 >= min_pts
    else:
        fwd = (near & larger).sum(1)
        core = (fwd >= 1) & (fwd + 1 >= min_pts)
    # components over cores
    comp = {}
    order = np.argsort(ids)
    for s in order:
        if not core[s] or s in comp:
            continue
        stack, members = [s], []
        comp[s] = -1
        while stack:
            u = stack.pop()
            members.append(u)
            for v in np.nonzero(near[u] & core)[0]:
                if v not in comp:
                    comp[v] = -1
                    stack.append(v)
        name = min(ids[m] for m in members)
        for m in members:
            comp[m] = name
    out = {}
    for i in range(n):
        if core[i]:
            out[int(ids[i])] = (int(comp[i]), True, "core")
            continue
        if mode == "symmetric":
            cand = [comp[j] for j in np.nonzero(near[i] & core)[0]]
        else:
            cand = [comp[j] for j in np.nonzero(near[i] & core & (ids < ids[i]))[0]]
        if cand:
            out[int(ids[i])] = (int(min(cand)), False, "border")
        else:
            out[int(ids[i])] = (-1, False, "noise")
    return out
