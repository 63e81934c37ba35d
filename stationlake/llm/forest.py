"""Union-find over numpy arrays, for the links that one task finds."""

from __future__ import annotations

import numpy as np


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join each a[i] with b[i]: afterwards both lead to the same place in ``root``, a lower or equal one."""
    while len(a):
        a, b = root[a], root[b]
        while (root[a] != a).any() or (root[b] != b).any():
            a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def flatten(root: np.ndarray) -> np.ndarray:
    """The last place that each one leads to."""
    while (root[root] != root).any():
        root = root[root]
    return root
