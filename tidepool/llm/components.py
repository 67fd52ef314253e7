"""Connected components of the links found inside one task."""

from __future__ import annotations

import numpy as np


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each node's component, for links ``a[i] - b[i]`` between nodes 0 to n - 1."""
    label = np.arange(n)
    while len(a):
        lower = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], lower)
        np.minimum.at(label, label[b], lower)
        label = label[label]
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(label, before):
            break
    return label
