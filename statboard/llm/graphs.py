"""Connected parts of the small graphs that one task sees."""

from __future__ import annotations

import numpy as np


def spanning_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that links lead to, for each of n nodes with links a-b."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
