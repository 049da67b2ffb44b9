"""Naive reference implementation of connected components."""

import numpy as np


def reference_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.minimum(labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)),
            labels,
        )
    return labels
