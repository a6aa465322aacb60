"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def exact_pagerank(nodes: Iterable, edges: Mapping[tuple, int]) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(index), len(index)))
    for (source, target), weight in edges.items():
        weights[index[target], index[source]] = weight
    coefficients = np.eye(len(index)) - 0.85 * weights / np.maximum(
        weights.sum(axis=0), 1
    )
    scores = np.linalg.solve(coefficients, np.ones(len(index)))
    return dict(zip(index, scores / scores.sum()))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive outranks a negative, counting ties as 0.5."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def standardize(features: pd.DataFrame) -> pd.DataFrame:
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0.0)


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
