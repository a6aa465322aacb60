"""Per-task similarity checks on bounded candidate blocks, and connected components of the links."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)


def link_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield edges between similar rows' roots, given (block, root, shingles) sorted by block."""
    for batch in rebatch_by_key(batches, "block"):
        shingles = batch["shingles"].flatten().to_numpy()
        offsets = counts_to_offsets(batch["shingles"].value_lengths().to_numpy())
        old_roots = batch["root"].to_numpy()
        new_roots = old_roots.copy()
        block_starts = np.flatnonzero(run_start_mask(batch["block"].to_numpy()))
        for start, end in pairwise([*block_starts, len(batch)]):
            shingle_sets = shingles[offsets[start] : offsets[end]], np.diff(
                offsets[start : end + 1]
            )
            _union_similar_sets(*shingle_sets, new_roots[start:end], threshold)
        yield pa.record_batch({"node": old_roots, "root": new_roots}).filter(
            old_roots != new_roots
        )


def _union_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, roots: np.ndarray, threshold: Fraction
) -> None:
    """Update `roots` in place so that sets transitively linked by Jaccard similarity share a root.

    Comparisons follow a star pattern: the first set is the center and is compared with all others.
    If multiple components remain, the next set is compared with those outside its component, and
    so on. Sets are pruned if too few of their shingles occur in other sets to reach `threshold`.
    """
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    starts = counts_to_offsets(sizes)[:-1]

    def meets_threshold(
        intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    candidates = np.flatnonzero(
        meets_threshold(np.add.reduceat(frequencies[shingle_ids] > 1, starts), sizes)
    )
    center_by_shingle = np.full(len(frequencies), -1, np.int32)
    for i, center in enumerate(candidates):
        others = candidates[i:][roots[candidates[i:]] != roots[center]]
        if not len(others):
            return
        center_by_shingle[shingle_ids[starts[center] :][: sizes[center]]] = center
        is_shared = (
            center_by_shingle[shingle_ids[concat_ranges(starts[others], sizes[others])]]
            == center
        )
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[others])[:-1]
        )
        matches = others[
            meets_threshold(
                intersection_sizes, sizes[center] + sizes[others] - intersection_sizes
            )
        ]
        if len(matches):
            roots[np.isin(roots, roots[matches], kind="sort")] = roots[center]


def flatten_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each `node` to its `root`, the smallest node it is connected to within the partition."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    while True:
        low, high = np.sort(roots[node_indices.reshape(-1, 2)]).T
        if (low == high).all():
            break
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
