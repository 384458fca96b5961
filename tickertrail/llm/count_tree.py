"""An R-tree over count vectors for finding candidates in a Jaccard similarity search."""

import numpy as np

_FANOUT = 8


def count_vector(tokens: np.ndarray, n_groups: int) -> np.ndarray:
    """Count how many of a set's hashed tokens fall into each group.

    Within a group, two sets share at most the smaller of their counts, so the sum of element-wise
    minima is an upper bound on their overlap. The result uses the smallest dtype that fits.
    """
    groups = (tokens % np.uint64(n_groups)).view(np.int64)
    counts = np.bincount(groups, minlength=n_groups)
    return counts.astype(np.min_scalar_type(counts.max()))


def decode_count_vector(encoded: bytes, n_groups: int) -> np.ndarray:
    """Deserialize a `count_vector` from bytes."""
    return np.frombuffer(encoded, f"u{len(encoded) // n_groups}")


def meets_jaccard_threshold(overlap, size, other_size, threshold_percent: int):
    """Return whether the overlap and set sizes give a Jaccard index of at least ``threshold_percent``."""
    return 100 * overlap >= threshold_percent * (size + other_size - overlap)


class CountTree:
    """A packed R-tree whose points are the count vectors of sets with the given ``sizes``.

    ``max_overlaps`` caps the number of tokens each set can share and defaults to ``sizes``. Each node
    stores the upper corner of its bounding box, its minimum size and its maximum overlap, which bound
    the similarity of every set in its subtree. The bound does not use the lower corner, so that is
    not stored.
    """

    def __init__(
        self,
        points: np.ndarray,
        sizes: np.ndarray,
        max_overlaps: np.ndarray | None = None,
    ):
        self._order = _packing_order(points, np.arange(len(points)))
        max_overlaps = sizes if max_overlaps is None else max_overlaps
        level = [values[self._order] for values in (points, sizes, max_overlaps)]
        self._levels = [level]
        while len(level[0]) > _FANOUT:
            node_starts = np.arange(0, len(level[0]), _FANOUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), level)
            level = [
                ufunc.reduceat(values, node_starts) for ufunc, values in reductions
            ]
            self._levels.append(level)

    def candidates(
        self,
        point: np.ndarray,
        size: int,
        threshold_percent: int,
        max_overlap: int | None = None,
    ) -> np.ndarray:
        """Return the indices of points that may meet the threshold, by descending overlap bound."""
        nodes = np.zeros(1, np.int64)
        for corners, sizes, max_overlaps in reversed(self._levels):
            nodes = (_FANOUT * nodes[:, None] + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(sizes)]
            bounds = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.uint32)
            bounds = np.minimum(
                bounds, np.minimum(max_overlaps[nodes], max_overlap or size)
            )
            is_candidate = meets_jaccard_threshold(
                bounds, size, np.maximum(sizes[nodes], bounds), threshold_percent
            )
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
        return self._order[nodes[np.argsort(-bounds, kind="stable")]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursively splitting along the widest axis at full-node boundaries."""
    if len(indices) <= _FANOUT:
        return indices
    axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    split_index = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, half) for half in np.split(indices, [split_index])]
    )
