"""Upper bounds on inner products from precomputed pivot distances (Mico, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a query and a candidate is at least the difference between their
distances to any pivot. Since 2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2, the largest such difference gives an upper
bound on the score.
"""

import numpy as np

INITIAL_STEP_SIZE = 64
NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
# Distances are doubles. Bounds are relaxed by this relative tolerance, which far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_SQUARED_NORM = 2.0**62


class PivotTable:
    """A block of vectors with their squared norms and their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.distances = np.ascontiguousarray(distances.T)
        self.norms = squared_norms(vectors)
        self.largest_distance = distances.max(initial=0.0)

    def best_possible(self, distances: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's scores in this block, using the range of distances to each pivot."""
        pivot_min = self.distances.min(axis=1)
        pivot_max = self.distances.max(axis=1)
        min_distances = np.maximum(pivot_min - distances, distances - pivot_max).max(
            axis=1, initial=0.0
        )
        return score_upper_bounds(
            min_distances,
            norms + self.norms.max(),
            self.largest_distance + distances.max(initial=0.0),
        )

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = NO_SCORE_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all candidates evaluated to find the top `k` scoring at least `min_score`."""
        min_distances = np.abs(self.distances - distances[:, None]).max(
            axis=0, initial=0.0
        )
        max_distance = self.largest_distance + distances.max(initial=0.0)
        bounds = score_upper_bounds(
            min_distances, self.norms + squared_norms(vector), max_distance
        )
        order = np.flatnonzero((bounds >= min_score) & (self.ids != query_id))
        order = order[np.argsort(-bounds[order])]
        scores = np.zeros(0, dtype=np.int64)
        batch_size = max(k, INITIAL_STEP_SIZE)
        while len(scores) < len(order):
            if (
                len(scores)
                and bounds[order[len(scores)]] < np.partition(scores, -k)[-k]
            ):
                break
            scores = np.concatenate(
                (
                    scores,
                    self.vectors[order[len(scores) : len(scores) + batch_size]]
                    @ vector,
                )
            )
            batch_size += batch_size // 2
        return self.ids[order[: len(scores)]], scores


def score_upper_bounds(
    min_distances: np.ndarray, norm_sums: np.ndarray, max_distance: float
) -> np.ndarray:
    """Bound the scores of vector pairs at least `min_distances` apart whose squared norms sum to `norm_sums`."""
    return (
        norm_sums * (1 + _ROUNDING_TOLERANCE)
        - np.maximum(min_distances - _ROUNDING_TOLERANCE * max_distance, 0.0) ** 2
    ) / 2


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector. Raise ValueError if a vector's scores could overflow 64 bits."""
    norms = np.square(vectors, dtype=np.float64).sum(axis=-1)
    if np.any(norms > _MAX_SQUARED_NORM):
        raise ValueError(
            "A vector is too long for 64-bit scores; quantize with a smaller scale."
        )
    return norms


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    width = max(vectors.shape[1], pivots.shape[1])
    vectors, distances = pad_to_width(vectors, width), np.empty(
        (len(vectors), len(pivots))
    )
    for i, pivot in enumerate(pad_to_width(pivots, width)):
        distances[:, i] = np.linalg.norm(vectors - pivot, axis=1)
    return distances


def select_farthest_first_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from `sample` by farthest-first traversal, falling back to the origin if none are selected."""
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.max(initial=0.0) > 0:
        pivot_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[pivot_indices] if pivot_indices else np.zeros((1, 1))


def pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Right-pad each row with zeros to `width` columns."""
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
