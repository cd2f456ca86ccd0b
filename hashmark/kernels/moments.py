"""Compute cross-product sums for all column pairs using matrix multiplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PAIR_SCHEMA = """
    a bigint, b bigint, n double, sum_ab double,
    sum_a double, squares_a double, min_a double, max_a double,
    sum_b double, squares_b double, min_b double, max_b double
"""


def pair_moments(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row of moments per column pair a < b, over the partition's rows where neither value is missing.

    Values are centred on `centres` before summing, for numerical stability when the sums are later subtracted.
    """
    n_columns = len(centres)
    n, sums, squares, products = np.zeros((4, n_columns, n_columns))
    minima = np.full((n_columns, n_columns), np.inf)
    maxima = np.full((n_columns, n_columns), -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            dtype=float,
        )
        not_null = ~np.isnan(values)
        centred = np.where(not_null, values - centres[:, None], 0)
        weights = not_null.T.astype(float)
        n += weights.T @ weights
        sums += centred @ weights
        squares += centred**2 @ weights
        products += centred @ centred.T

        # Most columns are null in the same rows, so compute min and max once per distinct null mask.
        columns_by_mask = {}
        for column, mask in enumerate(not_null):
            columns_by_mask.setdefault(mask.tobytes(), []).append(column)
        for columns in columns_by_mask.values():
            subset = values[:, not_null[columns[0]]]
            minima[:, columns] = np.fmin(
                minima[:, columns],
                np.fmin.reduce(subset, 1, keepdims=True, initial=np.inf),
            )
            maxima[:, columns] = np.fmax(
                maxima[:, columns],
                np.fmax.reduce(subset, 1, keepdims=True, initial=-np.inf),
            )

    a, b = np.triu_indices(n_columns, 1)
    pairs = {"a": a, "b": b, "n": n[a, b], "sum_ab": products[a, b]}
    for suffix, indices in (("a", (a, b)), ("b", (b, a))):
        for name, matrix in (
            ("sum", sums),
            ("squares", squares),
            ("min", minima),
            ("max", maxima),
        ):
            pairs[f"{name}_{suffix}"] = matrix[indices]
    yield pa.record_batch(pairs)
