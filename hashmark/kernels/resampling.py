"""Poisson bootstrap weights seeded by each row's key, so they do not depend on which task processes the row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def resampled_totals(
    batches: Iterator[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `values` and `copies` lists with the total weight and weighted sum of each resample.

    A value with c copies is drawn Poisson(c) times, using the row's `seed`. If the row holds an entire group
    (`is_whole`), empty resamples are redrawn.
    """
    for batch in batches:
        weights, sums = np.zeros((2, len(batch), n_resamples))
        for row, (seed, values, counts) in enumerate(
            zip(batch["seed"], batch["values"], batch["copies"])
        ):
            rng = np.random.default_rng(seed.as_py() % 2**64)
            values = values.values.to_numpy()
            counts = counts.values.to_numpy()
            pending = np.arange(n_resamples)
            while len(pending):
                for start in range(0, len(values), 128):
                    chunk = slice(start, start + 128)
                    draws = rng.poisson(
                        counts[chunk], (len(pending), len(values[chunk]))
                    )
                    weights[row, pending] += draws.sum(axis=1)
                    sums[row, pending] += draws @ values[chunk]
                pending = np.flatnonzero(
                    (weights[row] == 0) & batch["is_whole"][row].as_py()
                )
        output = batch.drop_columns(["seed", "is_whole", "values", "copies"])
        yield output.append_column("weight", pa.array(list(weights))).append_column(
            "total", pa.array(list(sums))
        )
