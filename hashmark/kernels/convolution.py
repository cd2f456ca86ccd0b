"""Poisson binomial distributions, stored as a minimum count (`least`) and the PMF starting at that count (`mass`)."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

DISTRIBUTION_SCHEMA = "least bigint, mass array<double>"

# Tolerance for comparing a cumulative probability with a quantile level.
LEVEL_TOLERANCE = 1e-9

# Tails below this fraction of the peak are rounding noise and are truncated, so n trials keep about 8 sqrt(n) counts.
_NEGLIGIBLE_MASS = 1e-15


def poisson_binomial_distributions(prob_lists: pa.ListArray) -> pa.StructArray:
    """Compute the distribution for each list of success probabilities, vectorized over lists of equal length."""
    lengths = prob_lists.value_lengths().to_numpy()
    probs = prob_lists.flatten().to_numpy()
    offsets = np.r_[0, np.cumsum(lengths + 1)]
    mass = np.zeros(offsets[-1])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        pmf = np.zeros((length + 1, len(rows)))
        pmf[0] = 1
        for trial in range(length):
            success_mass = pmf[: trial + 1] * probs[offsets[rows] - rows + trial]
            pmf[: trial + 1] -= success_mass
            pmf[1 : trial + 2] += success_mass
        mass[offsets[rows] + np.arange(length + 1)[:, None]] = pmf
    return _to_distribution_array(
        np.zeros(len(prob_lists), np.int64), pa.ListArray.from_arrays(offsets, mass)
    )


def convolve_distributions(dist_lists: pa.ListArray) -> pa.StructArray:
    """Convolve each list of independent count distributions into the distribution of their sum."""
    sums = [
        reduce(
            _convolve, ((dist["least"].as_py(), dist["mass"].values) for dist in dists)
        )
        for dists in dist_lists
    ]
    return _to_distribution_array(
        [min_count for min_count, _ in sums], [mass for _, mass in sums]
    )


def quantiles(distributions: pa.StructArray, levels: Sequence[float]) -> pa.ListArray:
    """For each distribution and level, return the smallest count whose cumulative probability reaches the level."""
    masses = distributions.field("mass")
    lengths = masses.value_lengths().to_numpy()
    starts = (np.cumsum(lengths) - lengths)[:, None]
    cumulative = np.r_[0, np.cumsum(masses.flatten())]
    indices = (
        np.searchsorted(
            cumulative[1:], cumulative[starts] + np.array(levels) - LEVEL_TOLERANCE
        )
        - starts
    )
    counts = distributions.field("least").to_numpy()[:, None] + indices.clip(
        0, lengths[:, None] - 1
    )
    return pa.ListArray.from_arrays(
        np.arange(len(counts) + 1) * len(levels), counts.ravel()
    )


def _convolve(
    one: tuple[int, np.ndarray], other: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    length = len(one[1]) + len(other[1]) - 1
    fft_size = 1 << length.bit_length()
    mass = np.fft.irfft(
        np.fft.rfft(one[1], fft_size) * np.fft.rfft(other[1], fft_size)
    )[:length].clip(0)
    first, last = np.flatnonzero(mass > _NEGLIGIBLE_MASS * mass.max())[[0, -1]]
    return one[0] + other[0] + int(first), mass[first : last + 1] / mass.sum()


def _to_distribution_array(
    min_counts: Sequence[int], masses: Sequence
) -> pa.StructArray:
    columns = [
        pa.array(min_counts, pa.int64()),
        pa.array(masses, pa.list_(pa.float64())),
    ]
    return pa.StructArray.from_arrays(columns, ["least", "mass"])
