"""Pool adjacent violators algorithm (Ayer et al., 1955) for one contiguous range of sorted points."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def pool_adjacent_violators(pools: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Merge adjacent pools until the means `total` / `n` are strictly increasing within each `keys` group.

    Rows must be sorted by `keys` and `low`. Each row summarizes the points from `low` to `high`.
    """
    is_group_start = np.arange(len(pools)) == 0
    for key in keys:
        codes = (
            pools[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        is_group_start[1:] |= codes[1:] != codes[:-1]
    starts, n, total = (
        np.arange(len(pools)),
        pools["n"].to_numpy(),
        pools["total"].to_numpy(),
    )
    while len(
        boundaries := np.flatnonzero(
            is_group_start[starts] | (np.diff(total / n, prepend=0) > 0)
        )
    ) < len(starts):
        starts, n, total = (
            starts[boundaries],
            np.add.reduceat(n, boundaries),
            np.add.reduceat(total, boundaries),
        )
    ends = np.append(starts, len(pools))[1:] - 1
    start_columns = {name: pools[name].take(starts) for name in (*keys, "part", "low")}
    return pa.table(
        start_columns | {"high": pools["high"].take(ends), "n": n, "total": total}
    )
