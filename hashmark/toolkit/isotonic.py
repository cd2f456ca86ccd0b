"""Distributed isotonic regression for data too large for one task, and interpolation of the fitted function.

The pool adjacent violators algorithm (PAVA) can merge violators in any order. The points are therefore
range-partitioned and pooled within each partition, and the few remaining pools are merged hierarchically, several
adjacent ranges at a time.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.kernels import pooling
from hashmark.toolkit.joins import broadcast_if_small

RANGES_PER_MERGE = 256
GRID_CELLS = 256


def fit_isotonic(
    points: DataFrame, keys: Sequence[str], ranges_per_merge: int = RANGES_PER_MERGE
) -> DataFrame:
    """Fit a non-decreasing least-squares function of `x` to `y` for each group of `keys`.

    Each output row is a constant segment: the `n` points from `low` to `high` share the fitted `value`.
    """

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pooling.pool_adjacent_violators(
                pa.table(batch), keys
            ).to_batches()

    def pool_ranges(ranges: pa.Table) -> pa.Table:
        return pooling.pool_adjacent_violators(ranges.sort_by("low"), keys)

    n_ranges = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals_by_x = points.groupBy(*keys, "x").agg(
        F.expr("count(*) AS n"), F.expr("double(sum(y)) AS total")
    )
    pools = totals_by_x.repartitionByRange(n_ranges, *keys, "x").sortWithinPartitions(
        *keys, "x"
    )
    pools = pools.selectExpr(
        *keys, "spark_partition_id() AS part", "x AS low", "x AS high", "n", "total"
    )
    pools = pools.mapInArrow(pool_batches, pools.schema.toNullable())
    while True:
        merged = pools.withColumn("part", F.expr(f"int(part DIV {ranges_per_merge})"))
        pools = merged.groupBy(*keys, "part").applyInArrow(pool_ranges, pools.schema)
        if (n_ranges := n_ranges / ranges_per_merge) <= 1:
            return pools.selectExpr(*keys, "low", "high", "n", "total / n AS value")


def interpolate(
    df: DataFrame, segments: DataFrame, keys: Sequence[str], x: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the fitted value at column `x`, which must be in [0, 1]. Groups without a fit get null.

    The function is linear between segments and constant beyond the outermost ones. Each interval is exploded into
    the grid cells it overlaps, which turns the range join into an equi-join.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY low)"
    # An interval covers one constant segment and the linear ramp to the next.
    intervals = segments.selectExpr(
        *(f"{key} AS _{key}" for key in keys),
        f"if(row_number() {window} = 1, 0, low) AS _start",
        f"lead(low, 1, 1.001d) {window} AS _stop",
        "high AS _knee",
        "value AS _level",
        f"coalesce(lead(value) {window} - value, 0) AS _rise",
    ).selectExpr(
        "*",
        f"explode(sequence(floor(_start * {GRID_CELLS}), floor(_stop * {GRID_CELLS}))) AS _cell",
    )
    same_cell = " AND ".join(
        [*(f"{key} <=> _{key}" for key in keys), f"floor({x} * {GRID_CELLS}) = _cell"]
    )
    joined_df = df.join(
        broadcast_if_small(intervals),
        F.expr(f"{same_cell} AND {x} >= _start AND {x} < _stop"),
        "left",
    )
    fitted_value = F.expr(
        f"_level + _rise * (greatest({x} - _knee, 0) / (_stop - _knee))"
    )
    return joined_df.withColumn(output_col, fitted_value).drop(*intervals.columns)
