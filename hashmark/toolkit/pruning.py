"""Build pushdown predicates from a batch's keys to enable data skipping on sorted Parquet tables."""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.toolkit.joins import MAX_SUMMARY_ROWS

MAX_RANGES = 16


def build_pruning_filter(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_SUMMARY_ROWS
) -> Column:
    """Build a predicate that matches every value, including null, in the integer or string `columns` of `df`.

    The predicate has a few ranges per column, which Spark checks against row group and page statistics. It allows
    false positives, so it must be followed by a join. Above `max_values` distinct keys, each column gets one range.
    """
    distinct_keys = df.select(*columns).distinct().limit(max_values + 1).toArrow()
    if distinct_keys.num_rows <= max_values:
        ranges = {
            name: _compute_covering_ranges(distinct_keys[name]) for name in columns
        }
        has_null = {name: distinct_keys[name].null_count > 0 for name in columns}
    else:
        column_stats = df.agg(
            *(
                F.struct(F.min(name), F.max(name), F.bool_or(F.isnull(name)))
                for name in columns
            )
        ).first()
        ranges = {name: [stats[:2]] for name, stats in zip(columns, column_stats)}
        has_null = {name: stats[2] for name, stats in zip(columns, column_stats)}

    def build_column_filter(name: str) -> Column:
        range_filters = [F.col(name).between(low, high) for low, high in ranges[name]]
        return reduce(
            operator.or_,
            range_filters,
            F.isnull(name) if has_null[name] else F.lit(False),
        )

    return reduce(operator.and_, map(build_column_filter, columns))


def _compute_covering_ranges(values: pa.ChunkedArray) -> list[tuple]:
    """Cover the values with at most `MAX_RANGES` ranges, splitting integers at the widest gaps and strings evenly."""
    sorted_values = np.array(
        sorted(values.drop_null().unique().to_pylist()), dtype=object
    )
    if pa.types.is_integer(values.type):
        chunks = np.split(
            sorted_values,
            np.sort(np.argsort(-np.diff(sorted_values))[: MAX_RANGES - 1]) + 1,
        )
    else:
        chunks = np.array_split(sorted_values, MAX_RANGES)
    return [(chunk[0], chunk[-1]) for chunk in chunks if len(chunk)]
