"""Consecutive row numbers within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.toolkit.joins import broadcast_if_small, null_safe_join
from hashmark.toolkit.scratch import checkpoint


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "row_no",
) -> DataFrame:
    """Sort the rows and number them from 1 within each group. The result preserves the sort order.

    A window function would send a whole group to one task. Instead, each range partition numbers its own rows and
    offsets them by the group's row count in earlier partitions. The input partition ID breaks ties, which spreads
    even heavily duplicated sort keys over many partitions.
    """
    sorted_df = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *group_cols, *order_cols, "_origin"
    )
    # Range boundaries are sampled, so row positions are only stable after a checkpoint.
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    preceding_count_sql = (
        f"sum(n) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _range) - n"
    )
    offsets_df = (
        indexed_df.groupBy(*group_cols, "_range")
        .agg(F.expr("count(*) AS n"), F.expr("min(_id) AS first_id"))
        .selectExpr(
            *group_cols, "_range", f"{preceding_count_sql} - first_id + 1 AS _offset"
        )
    )
    joined_df = null_safe_join(
        indexed_df, broadcast_if_small(offsets_df), [*group_cols, "_range"]
    )
    return joined_df.selectExpr(*df.columns, f"_id + _offset AS {output_col}")
