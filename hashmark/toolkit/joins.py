"""Skew-resistant joins, and size checks for broadcasts and driver-side collects."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.toolkit.scratch import materialize
from hashmark.toolkit.sizes import estimate_memory_bytes

BROADCAST_SETTING = "spark.hashmark.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20
MAX_SUMMARY_ROWS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match and skewed partitions can be split.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join next to an aggregation on the same keys
    violates one of these conditions. A null-safe join is partitioned by different expressions, so it meets both.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Eagerly materialize a lookup table and apply the join hint chosen by `hint_by_size`.

    Spark cannot tell at planning time that an aggregate of a huge table is tiny, and would shuffle the other side
    of the join before finding out. The table is computed once, and none of its rows pass through Python.
    """
    return hint_by_size(materialize(lookup_df, "lookup"))


def hint_by_size(lookup_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table fits in `BROADCAST_SETTING` bytes, and a sort-merge join otherwise.

    The table should be cheap to reread. Spark's own estimate uses file size, which can be 1,000 times smaller than
    the in-memory size.
    """
    max_bytes = int(
        lookup_df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    return lookup_df.hint(
        "broadcast" if estimate_memory_bytes(lookup_df) <= max_bytes else "merge"
    )


def collect_summary(
    summary_df: DataFrame, description: str, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small table, such as one row per season or model. Raise rather than truncate above `max_rows`."""
    table = summary_df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return [Row(**row) for row in table.to_pylist()]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the query plan and avoids a Python task."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
