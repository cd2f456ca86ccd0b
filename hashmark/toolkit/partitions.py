"""Scale partition counts with table size to keep per-task memory bounded."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hashmark.toolkit.sessions import with_settings
from hashmark.toolkit.sizes import estimate_memory_bytes

PARTITION_SETTING = "spark.hashmark.partitionBytes"
PARTITION_BYTES = 64 << 20

_settings_lock = threading.RLock()


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many partitions of `PARTITION_SETTING` bytes `df` needs in memory. It should be cheap to rescan."""
    return math.ceil(
        estimate_memory_bytes(df)
        / int(df.sparkSession.conf.get(PARTITION_SETTING, str(PARTITION_BYTES)))
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, sized_as: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys` before an aggregation that gains little from map-side combining.

    By default, Spark partially aggregates each file split, which takes many times its on-disk size in memory. If `df`
    is expensive to compute, pass a table at least as large as `sized_as` to estimate the partition count from.
    """
    n_partitions = estimate_num_partitions(df if sized_as is None else sized_as)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def with_min_shuffle_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
    """Return `df` configured to run with at least `n_partitions` shuffle partitions.

    Unlike `repartition_by_keys`, this preserves partial aggregation before the shuffle, so hot keys stay small.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    settings = {conf_key: str(max(n_partitions, int(spark.conf.get(conf_key))))}
    if n_partitions > spark.sparkContext.defaultParallelism:
        # AQE would otherwise coalesce the partitions by compressed size, down to one per core.
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    return with_settings(df, settings)


@contextmanager
def scanning_in(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Make jobs inside the block scan each table in roughly `n_partitions` or more file splits.

    Spark sizes splits by compressed bytes. A task that sorts its split, as required to shuffle into more than 200
    partitions, uses many times that much memory. A split is never smaller than a Parquet row group.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    current_min = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    with _override_settings(spark, {conf_key: max(n_partitions, current_min)}):
        yield


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily override session settings. The lock stops one thread from restoring another's values."""
    with _settings_lock, ExitStack() as restore_stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                restore_stack.callback(spark.conf.unset, name)
            else:
                restore_stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield
