"""Confidence intervals for group means using the Poisson bootstrap (Chamandy et al., 2012)."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hashmark.kernels.resampling import resampled_totals
from hashmark.settings import SEED
from hashmark.toolkit.joins import collect_summary, null_safe_join, create_local_df

VALUES_PER_SHARD = 20_000
SHARDS_PER_TASK = 50


def bootstrap_mean_intervals(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return the count `n`, `mean` and confidence interval (`ci_low`, `ci_high`) of a column's non-null values per group.

    Each row gets an independent Poisson(1) weight in each resample. A group can therefore be split into shards
    of bounded size that are resampled independently, and only their totals are shuffled. Sharding and sampling
    depend only on the values and the seed, so the interval does not depend on partitioning. Empty resamples
    of small groups are redrawn.
    """
    values = df.selectExpr(*keys, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    group_stats = values.groupBy(*keys).agg(
        F.expr("count(*) AS n"), F.expr("avg(value) AS mean")
    )
    group_rows = collect_summary(group_stats, "groups")
    groups = F.broadcast(
        create_local_df(df.sparkSession, group_rows, group_stats.schema)
    )
    # Resampling is CPU-heavy relative to a shard's size in bytes, so set the partition count explicitly.
    n_shards = sum(math.ceil(group.n / values_per_shard) for group in group_rows)
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_shards // SHARDS_PER_TASK
    )

    value_counts = values.groupBy(*keys, "value").agg(F.expr("count(*) AS copies"))
    shards = (
        null_safe_join(value_counts, groups, keys)
        .withColumn(
            "shard", F.expr(f"pmod(xxhash64(value), ceil(n / {values_per_shard}))")
        )
        .repartition(n_partitions, *keys, "shard")
        .groupBy(*keys, "shard", "n")
        .agg(F.expr("sort_array(collect_list(struct(value, copies))) AS entries"))
        .selectExpr(
            *keys,
            f"xxhash64({seed}, {', '.join(keys)}, shard) AS seed",
            f"n <= {values_per_shard} AS is_whole",
            "entries.value AS values",
            "entries.copies AS copies",
        )
    )
    total_fields = [
        StructField(name, ArrayType(DoubleType())) for name in ("weight", "total")
    ]
    schema = StructType([*(values.schema[key] for key in keys), *total_fields])
    resamples = (
        shards.mapInArrow(partial(resampled_totals, n_resamples=n_resamples), schema)
        .selectExpr(*keys, "posexplode(arrays_zip(weight, total)) AS (resample, part)")
        .groupBy(*keys, "resample")
        .agg(F.expr("try_divide(sum(part.total), sum(part.weight)) AS estimate"))
    )
    tail_prob = (1 - confidence) / 2
    bounds = resamples.groupBy(*keys).agg(
        F.expr(
            f"percentile(estimate, array({tail_prob!r}d, {1 - tail_prob!r}d)) AS ends"
        )
    )
    return null_safe_join(bounds, groups, keys).selectExpr(
        *keys, "n", "mean", "ends[0] AS ci_low", "ends[1] AS ci_high"
    )
