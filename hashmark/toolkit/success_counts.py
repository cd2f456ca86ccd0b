"""Exact Poisson binomial quantiles for the number of successes in groups of independent trials of any size."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.kernels import convolution

TRIALS_PER_PART = 256
PARTS_PER_MERGE = 64


def success_quantiles(
    trials_df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    max_trials: int,
    trials_per_part: int = TRIALS_PER_PART,
    parts_per_merge: int = PARTS_PER_MERGE,
) -> DataFrame:
    """Return each group's `expected` success count and the count's `quantiles` at the given `levels`.

    Each row has a success probability `chance`, a `trial` ID unique within its group, and the group size `n_trials`,
    at most `max_trials`. Large groups are hashed into parts, whose distributions are convolved in a tree reduction.
    """

    @F.arrow_udf(convolution.DISTRIBUTION_SCHEMA)
    def poisson_binomial_udf(probability_lists: pa.Array) -> pa.Array:
        return convolution.poisson_binomial_distributions(probability_lists)

    @F.arrow_udf(convolution.DISTRIBUTION_SCHEMA)
    def convolve_udf(distribution_lists: pa.Array) -> pa.Array:
        return convolution.convolve_distributions(distribution_lists)

    @F.arrow_udf("array<bigint>")
    def quantiles_udf(distributions: pa.Array) -> pa.Array:
        return convolution.quantiles(distributions, levels)

    part_col = F.expr(
        f"pmod(xxhash64(trial), ceil(n_trials / {trials_per_part})) AS part"
    )
    parts_df = trials_df.groupBy(*keys, "n_trials", part_col).agg(
        F.sum("chance").alias("expected"),
        poisson_binomial_udf(F.sort_array(F.collect_list("chance"))).alias("successes"),
    )
    small_df, large_df = (
        parts_df.filter(f"n_trials {op} {trials_per_part}").drop("n_trials")
        for op in ("<=", ">")
    )
    n_parts = max_trials / trials_per_part
    while n_parts > 1:
        large_df = large_df.groupBy(
            *keys, F.expr(f"part DIV {parts_per_merge} AS part")
        ).agg(
            F.sum("expected").alias("expected"),
            convolve_udf(F.sort_array(F.collect_list("successes"))).alias("successes"),
        )
        n_parts /= parts_per_merge
    return small_df.unionByName(large_df).select(
        *keys, "expected", quantiles_udf("successes").alias("quantiles")
    )
