"""Pairwise feature correlations, used to detect redundant features."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numeric import clip
from hashmark.kernels.moments import PAIR_SCHEMA, pair_moments
from hashmark.operators.selection import varying_features
from hashmark.toolkit.joins import collect_summary
from hashmark.toolkit.reshape import feature_name_sql


def pair_correlations(games: DataFrame) -> DataFrame:
    """Compute the signed Pearson correlation of each pair of non-constant features, over games where both are present.

    Game rows are not shuffled or exploded: each partition is reduced to one row of partial sums per feature pair.
    """
    feature_stats = sorted(
        collect_summary(varying_features(games), "features"),
        key=lambda row: row.feature,
    )
    feature_names = [row.feature for row in feature_stats]
    if len(feature_names) < 2:
        partial_sums = games.sparkSession.createDataFrame([], PAIR_SCHEMA)
    else:
        means = np.array([row.mean_value for row in feature_stats])
        partial_sums = games.selectExpr(*feature_names).mapInArrow(
            partial(pair_moments, centres=means), PAIR_SCHEMA
        )

    def comoment_sql(product_column: str, left: str, right: str) -> str:
        return f"(sum({product_column}) - try_divide(sum(sum_{left}) * sum(sum_{right}), sum(n)))"

    denominator_sql = f"sqrt({comoment_sql('squares_a', 'a', 'a')} * {comoment_sql('squares_b', 'b', 'b')})"
    pairs = partial_sums.groupBy("a", "b").agg(
        F.expr("bigint(sum(n)) AS n_games"),
        F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS both_vary"),
        F.expr(
            f"try_divide({comoment_sql('sum_ab', 'a', 'b')}, {denominator_sql}) AS ratio"
        ),
    )
    return pairs.select(
        F.expr(f"{feature_name_sql(feature_names, 'a')} AS feature_a"),
        F.expr(f"{feature_name_sql(feature_names, 'b')} AS feature_b"),
        "n_games",
        clip(F.expr("if(both_vary, ratio, NULL)"), -1.0, 1.0).alias("correlation"),
    )
