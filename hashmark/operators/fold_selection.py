"""Per-fold feature selection, using only each fold's training games to avoid leakage."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numeric import nan_to_null
from hashmark.operators.games import SCORE_COLUMNS
from hashmark.settings import MAX_FEATURES
from hashmark.toolkit.joins import collect_summary
from hashmark.toolkit.reshape import aggregate_features

_NON_NULL_PAIR_FILTER = "FILTER (WHERE value IS NOT NULL AND score IS NOT NULL)"
_GROUP_MOMENTS = (
    "regr_count(score, value) AS n",
    "regr_avgx(score, value) AS mean_x",
    "regr_avgy(score, value) AS mean_y",
    *(f"regr_s{pair}(score, value) AS s{pair}" for pair in ("xx", "yy", "xy")),
    *(
        f"{agg}({column}) {_NON_NULL_PAIR_FILTER} AS {agg}_{column}"
        for agg in ("min", "max")
        for column in ("value", "score")
    ),
)


def fold_correlations(
    games: DataFrame, features: Sequence[str], folds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `max_corr` per fold (`keys`) and `feature`: the larger absolute correlation with the home or away score.

    `folds` maps each fold to its `group`s of games. The games are scanned once to compute per-group moments. A fold's
    moments are the sum of the within-group and between-group terms (Chan, Golub and LeVeque, 1983). A feature is
    omitted from a fold if it is constant there, or if the scores paired with it are.
    """
    group = F.struct(*folds.schema["group"].dataType.names).alias("group")
    by_side = games.select(
        group,
        *features,
        F.posexplode(F.array(*map(nan_to_null, SCORE_COLUMNS))).alias("side", "score"),
    )
    moments = aggregate_features(
        by_side, features, _GROUP_MOMENTS, by=["group", "side"]
    ).filter("n > 0")

    partition_keys = [*keys, "feature", "side"]
    fold_window = f"OVER (PARTITION BY {', '.join(partition_keys)})"
    deviation_exprs = (
        f"mean_{axis} - sum(n * mean_{axis}) {fold_window} / sum(n) {fold_window} AS {axis}"
        for axis in "xy"
    )
    sxx, syy, sxy = (f"sum(s{a}{b} + n * {a} * {b})" for a, b in ("xx", "yy", "xy"))
    return (
        moments.join(folds.select(*keys, "group"), "group")
        .selectExpr("*", *deviation_exprs)
        .groupBy(*partition_keys)
        .agg(
            F.expr(
                "min(min_value) < max(max_value) AND min(min_score) < max(max_score) AS both_vary"
            ),
            F.expr(f"abs(try_divide({sxy}, sqrt({sxx} * {syy}))) AS strength"),
        )
        .filter("both_vary AND strength IS NOT NULL")
        .groupBy(*keys, "feature")
        .agg(F.expr("least(max(strength), 1d) AS max_corr"))
    )


def rank_features_by_fold(
    games: DataFrame,
    features: Sequence[str],
    folds: DataFrame,
    keys: Sequence[str],
    min_correlation: float = 0.0,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Return each fold's top features by `fold_correlations`, with `feature_rank`. Ties at 9 decimals are broken by name."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY round(max_corr, 9) DESC, feature)"
    candidates = fold_correlations(games, features, folds, keys).filter(
        F.col("max_corr") >= min_correlation
    )
    ranked = candidates.selectExpr(
        *keys, f"{rank_sql} AS feature_rank", "feature", "max_corr"
    )
    return ranked.filter(F.col("feature_rank") <= max_features)


def collect_features_by_fold(
    ranking: DataFrame, keys: Sequence[str]
) -> dict[tuple, list[str]]:
    """Collect `rank_features_by_fold` output into a dict of fold key to ranked feature names, as `fit_models` expects."""
    features_by_fold = defaultdict(list)
    for *key, _, feature in sorted(
        collect_summary(
            ranking.select(*keys, "feature_rank", "feature"), "fold features"
        )
    ):
        features_by_fold[tuple(key)].append(feature)
    return dict(features_by_fold)
