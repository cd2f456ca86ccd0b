"""Select the game features most strongly correlated with the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hashmark.operators.form import FORM_NAME_PATTERN
from hashmark.operators.games import OUTCOME_COLUMNS, SCHEDULE_COLUMNS
from hashmark.settings import MAX_FEATURES, MIN_CORRELATION
from hashmark.toolkit.reshape import aggregate_features


def feature_columns(
    games: DataFrame, selected: Sequence[str] | None = None
) -> list[str]:
    """Return the numeric columns eligible as model features, excluding keys, scores and labels.

    If `selected` is given, return only its eligible names, preserving their order.
    """
    excluded = {*SCHEDULE_COLUMNS, *OUTCOME_COLUMNS}
    eligible = [
        field.name
        for field in games.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
    return (
        eligible
        if selected is None
        else [name for name in selected if name in eligible]
    )


def varying_features(games: DataFrame) -> DataFrame:
    """Return the count, mean and standard deviation of each feature with at least two distinct values."""
    return _aggregate_varying_features(
        games,
        "count(value) AS n_values",
        "avg(value) AS mean_value",
        "stddev_samp(value) AS stddev_value",
    )


def score_correlations(games: DataFrame) -> DataFrame:
    """Compute each non-constant feature's absolute Pearson correlation with each score, and the larger of the two."""
    corr_exprs = (
        f"{_absolute_correlation(f'{side}_score')} AS corr_{side}"
        for side in ("home", "away")
    )
    return _aggregate_varying_features(games, *corr_exprs).selectExpr(
        "*", "greatest(corr_home, corr_away) AS max_corr"
    )


def _aggregate_varying_features(games: DataFrame, *agg_exprs: str) -> DataFrame:
    feature_stats = aggregate_features(
        games, feature_columns(games), [*agg_exprs, "min(value) < max(value) AS varies"]
    )
    return feature_stats.filter("varies").drop("varies")


def _absolute_correlation(score_column: str) -> str:
    """Build SQL for the absolute correlation between `value` and `score_column`.

    The result is null if either is constant over the rows where both are non-null; the built-in `corr` would fail there.
    """
    non_null_filter = f"FILTER (WHERE value IS NOT NULL AND {score_column} IS NOT NULL)"
    both_vary_sql = " AND ".join(
        f"min({column}) {non_null_filter} < max({column}) {non_null_filter}"
        for column in ("value", score_column)
    )
    denominator_sql = (
        f"sqrt(regr_sxx({score_column}, value) * regr_syy({score_column}, value))"
    )
    return f"if({both_vary_sql}, least(abs(try_divide(regr_sxy({score_column}, value), {denominator_sql})), 1d), NULL)"


def rank_features(
    correlations: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    max_features: int = MAX_FEATURES,
    pregame_only: bool = False,
) -> DataFrame:
    """Rank the most correlated features, starting at 1. Ties at 12 decimal places are broken by feature name.

    `pregame_only` excludes statistics from the game's own week, which would otherwise rank highest through target leakage.
    """
    if pregame_only:
        correlations = correlations.filter(F.col("feature").rlike(FORM_NAME_PATTERN))
    top_features = (
        correlations.filter(F.col("max_corr") >= min_correlation)
        .selectExpr(
            "struct(-round(max_corr, 12) AS weakness, feature, max_corr) AS entry"
        )
        .orderBy("entry")
        .limit(max_features)
    )
    ranked = top_features.agg(
        F.expr("sort_array(collect_list(entry)) AS entries")
    ).selectExpr("posexplode(entries)")
    return ranked.selectExpr("pos + 1 AS feature_rank", "col.feature", "col.max_corr")


def collect_feature_names(ranking: DataFrame) -> list[str]:
    """Collect the feature names from the output of `rank_features`, in rank order."""
    return [
        row.feature
        for row in sorted(ranking.collect(), key=lambda row: row.feature_rank)
    ]
