"""Impute missing values in the game table with each column's season mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.toolkit.joins import broadcast_if_small
from hashmark.toolkit.reshape import aggregate_features


def season_means(games: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the game count, missing-value count and mean per season and column."""
    aggregates = (
        "count(*) AS n_games",
        "count(*) - count(value) AS n_missing",
        # Use the exact value for a constant column, so floating-point error in avg() cannot make it non-constant.
        "if(min(value) = max(value), min(value), avg(value)) AS fill_value",
    )
    return aggregate_features(games, columns, aggregates, by=["season"])


def fill_with_season_means(
    games: DataFrame, columns: Sequence[str], learn_from: DataFrame | None = None
) -> DataFrame:
    """Cast `columns` to double and impute nulls and NaNs with season means. A column with no values in a season stays null.

    The means are computed from `learn_from` (such as a training set) if given, otherwise from `games`.
    """
    means = (
        season_means(games if learn_from is None else learn_from, columns)
        .groupBy("season")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(feature, fill_value))).fill_value AS _means"
            )
        )
    )
    fill_exprs = {
        name: f"coalesce(nanvl(double(`{name}`), NULL), _means[{idx}]) AS `{name}`"
        for idx, name in enumerate(sorted(columns))
    }
    joined = games.join(broadcast_if_small(means), "season", "left")
    return joined.selectExpr(
        *(fill_exprs.get(name, f"`{name}`") for name in games.columns)
    )
