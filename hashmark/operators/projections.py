"""Project the rest of a season before each week, using only data from prior weeks.

Each team has two ratings, point margin and EPA margin, both shrunk towards 0 while the sample is small. A regression
on the season's earlier games, using point-in-time ratings, maps the rating differences between two teams to an
expected margin. The residual standard deviation converts that margin to a win probability.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.operators.matchups import join_both_teams
from hashmark.operators.team_weeks import TEAM_WEEK_KEYS
from hashmark.settings import COLD_START, FIRST_WEEK, LAST_WEEK
from hashmark.toolkit.joins import (
    broadcast_if_small,
    collect_summary,
    null_safe_join,
    create_local_df,
)
from hashmark.toolkit.success_counts import success_quantiles

PERCENTILES = (10, 50, 90)

# Ratings are shrunk by adding SHRINKAGE_GAMES zero-margin pseudo-games of PLAYS_PER_GAME plays each.
SHRINKAGE_GAMES = 5
PLAYS_PER_GAME = 70

# Priors, weighted as PRIOR_GAMES observations: the coefficients (in points) for home-field advantage and the two
# rating differences, and the standard deviation of the margin.
PRIOR_COEFFICIENTS = (1.0, 0.5, 0.5)
PRIOR_MARGIN_STDDEV = 13.5
PRIOR_GAMES = 50

# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
_LOGISTIC_SCALE = 1.702
_REGRESSION_TERMS = (
    "1d",
    "home_by_points - away_by_points",
    "home_by_epa - away_by_epa",
)


def standings(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each team's `wins_before`, `games_left` and ratings (in points) before each week of the season."""
    margins_sql = (
        "home_team, home_score - away_score, away_team, away_score - home_score"
    )
    team_games = games.selectExpr(
        "season", "week", f"stack(2, {margins_sql}) AS (team, margin)", "1 AS listed"
    )
    team_plays = plays.filter(f"week < {LAST_WEEK} AND epa IS NOT NULL").selectExpr(
        "season",
        f"greatest(week, {FIRST_WEEK - 1}) AS week",
        "stack(2, posteam, epa, defteam, -epa) AS (team, epa)",
    )
    agg_exprs = {
        "games": "count(listed)",
        "scored": "count(margin)",
        "wins": "count_if(margin > 0)",
        "points": "sum(margin)",
        "plays": "count(epa)",
        "epa": "sum(epa)",
    }
    team_weeks = team_games.unionByName(
        team_plays, allowMissingColumns=True
    ).withColumnRenamed("week", "own_week")
    team_weeks = team_weeks.groupBy("season", "team", "own_week").agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )

    def prior_sum_sql(column: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE own_week < week), 0)"

    return (
        team_weeks.repartition("season", "team")
        .join(_distinct_weeks(games), "season")
        .groupBy(*TEAM_WEEK_KEYS)
        .agg(
            F.expr(f"{prior_sum_sql('wins')} AS wins_before"),
            F.expr(f"sum(games) - {prior_sum_sql('games')} AS games_left"),
            F.expr(
                f"{prior_sum_sql('points')} / ({prior_sum_sql('scored')} + {SHRINKAGE_GAMES}) AS by_points"
            ),
            F.expr(
                f"{prior_sum_sql('epa')} / ({prior_sum_sql('plays')} / {PLAYS_PER_GAME} + {SHRINKAGE_GAMES}) AS by_epa"
            ),
            F.expr("sum(games) > 0 AS is_scheduled"),
        )
        .filter("is_scheduled")
        .drop("is_scheduled")
    )


def predict_remaining_games(games: DataFrame, team_standings: DataFrame) -> DataFrame:
    """Predict `pred_home_wp` before each `week` for every game from that week on.

    `team_standings` is the materialized output of `standings`. Until the season has a game with both scores, every
    game gets the cold-start probability.
    """
    ratings = team_standings.select(*TEAM_WEEK_KEYS, "by_points", "by_epa")
    remaining = (
        games.withColumnRenamed("week", "game_week")
        .join(_distinct_weeks(games), "season")
        .filter("game_week >= week")
    )
    log_odds_sql = " + ".join(
        f"slopes[{i}] * ({term})" for i, term in enumerate(_REGRESSION_TERMS)
    )
    win_prob_sql = f"coalesce(1 / (1 + exp(-({log_odds_sql}))), {COLD_START['pred_home_wp']}d) AS pred_home_wp"
    return (
        join_both_teams(remaining, ratings)
        .join(
            F.broadcast(_fit_weekly_coefficients(join_both_teams(games, ratings))),
            ["season", "week"],
            "left",
        )
        .selectExpr(
            "season",
            "week",
            "game_id",
            "game_week",
            "home_team",
            "away_team",
            win_prob_sql,
        )
    )


def project_wins(team_standings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Project each team's end-of-season `expected_wins` and exact win `PERCENTILES`, assuming independent games."""
    unpivot_sql = "stack(2, home_team, pred_home_wp, away_team, 1 - pred_home_wp) AS (team, chance)"
    trials = predictions.selectExpr("season", "week", "game_id AS trial", unpivot_sql)
    trials_with_counts = null_safe_join(
        trials,
        team_standings.selectExpr(*TEAM_WEEK_KEYS, "games_left AS n_trials"),
        TEAM_WEEK_KEYS,
    )
    max_games_left = team_standings.agg(F.max("games_left")).first()[0] or 0
    remaining_wins = success_quantiles(
        trials_with_counts,
        TEAM_WEEK_KEYS,
        [pct / 100 for pct in PERCENTILES],
        max_games_left,
    )
    return null_safe_join(
        team_standings, remaining_wins, TEAM_WEEK_KEYS, "left"
    ).selectExpr(
        *TEAM_WEEK_KEYS,
        "wins_before",
        "games_left",
        "wins_before + coalesce(expected, 0) AS expected_wins",
        *(
            f"wins_before + coalesce(quantiles[{i}], 0) AS wins_p{pct}"
            for i, pct in enumerate(PERCENTILES)
        ),
    )


def _distinct_weeks(games: DataFrame) -> DataFrame:
    return broadcast_if_small(games.select("season", "week").distinct())


def _fit_weekly_coefficients(rated_games: DataFrame) -> DataFrame:
    """Fit log-odds coefficients per season and week, accumulating the Gram matrix over prior weeks."""
    columns = [*_REGRESSION_TERMS, "double(home_score - away_score)"]
    scored_filter = "FILTER (WHERE home_score - away_score IS NOT NULL)"
    products_sql = ", ".join(
        f"coalesce(sum(({left}) * ({right})) {scored_filter}, 0)"
        for left in columns
        for right in columns
    )
    weekly_sums = collect_summary(
        rated_games.groupBy("season", "week").agg(
            F.expr(f"array({products_sql}) AS products")
        ),
        "weeks",
    )
    coefficient_rows = []
    for _, season_weeks in groupby(sorted(weekly_sums), key=itemgetter(0)):
        gram = np.zeros((len(columns), len(columns)))
        for season, week, sums in season_weeks:
            if gram[0, 0]:
                coefficient_rows.append(
                    (season, week, _solve_coefficients(gram).tolist())
                )
            gram += np.reshape(sums, gram.shape)
    return create_local_df(
        rated_games.sparkSession,
        coefficient_rows,
        StructType.fromDDL("season int, week int, slopes array<double>"),
    )


def _solve_coefficients(gram: np.ndarray) -> np.ndarray:
    prior_precision = PRIOR_GAMES * np.eye(len(_REGRESSION_TERMS))
    coefficients = np.linalg.solve(
        gram[:-1, :-1] + prior_precision,
        gram[:-1, -1] + prior_precision @ PRIOR_COEFFICIENTS,
    )
    residual_weights = np.append(coefficients, -1)
    variance = (
        residual_weights @ gram @ residual_weights
        + PRIOR_GAMES * PRIOR_MARGIN_STDDEV**2
    ) / (gram[0, 0] + PRIOR_GAMES)
    return _LOGISTIC_SCALE * coefficients / np.sqrt(variance)
