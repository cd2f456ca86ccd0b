"""Days of rest for each team before a game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.games import IS_REGULAR
from hashmark.operators.matchups import ROLES
from hashmark.toolkit.joins import null_safe_join

_MICROS_PER_DAY = 86_400_000_000


def rest_days(schedules: DataFrame) -> DataFrame:
    """For each regular-season game, compute both teams' days since their previous game of any type that season.

    Days are fractional. They are null for a team's first game and for games without a kickoff time.
    """
    games_with_start = schedules.withColumn(
        "start", F.unix_micros(F.col("kickoff").cast("timestamp"))
    )
    team_rest = _compute_rest_days(games_with_start)
    games = games_with_start.filter(IS_REGULAR)
    for role in ROLES:
        role_rest = team_rest.withColumnsRenamed(
            {"team": f"{role}_team", "rest_days": f"{role}_rest_days"}
        )
        games = null_safe_join(
            games, role_rest, ["season", f"{role}_team", "start"], "left"
        )
    return games.selectExpr(
        "game_id",
        "season",
        "week",
        "home_rest_days",
        "away_rest_days",
        "home_rest_days - away_rest_days AS rest_diff",
    )


def _compute_rest_days(games: DataFrame) -> DataFrame:
    """Compute `rest_days` for each team and distinct `start`.

    A code shared by many teams can appear in a large share of games and cause skew. The window over distinct kickoffs
    is therefore also partitioned by day, and a day's first kickoff falls back to the last of the previous game day.
    """
    kickoffs = (
        games.filter("start IS NOT NULL")
        .selectExpr("season", "explode(array(home_team, away_team)) AS team", "start")
        .distinct()
        .selectExpr("*", f"start DIV {_MICROS_PER_DAY} AS day")
    )
    game_days = (
        kickoffs.groupBy("season", "team", "day")
        .agg(F.expr("max(start) AS last"))
        .selectExpr(
            "* EXCEPT (last)",
            "lag(last) OVER (PARTITION BY season, team ORDER BY day) AS earlier_day",
        )
    )
    kickoffs = kickoffs.selectExpr(
        "*",
        "lag(start) OVER (PARTITION BY season, team, day ORDER BY start) AS same_day",
    )
    return kickoffs.join(game_days, ["season", "team", "day"]).selectExpr(
        "season",
        "team",
        "start",
        f"(start - coalesce(same_day, earlier_day)) / {_MICROS_PER_DAY} AS rest_days",
    )
