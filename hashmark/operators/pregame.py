"""Matchup features available before kickoff, for both played and upcoming games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.games import SCORE_COLUMNS, filter_regular_season
from hashmark.operators.matchups import join_both_teams
from hashmark.operators.ridge import PENALTY, weekly_effects
from hashmark.operators.team_weeks import TEAM_WEEK_KEYS, side_weeks
from hashmark.settings import FIRST_WEEK, LAST_WEEK, MIN_PLAYS

_EDGE_COLUMNS = ("home_edge", "away_edge", "edge_diff")
PREGAME_FEATURES = (
    "home_off_epa",
    "home_def_epa",
    "away_off_epa",
    "away_def_epa",
    *_EDGE_COLUMNS,
)
EFFECT_COLUMNS = (
    "home_off_effect",
    "home_def_effect",
    "away_off_effect",
    "away_def_effect",
)
RATING_FEATURES = (*EFFECT_COLUMNS, *_EDGE_COLUMNS)


def ratings_by_week(plays: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Compute each team's mean weekly EPA gained and allowed before each regular-season week, including byes.

    Each running mean is valid from the following week through the team's next week with plays. Exploding
    that range turns the as-of lookup into an equi-join.
    """
    weekly_epa = (
        side_weeks(plays.filter(f"week < {LAST_WEEK}"))
        .filter(f"plays >= {min_plays}")
        .repartition("season", "team")
        .groupBy(*TEAM_WEEK_KEYS)
        .agg(
            F.expr("max(if(side = 'offense', epa_per_play, NULL)) AS gained"),
            F.expr("max(if(side = 'defense', epa_per_play, NULL)) AS allowed"),
        )
    )
    window = "OVER (PARTITION BY season, team ORDER BY week)"
    validity_ranges = weekly_epa.selectExpr(
        "season",
        "team",
        f"greatest(week + 1, {FIRST_WEEK}) AS from_week",
        f"lead(week, 1, {LAST_WEEK}) {window} AS to_week",
        f"avg(gained) {window} AS off_epa",
        f"avg(allowed) {window} AS def_epa",
    )
    return validity_ranges.filter("from_week <= to_week").selectExpr(
        "season",
        "explode(sequence(from_week, to_week)) AS week",
        "team",
        "off_epa",
        "def_epa",
    )


def matchup_edges(
    plays: DataFrame, schedules: DataFrame, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Compute each offense's edge over the opposing defense. Defense values are EPA allowed, so the two are summed."""
    games = join_both_teams(
        filter_regular_season(schedules), ratings_by_week(plays, min_plays)
    )
    return _with_edges(games, "epa").selectExpr(
        "game_id", "season", "week", *SCORE_COLUMNS, *PREGAME_FEATURES
    )


def rating_edges(
    plays: DataFrame, schedules: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Compute `matchup_edges` from ridge ratings fitted before each game's week. Teams without plays default to 0."""
    games = filter_regular_season(schedules)
    ratings = weekly_effects(plays, penalty, weeks=games).select(
        *TEAM_WEEK_KEYS, "off_effect", "def_effect"
    )
    rated_games = join_both_teams(games, ratings).fillna(0.0, EFFECT_COLUMNS)
    return _with_edges(rated_games, "effect").selectExpr(
        "game_id", "season", "week", *SCORE_COLUMNS, *RATING_FEATURES
    )


def _with_edges(games: DataFrame, suffix: str) -> DataFrame:
    edge_exprs = (
        f"home_off_{suffix} + away_def_{suffix} AS home_edge",
        f"away_off_{suffix} + home_def_{suffix} AS away_edge",
    )
    return games.selectExpr("*", *edge_exprs).selectExpr(
        "*", "home_edge - away_edge AS edge_diff"
    )
