"""Filter scheduled games and derive their outcome columns."""

from pyspark.sql import DataFrame

from hashmark.settings import FIRST_WEEK, LAST_WEEK, REGULAR_GAME_TYPES

SCORE_COLUMNS = ("home_score", "away_score")
SCHEDULE_COLUMNS = (
    "season",
    "week",
    "home_team",
    "away_team",
    *SCORE_COLUMNS,
    "game_type",
    "game_id",
)
OUTCOME_COLUMNS = ("actual_margin_home", "home_win")

IS_REGULAR = f"week BETWEEN {FIRST_WEEK} AND {LAST_WEEK} AND (game_type IS NULL OR game_type IN {REGULAR_GAME_TYPES})"
HAS_RESULT = "home_score >= 0 AND away_score >= 0 AND NOT (isnan(home_score) OR isnan(away_score))"


def filter_regular_season(schedules: DataFrame) -> DataFrame:
    """Return regular-season games, including unplayed ones. A null `game_type` is treated as regular season."""
    return schedules.filter(IS_REGULAR).selectExpr(*SCHEDULE_COLUMNS)


def with_outcome(games: DataFrame) -> DataFrame:
    """Add the home team's margin and binary win label. Ties and null scores are labelled 0."""
    return games.selectExpr(
        "*",
        "home_score - away_score AS actual_margin_home",
        "if(home_score > away_score, 1, 0) AS home_win",
    )
