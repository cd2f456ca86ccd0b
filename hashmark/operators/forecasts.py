"""Clean published forecasts, join them to their games, and blend them across models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numeric import clip
from hashmark.functions.odds import fair_decimal_odds
from hashmark.functions.probability import skellam_win_probability
from hashmark.operators.games import SCORE_COLUMNS
from hashmark.toolkit.joins import null_safe_join

POINTS_COLUMNS = ("pred_home_points", "pred_away_points")
PREDICTION_COLUMNS = (*POINTS_COLUMNS, "pred_home_wp")


def clean_predictions(forecasts: DataFrame) -> DataFrame:
    """Replace NaN predictions with null."""
    return forecasts.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in PREDICTION_COLUMNS}
    )


def floor_points(forecasts: DataFrame) -> DataFrame:
    """Clip negative predicted points to 0."""
    return forecasts.withColumns({name: clip(name, 0.0) for name in POINTS_COLUMNS})


def with_margin_and_price(forecasts: DataFrame) -> DataFrame:
    """Add the predicted home margin and the fair decimal odds of a home win."""
    return forecasts.withColumns(
        {
            "pred_margin_home": F.expr("pred_home_points - pred_away_points"),
            "pred_home_decimal_odds": fair_decimal_odds("pred_home_wp"),
        }
    )


def with_skellam_win_probability(forecasts: DataFrame) -> DataFrame:
    """Add the home win probability implied by the predicted points under a Skellam distribution."""
    return forecasts.withColumn(
        "pred_home_wp_skellam", skellam_win_probability(*POINTS_COLUMNS)
    )


def deduplicate_forecasts(forecasts: DataFrame, *prediction_columns: str) -> DataFrame:
    """Select the forecast key columns and `prediction_columns`, dropping exact duplicates."""
    return (
        clean_predictions(forecasts)
        .select("forecast_id", "model", "game_id", *prediction_columns)
        .distinct()
    )


def join_games(
    forecasts: DataFrame, schedules: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each forecast to its game's season, week, scores and `extra_columns`. Unmatched forecasts are dropped."""
    games = schedules.select(
        "game_id", "season", "week", *SCORE_COLUMNS, *extra_columns
    )
    return clean_predictions(forecasts).join(games, "game_id")


def finished(schedules: DataFrame) -> DataFrame:
    """Return the games, of any type, that have both scores."""
    return schedules.filter("home_score IS NOT NULL AND away_score IS NOT NULL")


def join_results(forecasts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Join forecasts to their games' final scores, keeping only finished games."""
    return join_games(forecasts, finished(schedules))


def filter_pregame(forecasts: DataFrame, schedules: DataFrame) -> DataFrame:
    """Keep forecasts issued before kickoff. Rows with a null issue or kickoff time are dropped."""
    with_kickoff = null_safe_join(
        forecasts, schedules.select("game_id", "kickoff"), ["game_id"]
    )
    return with_kickoff.filter("issued_at < kickoff").drop("kickoff")


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per model and game. A null `issued_at` counts as oldest; ties go to the highest id."""
    latest = F.expr(
        f"max(struct(issued_at, forecast_id, {', '.join(PREDICTION_COLUMNS)})) AS newest"
    )
    return (
        clean_predictions(forecasts)
        .groupBy("model", "game_id")
        .agg(latest)
        .select("model", "game_id", "newest.*")
    )


def blend(forecasts: DataFrame) -> DataFrame:
    """Average the models' latest forecasts for each game, ignoring probabilities outside [0, 1]."""
    blended = (
        floor_points(latest_forecasts(forecasts))
        .groupBy("game_id")
        .agg(
            F.expr("count(*) AS n_models"),
            *(F.expr(f"avg({name}) AS {name}") for name in POINTS_COLUMNS),
            F.expr(
                "avg(pred_home_wp) FILTER (WHERE pred_home_wp BETWEEN 0 AND 1) AS pred_home_wp"
            ),
        )
    )
    return with_margin_and_price(blended).select(
        "game_id", "n_models", *POINTS_COLUMNS, "pred_margin_home", "pred_home_wp"
    )
