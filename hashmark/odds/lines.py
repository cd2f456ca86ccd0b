"""Price betting lines from game forecasts, allocating the bookmaker margin in proportion to probability."""

from pyspark.sql import DataFrame

from hashmark.functions.odds import american_odds
from hashmark.functions.probability import outcome_chances
from hashmark.operators.forecasts import POINTS_COLUMNS, deduplicate_forecasts
from hashmark.settings import MARGIN

# Outcomes below this probability get null odds.
MIN_PRICED_PROBABILITY = 1e-6


def price_moneylines(forecasts: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Price both sides of every forecast whose win probability is strictly between 0 and 1."""
    valid_forecasts = deduplicate_forecasts(
        forecasts.filter("pred_home_wp > 0 AND pred_home_wp < 1"), "pred_home_wp"
    )
    sides = valid_forecasts.selectExpr(
        "*", "stack(2, 'home', pred_home_wp, 'away', 1 - pred_home_wp) AS (side, prob)"
    )
    lines = sides.selectExpr(
        "forecast_id",
        "side",
        "model",
        "game_id",
        "prob",
        f"{_decimal_odds_sql(margin)} AS decimal_odds",
    )
    return lines.withColumn(
        "american", american_odds("decimal_odds").try_cast("bigint")
    )


def price_three_way(forecasts: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Price home win, tie and away win for every forecast that has expected points for both sides."""
    valid_forecasts = deduplicate_forecasts(
        forecasts.dropna(subset=list(POINTS_COLUMNS)), *POINTS_COLUMNS
    )
    outcomes = valid_forecasts.withColumn(
        "chances", outcome_chances(*POINTS_COLUMNS)
    ).selectExpr(
        "*",
        "stack(3, 'home', chances.home, 'tie', chances.tie, 'away', chances.away) AS (outcome, prob)",
    )
    odds_sql = f"if(prob >= {MIN_PRICED_PROBABILITY}d, {_decimal_odds_sql(margin)}, NULL) AS decimal_odds"
    return outcomes.selectExpr(
        "forecast_id", "outcome", "model", "game_id", "prob", odds_sql
    )


def _decimal_odds_sql(margin: float) -> str:
    return f"1 / (prob * {1.0 + margin!r}d)"
