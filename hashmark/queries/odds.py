"""Queries that compute betting odds for markets, pricing requests and game forecasts."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.odds import lines, markets, requests
from hashmark.settings import MARGIN
from hashmark.sources.tables import read_table


def _price_markets(
    spark: SparkSession,
    data_dir: str,
    method: str,
    margin: float,
    gross_margin: float = 0.0,
) -> DataFrame:
    return markets.price_markets(
        read_table(spark, data_dir, "markets"), method, margin, gross_margin
    ).drop("prob")


def odds_normalize(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Validate each market and normalize its probabilities to sum to 1."""
    return markets.normalize_markets(read_table(spark, data_dir, "markets"), margin)


def odds_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw probability to fair decimal, American and fractional odds."""
    return markets.quote_fair_odds(read_table(spark, data_dir, "markets"))


def odds_basic(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Price markets with the margin distributed in proportion to probability."""
    return _price_markets(spark, data_dir, "basic", margin)


def odds_wpo(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Price markets with margin weights proportional to the odds (WPO), and report each outcome's margin."""
    return _price_markets(spark, data_dir, "wpo", margin)


def odds_ratio(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Price each market by solving for the odds ratio that yields the target margin."""
    return _price_markets(spark, data_dir, "odds_ratio", margin)


def odds_power(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Price each market by solving for the exponent that yields the target margin."""
    return _price_markets(spark, data_dir, "power", margin)


def odds_additive(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Price markets by adding an equal share of the margin to each probability."""
    return _price_markets(spark, data_dir, "additive", margin)


def odds_shin(
    spark: SparkSession,
    data_dir: str,
    margin: float = MARGIN,
    gross_margin: float = 0.0,
) -> DataFrame:
    """Price markets with Shin's model, and report the share of insider bets that yields the target margin."""
    return _price_markets(spark, data_dir, "shin", margin, gross_margin)


def odds_balanced_book(
    spark: SparkSession,
    data_dir: str,
    margin: float = MARGIN,
    gross_margin: float = 0.0,
) -> DataFrame:
    """Price markets with the balanced book method, and report the implied share of insider bets."""
    return _price_markets(spark, data_dir, "balanced_book", margin, gross_margin)


def odds_all_formats(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Return the `odds_basic` prices in decimal, American and fractional formats, along with the raw probability."""
    quotes = markets.with_all_formats(
        markets.price_markets(read_table(spark, data_dir, "markets"), "basic", margin)
    )
    return quotes.selectExpr(
        "* EXCEPT (prob)", "if(status = 'ok', prob, NULL) AS implied_probability"
    )


def odds_method_comparison(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Compare how each pricing method distributes the same margin between long shots and favourites."""
    return markets.compare_methods(read_table(spark, data_dir, "markets"), margin)


def validate_odds_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error, if any, for each pricing request."""
    return requests.validate_requests(read_table(spark, data_dir, "odds_requests"))


def price_odds_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each request using the method, margins and odds format it specifies."""
    return requests.price_requests(read_table(spark, data_dir, "odds_requests"))


def forecast_moneylines(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Price a two-way moneyline from each forecast's win probability."""
    return lines.price_moneylines(read_table(spark, data_dir, "forecasts"), margin)


def forecast_three_way_prices(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Price the home win, tie and away win outcomes from each forecast's expected points."""
    return lines.price_three_way(read_table(spark, data_dir, "forecasts"), margin)
