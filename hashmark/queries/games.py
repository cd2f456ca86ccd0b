"""Game-level queries for feature engineering, feature selection and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.models.binning import fold_bins
from hashmark.operators import folds, matchups, profiles, selection
from hashmark.operators.games import SCORE_COLUMNS, filter_regular_season, with_outcome
from hashmark.operators.imputation import season_means
from hashmark.operators.pregame import matchup_edges
from hashmark.operators.redundancy import pair_correlations
from hashmark.operators.rest import rest_days
from hashmark.plans.features import write_feature_tables
from hashmark.plans.walk_forward import WEEK_KEYS, select_weekly_features
from hashmark.plans.workspace import Workspace
from hashmark.queries.plays import read_labelled_plays
from hashmark.settings import MAX_FEATURES, MIN_CORRELATION
from hashmark.sources.formats import write_parquet
from hashmark.sources.tables import read_table
from hashmark.toolkit.reshape import feature_name_sql, stack_features
from hashmark.toolkit.scratch import materialize

BINNED_FEATURES = tuple(
    f"{role}_off_{stat}"
    for role in matchups.ROLES
    for stat in ("epa_per_play", "pass_rate")
)


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season games with the home margin and a home win flag."""
    return with_outcome(filter_regular_season(read_table(spark, data_dir, "schedules")))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season games with the 94 statistic and form columns of their two teams, before imputation."""
    return matchups.matchups(
        read_labelled_plays(spark, data_dir), read_table(spark, data_dir, "schedules")
    )


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model training table: `matchup_features` with missing values imputed by season means."""
    return matchups.game_features(
        read_labelled_plays(spark, data_dir), read_table(spark, data_dir, "schedules")
    )


def build_game_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four feature tables as Parquet and CSV, and return the stored game table."""
    tables = (read_table(spark, data_dir, name) for name in ("plays", "schedules"))
    return write_feature_tables(Workspace.at(spark, out_dir), *tables)


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `pregame_matchup_edges` columns along with each game's scores."""
    return matchup_edges(
        read_labelled_plays(spark, data_dir), read_table(spark, data_dir, "schedules")
    )


def pregame_matchup_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's EPA edge against the opposing defense, using prior weeks only."""
    return pregame_features(spark, data_dir).drop(*SCORE_COLUMNS)


def team_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' rest days before each regular-season game, and the home-minus-away difference."""
    return rest_days(read_table(spark, data_dir, "schedules"))


def season_imputation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation mean and missing value count for each season and column."""
    return season_means(
        matchup_features(spark, data_dir), matchups.IMPUTED_COLUMNS
    ).drop("feature_idx")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's deciles per season, before imputation, to detect drift between seasons."""
    games = matchup_features(spark, data_dir)
    deciles = profiles.quantiles(
        games, ["season"], matchups.TEAM_FEATURES, percents=range(10, 100, 10)
    )
    return deciles.selectExpr(
        "season",
        "column AS feature",
        "pct",
        "n AS n_values",
        "quantile AS feature_quantile",
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-constant features, which are eligible for selection, with their mean and standard deviation."""
    return selection.varying_features(game_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of each non-constant feature with the home and away scores."""
    return selection.score_correlations(game_features(spark, data_dir))


def feature_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features before interpreting importances."""
    return pair_correlations(game_features(spark, data_dir))


def top_features(
    spark: SparkSession,
    data_dir: str,
    min_correlation: float = MIN_CORRELATION,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Select the features for model training. These may include same-week statistics, which leak the target."""
    return selection.rank_features(
        feature_correlations(spark, data_dir), min_correlation, max_features
    )


def top_pregame_features(
    spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Select the top-ranked form features, which are known before kickoff."""
    return selection.rank_features(
        feature_correlations(spark, data_dir), 0.0, max_features, pregame_only=True
    )


def games_and_top_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the game feature table and the selected feature names in rank order."""
    games = game_features(spark, data_dir)
    return games, selection.collect_feature_names(
        selection.rank_features(selection.score_correlations(games))
    )


def slim_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each game's selected features and scores, and return them in long format (one row per game and feature)."""
    games, features = games_and_top_features(spark, data_dir)
    with Workspace.at(spark, out_dir).publishing("slim-features") as staging:
        write_parquet(
            games.selectExpr(*features, *SCORE_COLUMNS),
            staging.features("game_features_slim.parquet"),
        )
    return stack_features(games, features, keep=["game_id", *SCORE_COLUMNS]).selectExpr(
        "game_id",
        "feature_idx + 1 AS feature_rank",
        f"{feature_name_sql(features, 'feature_idx')} AS feature",
        "value AS feature_value",
        *SCORE_COLUMNS,
    )


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 30% of each season's games to the holdout set, stratified by week."""
    return folds.holdout_split(
        regular_season_games(spark, data_dir).select("game_id", "season", "week")
    )


def prior_season_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training games for each season's holdout models, including all prior seasons."""
    training_sets = folds.holdout_training_sets(
        stratified_holdout_split(spark, data_dir), use_prior_seasons=True
    )
    return training_sets.select("fold_season", "game_id", "season", "week")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test games for each weekly fold."""
    fold_assignments = folds.weekly_folds(regular_season_games(spark, data_dir))
    return fold_assignments.select(
        "season", "fold_week", "game_id", "week", "fold_role"
    )


def prior_season_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekly fold's training set size and baseline, with and without prior seasons."""
    return folds.weekly_fold_sizes(regular_season_games(spark, data_dir))


def walk_forward_bins(
    spark: SparkSession, data_dir: str, max_bins: int = 10
) -> DataFrame:
    """Compute bin edges for offensive efficiency and pass rate per weekly fold, to show when they stabilize."""
    games = materialize(
        matchup_features(spark, data_dir).select(*WEEK_KEYS, *BINNED_FEATURES), "games"
    )
    training_weeks = folds.weekly_training_sets(
        folds.distinct_groups(games, *WEEK_KEYS)
    )
    return fold_bins(games, BINNED_FEATURES, training_weeks, WEEK_KEYS, max_bins)


def walk_forward_features(
    spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Select pregame features for each week, using only earlier games from the same season."""
    games = matchup_features(spark, data_dir).select(
        *WEEK_KEYS, *SCORE_COLUMNS, *matchups.PREGAME_TEAM_FEATURES
    )
    return select_weekly_features(
        materialize(games, "games"), max_features=max_features
    )
