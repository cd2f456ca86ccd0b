"""Queries for training and backtesting models, and for scoring and explaining saved models."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hashmark.models import bivariate, importance, scoring
from hashmark.models.boosting import fit_models
from hashmark.models.params import DEEP_POINTS, WIN_CLASSIFIER, Learner, points_learners
from hashmark.operators.forecasts import PREDICTION_COLUMNS
from hashmark.operators.games import SCORE_COLUMNS
from hashmark.operators.pregame import rating_edges
from hashmark.plans import holdout, leakage, outlook, suite, walk_forward
from hashmark.plans.build import run_all
from hashmark.plans.ingest import sources_in
from hashmark.plans.report import COMPARED_METRICS, compare_models
from hashmark.plans.workspace import Workspace
from hashmark.queries.games import (
    build_game_features,
    game_features,
    games_and_top_features,
    matchup_features,
    pregame_features,
    regular_season_games,
)
from hashmark.queries.plays import read_labelled_plays
from hashmark.settings import SEASONS
from hashmark.sources.tables import read_table
from hashmark.toolkit.scratch import materialize


def fit_poisson_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save each season's boosted Poisson models of home and away points, and return the fitted values."""
    return _fit_points(spark, data_dir, out_dir, holdout.PRIMARY)


def fit_squared_error_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save each season's baseline squared-error points models, and return the fitted values."""
    return _fit_points(spark, data_dir, out_dir, holdout.BASELINE)


def _fit_points(
    spark: SparkSession, data_dir: str, out_dir: str | None, config: holdout.Config
) -> DataFrame:
    games, features = games_and_top_features(spark, data_dir)
    learners = points_learners(config.points)
    predictions = suite.fit_seasons(
        Workspace.at(spark, out_dir), games, features, config.name, learners
    )
    return predictions.selectExpr(
        "game_id",
        "season",
        *SCORE_COLUMNS,
        "pred_home_points AS fitted_home_points",
        "pred_away_points AS fitted_away_points"
    )


def fit_win_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save each season's boosted home win classifier, and return the fitted probabilities."""
    games, features = games_and_top_features(spark, data_dir)
    learners = [Learner("wp", WIN_CLASSIFIER)]
    predictions = suite.fit_seasons(
        Workspace.at(spark, out_dir),
        games,
        features,
        walk_forward.CLASSIFIER_NAME,
        learners,
    )
    return predictions.selectExpr(
        "game_id", "season", "home_win", "pred_home_wp AS fitted_home_wp"
    )


def holdout_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the primary configuration on a 30% holdout of each season."""
    return suite.backtest(
        Workspace.at(spark, out_dir), *games_and_top_features(spark, data_dir)
    )


def model_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature tables, then train, save, explain and evaluate all three configurations from them."""
    workspace = Workspace.at(spark, out_dir)
    build_game_features(spark, data_dir, workspace.root)
    return suite.run_suite(workspace)


def build_all(
    spark: SparkSession,
    data_dir: str,
    seasons: Iterable[int] = SEASONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run ingest, feature building, the model suite and the report, and return the report's model comparison."""
    workspace = Workspace.at(spark, out_dir)
    run_all(workspace, sources_in(data_dir), seasons)
    return compare_models(workspace.published(suite.STAGE)).selectExpr(
        "model", "season", "n_games", *COMPARED_METRICS
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    use_prior_seasons: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a walk-forward backtest of the win classifier, refitting it each week on prior weeks."""
    games, features = games_and_top_features(spark, data_dir)
    return walk_forward.backtest_classifier(
        Workspace.at(spark, out_dir), games, features, use_prior_seasons
    )


def pregame_points_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every game, including unplayed games, using only data from prior weeks."""
    return walk_forward.backtest_pregame_points(pregame_features(spark, data_dir))


def adjusted_ratings_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate walk-forward forecasts from opponent-adjusted ratings, then write and evaluate them."""
    edges = rating_edges(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "schedules")
    )
    return walk_forward.backtest_ratings(Workspace.at(spark, out_dir), edges)


def blind_points_backtest(
    spark: SparkSession,
    data_dir: str,
    use_prior_seasons: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast every game using `walk_forward_features`, which avoids look-ahead bias in feature selection."""
    games = matchup_features(spark, data_dir)
    return walk_forward.backtest_blind(
        Workspace.at(spark, out_dir), games, use_prior_seasons
    )


def project_season_wins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Before each week, publish win probabilities for the remaining games and project team wins with an 80% interval."""
    plays = read_labelled_plays(spark, data_dir)
    schedules = read_table(spark, data_dir, "schedules")
    return outlook.project_seasons(Workspace.at(spark, out_dir), plays, schedules)


def tune_win_classifier(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = holdout.TUNED_DEPTHS,
    learning_rates: Sequence[float] = holdout.TUNED_LEARNING_RATES,
) -> DataFrame:
    """Grid search tree depth and learning rate on each season's holdout, and select the best combination."""
    return holdout.tune_classifier(
        *games_and_top_features(spark, data_dir), depths, learning_rates
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much holdout accuracy comes from target leakage through same-game features."""
    return leakage.evaluate_feature_sets(
        leakage.predict_by_feature_set(matchup_features(spark, data_dir))
    )


def bivariate_poisson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bivariate Poisson model per season. A shared rate of zero means home and away scores are independent."""
    return bivariate.fit_constant_means(regular_season_games(spark, data_dir))


def bivariate_poisson_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly forecast each game's home and away scores and their correlation, using prior weeks."""
    return walk_forward.backtest_joint_scores(pregame_features(spark, data_dir))


def score_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each game with its season's saved models. Week 1 uses cold-start priors if the configuration needs them."""
    games = game_features(spark, data_dir)
    models = read_table(spark, data_dir, "stored_models")
    predictions = scoring.predict(
        games, models, on=["season"], keep=["game_id", "week"], by=["config"]
    )
    return scoring.with_cold_start(predictions, holdout.starts_cold()).selectExpr(
        "config", "game_id", "season", "week", *PREDICTION_COLUMNS
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's feature importances as normalized mean split gain."""
    return importance.gain_importances(read_table(spark, data_dir, "stored_models"))


def mean_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average each configuration's feature importances across seasons, rank them and write them as CSV."""
    with Workspace.at(spark, out_dir).publishing("importances") as staging:
        return suite.write_mean_importances(
            staging, read_table(spark, data_dir, "stored_models")
        )


def shap_game_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP contributions to each saved model's raw score for every game in its season."""
    return _compute_shap_values(spark, data_dir).drop("season")


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean absolute SHAP value over its season's games."""
    return importance.mean_absolute_shap(_compute_shap_values(spark, data_dir))


def deep_shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `shap_summary` for depth-10 points models, to check whether interactions change the feature ranking."""
    games, features = games_and_top_features(spark, data_dir)
    models = fit_models(
        games, ["season"], features, points_learners(DEEP_POINTS)
    ).selectExpr("*", "'deep' AS config")
    shap_values = scoring.explain(
        games,
        materialize(models, "models"),
        ["season"],
        ["game_id"],
        ["config", "predicts"],
    )
    return importance.mean_absolute_shap(shap_values)


def _compute_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    games = game_features(spark, data_dir)
    models = read_table(spark, data_dir, "stored_models")
    return scoring.explain(
        games, models, on=["season"], keep=["game_id"], by=["config", "predicts"]
    )
