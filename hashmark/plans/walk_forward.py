"""Walk-forward backtests: each week is predicted by models fitted on the preceding weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.models.bivariate import MAX_CORRELATION, fit_regressions, forecast_jointly
from hashmark.models.boosting import fit_models
from hashmark.models.importance import MODEL_KEY, gain_importances
from hashmark.models.params import (
    POISSON_POINTS,
    WIN_CLASSIFIER,
    BoostingParams,
    Learner,
    points_learners,
)
from hashmark.models.scoring import predict
from hashmark.models.store import save_models
from hashmark.models.training_sets import FeatureLists, all_features
from hashmark.operators.fold_selection import (
    collect_features_by_fold,
    rank_features_by_fold,
)
from hashmark.operators.folds import distinct_groups, weekly_training_sets
from hashmark.operators.forecasts import (
    POINTS_COLUMNS,
    finished,
    with_margin_and_price,
    with_skellam_win_probability,
)
from hashmark.operators.games import HAS_RESULT, SCORE_COLUMNS, with_outcome
from hashmark.operators.matchups import PREGAME_TEAM_FEATURES
from hashmark.operators.pregame import EFFECT_COLUMNS, PREGAME_FEATURES, RATING_FEATURES
from hashmark.plans.report import write_evaluation
from hashmark.plans.workspace import Workspace
from hashmark.settings import COLD_START, MAX_FEATURES
from hashmark.sources.formats import write_csv, write_parquet
from hashmark.toolkit.scratch import materialize

WEEK_KEYS = ("season", "week")
CLASSIFIER_STAGE = "walk-forward"
RATINGS_STAGE = "adjusted-ratings"
BLIND_STAGE = "blind-backtest"
CLASSIFIER_NAME = "logistic_wp"
RATINGS_NAME = "adjusted_ratings"


def backtest_classifier(
    workspace: Workspace,
    games: DataFrame,
    features: FeatureLists,
    use_prior_seasons: bool = False,
    params: BoostingParams = WIN_CLASSIFIER,
) -> DataFrame:
    """Predict every game's win probability, and publish each season's last model with its feature importances.

    `features` may be specified per season and week, as ranked by `select_weekly_features`.
    """
    games = materialize(
        with_outcome(games).selectExpr(
            "game_id", *WEEK_KEYS, "home_win", *all_features(features)
        ),
        "games",
    )
    progress_dir = workspace.releases(CLASSIFIER_STAGE).progress_folder()
    models = _fit_weekly_models(
        games,
        features,
        [Learner("wp", params)],
        "true",
        use_prior_seasons,
        progress_dir,
    )
    with workspace.publishing(CLASSIFIER_STAGE) as staging:
        _save_last_models(staging, models, CLASSIFIER_NAME, "walk_forward")
    predictions = _predict_weeks(games, models, keep=["game_id", "home_win"])
    return predictions.selectExpr(
        "game_id", *WEEK_KEYS, "home_win", "n_train", "pred_home_wp"
    )


def backtest_pregame_points(
    edges: DataFrame, params: BoostingParams = POISSON_POINTS
) -> DataFrame:
    """Predict points and win probability from `matchup_edges`, using only features known before kickoff."""
    games = materialize(edges, "edges")
    models = _fit_weekly_models(games, PREGAME_FEATURES, points_learners(params))
    predictions = with_skellam_win_probability(
        _predict_weeks(games, models, keep=["game_id"])
    )
    return predictions.selectExpr(
        "game_id", *WEEK_KEYS, "n_train", *POINTS_COLUMNS, "pred_home_wp_skellam"
    )


def backtest_ratings(
    workspace: Workspace,
    edges: DataFrame,
    points_params: BoostingParams = POISSON_POINTS,
    win_params: BoostingParams = WIN_CLASSIFIER,
) -> DataFrame:
    """Predict points and win probability from `rating_edges`, then write and return the forecasts.

    Also writes metrics and calibration for completed games, and each season's last three models with their
    feature importances.
    """
    games = materialize(with_outcome(edges), "edges")
    learners = [*points_learners(points_params), Learner("wp", win_params)]
    progress_dir = workspace.releases(RATINGS_STAGE).progress_folder()
    models = _fit_weekly_models(
        games, RATING_FEATURES, learners, progress_dir=progress_dir
    )
    predictions = with_skellam_win_probability(
        with_margin_and_price(
            _predict_weeks(
                games, models, keep=["game_id", *SCORE_COLUMNS, *EFFECT_COLUMNS]
            )
        )
    )
    predictions = materialize(predictions, "predictions")
    sorted_predictions = predictions.selectExpr(
        "game_id",
        *WEEK_KEYS,
        "n_train",
        *EFFECT_COLUMNS,
        *POINTS_COLUMNS,
        "pred_margin_home",
        "pred_home_wp",
        "pred_home_wp_skellam",
    ).orderBy(*WEEK_KEYS, "game_id")
    with workspace.publishing(RATINGS_STAGE) as staging:
        forecasts, *_ = staging.write_together(
            lambda: write_parquet(
                sorted_predictions, staging.predictions(f"{RATINGS_NAME}.parquet")
            ),
            lambda: write_evaluation(
                staging, finished(predictions).withColumn("model", F.lit(RATINGS_NAME))
            ),
            lambda: _save_last_models(staging, models, RATINGS_NAME, RATINGS_NAME),
        )
    return forecasts


def select_weekly_features(
    games: DataFrame,
    candidates: Sequence[str] = PREGAME_TEAM_FEATURES,
    max_features: int = MAX_FEATURES,
    use_prior_seasons: bool = False,
) -> DataFrame:
    """Rank candidate features per season and week, using only the completed games in that week's training set."""
    folds = weekly_training_sets(distinct_groups(games, *WEEK_KEYS), use_prior_seasons)
    return rank_features_by_fold(
        games.filter(HAS_RESULT),
        candidates,
        folds,
        WEEK_KEYS,
        max_features=max_features,
    )


def backtest_blind(
    workspace: Workspace,
    matchups: DataFrame,
    use_prior_seasons: bool = False,
    params: BoostingParams = POISSON_POINTS,
) -> DataFrame:
    """Predict points using features selected separately for each week from the unimputed game table.

    Feature selection and training use only earlier weeks. Publishes the selected features and the forecasts.
    """
    games = materialize(
        matchups.selectExpr(
            "game_id", *WEEK_KEYS, *SCORE_COLUMNS, *PREGAME_TEAM_FEATURES
        ),
        "games",
    )
    progress_dir = workspace.releases(BLIND_STAGE).progress_folder()
    with workspace.publishing(BLIND_STAGE) as staging:
        ranking = select_weekly_features(games, use_prior_seasons=use_prior_seasons)
        features = collect_features_by_fold(
            write_parquet(ranking, staging.features("weekly_features.parquet")),
            WEEK_KEYS,
        )
        models = _fit_weekly_models(
            games,
            features,
            points_learners(params),
            HAS_RESULT,
            use_prior_seasons,
            progress_dir,
        )
        predictions = with_skellam_win_probability(
            _predict_weeks(games, models, keep=["game_id"])
        )
        forecasts = predictions.selectExpr(
            "game_id", *WEEK_KEYS, "n_train", *POINTS_COLUMNS, "pred_home_wp_skellam"
        )
        return write_parquet(forecasts, staging.predictions("blind.parquet"))


def backtest_joint_scores(
    edges: DataFrame, max_correlation: float = MAX_CORRELATION
) -> DataFrame:
    """Jointly predict home and away scores from `matchup_edges`, with one bivariate Poisson regression per week."""
    games = materialize(edges, "edges")
    regressions = fit_regressions(
        weekly_training_sets(games).filter(HAS_RESULT), WEEK_KEYS, max_correlation
    )
    return forecast_jointly(games, regressions, WEEK_KEYS, max_correlation).drop(
        *PREGAME_FEATURES
    )


def _save_last_models(
    workspace: Workspace, models: DataFrame, config_name: str, file_stem: str
) -> None:
    last_models = models.selectExpr(
        "*", "week = max(week) OVER (PARTITION BY season) AS is_last"
    ).filter("is_last")
    saved_models = save_models(
        last_models.withColumn("config", F.lit(config_name)),
        workspace.models(f"{file_stem}.parquet"),
    )
    importances = gain_importances(saved_models).orderBy(
        *MODEL_KEY, F.desc("importance")
    )
    write_csv(importances, workspace.reports(f"{file_stem}_importances.csv"))


def _fit_weekly_models(
    games: DataFrame,
    features: FeatureLists,
    learners: Sequence[Learner],
    train_filter: str = HAS_RESULT,
    use_prior_seasons: bool = False,
    progress_dir: str | None = None,
) -> DataFrame:
    """Fit models for every week that has games, training on earlier games that match `train_filter`."""
    folds = weekly_training_sets(distinct_groups(games, *WEEK_KEYS), use_prior_seasons)
    models = fit_models(
        games.filter(train_filter),
        WEEK_KEYS,
        features,
        learners,
        folds=folds,
        progress_dir=progress_dir,
    )
    return materialize(models, "models")


def _predict_weeks(
    games: DataFrame, models: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Predict each week's games, falling back to the cold-start priors for weeks with no training data."""
    return predict(
        games, models, on=WEEK_KEYS, keep=keep, by=["n_train"], how="left"
    ).fillna({**COLD_START, "n_train": 0})
