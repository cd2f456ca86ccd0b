"""Measure how much of the holdout accuracy is due to data leakage from the game being predicted."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.models.boosting import fit_models
from hashmark.models.scoring import predict, with_cold_start
from hashmark.operators.evaluation import evaluate
from hashmark.operators.folds import distinct_groups, holdout_split
from hashmark.operators.games import HAS_RESULT, SCORE_COLUMNS, with_outcome
from hashmark.operators.imputation import fill_with_season_means
from hashmark.operators.matchups import IMPUTED_COLUMNS, TEAM_FEATURES
from hashmark.operators.selection import (
    rank_features,
    score_correlations,
    collect_feature_names,
)
from hashmark.plans.holdout import (
    GAME_COLUMNS,
    PRIMARY,
    Config,
    starts_cold,
    training_sets,
)
from hashmark.settings import COLD_START
from hashmark.toolkit.scratch import materialize


def predict_by_feature_set(matchups: DataFrame, config: Config = PRIMARY) -> DataFrame:
    """Predict the held-out games of the unimputed game table with each `feature_set`.

    - 'selected' is the standard holdout backtest, where imputation and feature selection use all games.
    - 'pregame' uses the same number of features, all known before kickoff. Imputation, feature selection and
      training are fitted on played training games only, so held-out scores cannot leak into them.
    - 'none' uses the cold-start priors.

    The first two are trained in the same passes, with their feature columns aligned by rank. Each stores a game
    once, regardless of how many seasons train on it.
    """
    games = materialize(matchups, "matchups")
    split = holdout_split(games).selectExpr(
        *games.columns, "held_out", f"({HAS_RESULT}) IS TRUE AS played"
    )
    split = materialize(split, "holdout")
    baseline_games = fill_with_season_means(split, IMPUTED_COLUMNS)
    selected_features = collect_feature_names(
        rank_features(score_correlations(baseline_games))
    )
    train_filter = "played AND NOT held_out"
    pregame_games = fill_with_season_means(
        split.filter("played OR held_out"),
        TEAM_FEATURES,
        learn_from=split.filter(train_filter),
    )
    pregame_ranking = rank_features(
        score_correlations(pregame_games.filter(train_filter)),
        0,
        len(selected_features),
        pregame_only=True,
    )

    feature_columns = [f"feature_{rank}" for rank in range(len(selected_features))]
    feature_sets = {
        "selected": (baseline_games, selected_features),
        "pregame": (pregame_games, collect_feature_names(pregame_ranking)),
        "none": (baseline_games, []),
    }
    aligned_sets = (
        with_outcome(df).selectExpr(
            f"'{name}' AS feature_set",
            *GAME_COLUMNS,
            *map("{} AS {}".format, features, feature_columns),
        )
        for name, (df, features) in feature_sets.items()
    )
    combined = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned_sets),
        "feature-sets",
    )

    keys = ["feature_set", "season"]
    model_inputs = combined.filter("feature_set != 'none'")
    folds = training_sets(distinct_groups(model_inputs, *keys, "held_out"), [config])
    fitted = fit_models(
        model_inputs,
        ["use_prior_seasons", *keys],
        feature_columns,
        config.learners(),
        folds=folds,
    )
    models = materialize(fitted, "models")
    predictions = predict(
        combined.filter("held_out"),
        models,
        on=keys,
        keep=["game_id", "week"],
        how="left",
    )
    predictions = predictions.fillna(COLD_START).withColumn(
        "config", F.lit(config.name)
    )
    return with_cold_start(predictions, starts_cold([config])).join(
        baseline_games.select("game_id", *SCORE_COLUMNS, "played"), "game_id"
    )


def evaluate_feature_sets(predictions: DataFrame) -> DataFrame:
    """Compute metrics per feature set and season, for 'all' `games` (with imputed scores) and 'played' games only."""
    scoped_predictions = predictions.selectExpr(
        "*", "explode(if(played, array('all', 'played'), array('all'))) AS games"
    )
    return evaluate(scoped_predictions, ["feature_set", "games", "season"])
