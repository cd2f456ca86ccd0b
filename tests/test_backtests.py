"""Test the accuracy and invariants of the model training jobs, using their full settings."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hashmark.operators.matchups import IMPUTED_COLUMNS
from hashmark.operators.selection import (
    rank_features,
    score_correlations,
    collect_feature_names,
)
from hashmark.plans.workspace import Workspace
from hashmark.queries import games as game_queries
from hashmark.queries import models
from hashmark.toolkit.scratch import materialize
from tests.support import read_csv_folder

GAMES_SCHEMA = "game_id string, season int, week int, home_score double, away_score double, x double"


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("backtests")))


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, outputs, pool):
    """Submit all training jobs and return a function that blocks until a given job's result is ready."""
    jobs_with_out_dir = (
        models.fit_poisson_points,
        models.fit_squared_error_points,
        models.fit_win_classifier,
        models.holdout_backtest,
        models.walk_forward_backtest,
        models.adjusted_ratings_forecast,
    )
    other_jobs = (
        models.tune_win_classifier,
        models.pregame_points_backtest,
        models.bivariate_poisson_forecast,
        models.leakage_audit,
        models.model_suite,
    )

    def run_job(job):
        options = {"out_dir": outputs.root} if job in jobs_with_out_dir else {}
        return job(spark, medium_dir, **options).toPandas()

    futures = {job: pool.submit(run_job, job) for job in jobs_with_out_dir + other_jobs}
    return lambda job: futures[job].result()


def brier(predictions):
    return ((predictions.home_win - predictions.pred_home_wp) ** 2).mean()


@pytest.mark.parametrize(
    ("job", "share"),
    [(models.fit_poisson_points, 0.7), (models.fit_squared_error_points, 0.6)],
)
def test_points_models_explain_minimum_variance_per_season(result_of, job, share):
    for _, season in result_of(job).groupby("season"):
        for side in ("home", "away"):
            actual = season[f"{side}_score"]
            fitted = season[f"fitted_{side}_points"]
            assert ((actual - fitted) ** 2).mean() <= share * actual.var(ddof=0)
            assert (
                fitted.mean() == pytest.approx(actual.mean(), rel=0.03)
                and (fitted > 0).all()
            )


def test_classifier_beats_win_rate_baseline_per_season(result_of):
    for _, season in result_of(models.fit_win_classifier).groupby("season"):
        win_rate = season.home_win.mean()
        model_loss, baseline_loss = (
            -np.log(np.where(season.home_win, p, 1 - p)).mean()
            for p in (season.fitted_home_wp, win_rate)
        )
        assert model_loss <= 0.7 * baseline_loss
        assert season.fitted_home_wp.mean() == pytest.approx(win_rate, abs=0.05)


def test_walk_forward_backtest_learns_from_expanding_window(result_of, outputs):
    games = result_of(models.walk_forward_backtest)
    assert (games.n_train == games.groupby("season").week.rank(method="min") - 1).all()
    assert set(games[games.n_train == 0].pred_home_wp) == {0.53}
    assert (
        games.eval("0 < pred_home_wp < 1").all()
        and brier(games[games.week >= 5]) <= 0.2
    )
    importances = read_csv_folder(
        outputs.published("walk-forward").reports("walk_forward_importances.csv")
    )
    assert list(importances.groupby("season").importance.sum()) == pytest.approx(
        [1] * games.season.nunique()
    )


def test_tuning_flags_lowest_log_loss_per_season(result_of):
    for _, grid in result_of(models.tune_win_classifier).groupby("season"):
        assert (
            len(grid) == 4
            and (
                grid.n_test
                == [math.ceil(3 * n / 10) for n in grid.n_train + grid.n_test]
            ).all()
        )
        assert list(grid[grid.is_best].log_loss_home_wp) == [
            grid.log_loss_home_wp.min()
        ]
        assert grid.log_loss_home_wp.min() < math.log(2)


@pytest.mark.parametrize(
    "job",
    [
        models.pregame_points_backtest,
        models.bivariate_poisson_forecast,
        models.adjusted_ratings_forecast,
    ],
)
def test_pregame_forecasts_cover_all_games_and_correlate_with_margins(
    spark, medium_dir, result_of, job
):
    schedule = game_queries.regular_season_games(spark, medium_dir).toPandas()
    forecasts = result_of(job)[
        ["game_id", "n_train", "pred_home_points", "pred_away_points"]
    ]
    games = schedule.merge(forecasts, "outer", validate="1:1")
    played = games.dropna(subset="actual_margin_home")
    expected_n_train = [
        ((played.season == game.season) & (played.week < game.week)).sum()
        for game in games.itertuples()
    ]
    assert list(games.n_train) == expected_n_train
    assert games[games.n_train == 0].pred_home_points.tolist() == pytest.approx(
        [24.5] * expected_n_train.count(0)
    )
    later_games = played[played.week >= 5]
    assert (
        later_games.actual_margin_home.corr(
            later_games.pred_home_points - later_games.pred_away_points
        )
        > 0.15
    )


def test_leakage_audit_shows_same_week_features_understate_error(result_of):
    audit = result_of(models.leakage_audit).query("games == 'played'")
    assert (audit.groupby("season").n_games.agg(["size", "nunique"]) == [3, 1]).all(
        axis=None
    )
    mse = audit.groupby("feature_set").mse_margin.mean()
    assert mse["selected"] < 0.7 * mse["pregame"] and mse["pregame"] < mse["none"]


def test_leakage_audit_selected_feature_set_matches_holdout_backtest(result_of):
    audit = (
        result_of(models.leakage_audit)
        .query("feature_set == 'selected'")
        .set_index(["games", "season"])
    )
    for season, games in (
        result_of(models.holdout_backtest).query("held_out").groupby("season")
    ):
        mae = (
            (games.home_score - games.away_score - games.pred_margin_home).abs().mean()
        )
        audit_metrics = audit.loc["all", season][
            ["n_games", "mae_margin", "brier_score_loss_home_wp"]
        ]
        assert list(audit_metrics) == pytest.approx([len(games), mae, brier(games)])
    assert audit.n_games["played"].sum() < audit.n_games["all"].sum()
