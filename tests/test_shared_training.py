"""Tests for folds with shared training games, derived aggregates, per-fold feature lists and resuming training."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hashmark.operators.fold_selection import collect_features_by_fold
from hashmark.operators.folds import distinct_groups, weekly_training_sets
from hashmark.operators.matchups import PREGAME_TEAM_FEATURES
from hashmark.plans.walk_forward import (
    WEEK_KEYS,
    backtest_blind,
    select_weekly_features,
)

FEATURES = ["a", "b", "c"]


def make_games(n_games, n_weeks, features=FEATURES):
    """Generate two seasons of games with missing features and labels, and one low-cardinality feature."""
    rng = np.random.default_rng(20)
    games = pd.DataFrame(rng.normal(size=(n_games, len(features))), columns=features)
    games.iloc[:, 2] = games.iloc[:, 2].round()
    home, away = (
        rng.poisson(20 * np.exp(0.3 * games.iloc[:, column])).astype(float)
        for column in (0, 1)
    )
    games = games.assign(home_score=home, away_score=away).mask(
        rng.random((n_games, len(features) + 2)) < 0.1
    )
    keys = {
        "game_id": games.index.map(str),
        "season": games.index % 2,
        "week": games.index // 2 % n_weeks + 1,
    }
    return games.assign(home_win=(home > away).astype(int), **keys)


def build_weekly_training_sets(games, use_prior_seasons=False):
    return weekly_training_sets(distinct_groups(games, *WEEK_KEYS), use_prior_seasons)


def test_weekly_feature_ranking_matches_pandas_on_each_training_set(spark):
    games = make_games(400, n_weeks=4).assign(
        far=lambda df: df.a + 1e7, level=lambda df: df.week * 0.1
    )
    features = [*FEATURES, "far", "level"]
    ranking = select_weekly_features(
        spark.createDataFrame(games), features, use_prior_seasons=True
    ).toPandas()
    for (season, week), week_ranking in ranking.groupby(list(WEEK_KEYS)):
        train_games = games.query(f"season * 10 + week < {season * 10 + week}").dropna(
            subset=["home_score", "away_score"]
        )
        expected = (
            train_games[[*features, "home_score", "away_score"]]
            .corr()
            .abs()
            .iloc[:-2, -2:]
            .max(axis=1)
            .dropna()
        )
        assert dict(zip(week_ranking.feature, week_ranking.max_corr)) == pytest.approx(
            dict(expected)
        )
        assert (
            week_ranking.sort_values("feature_rank")
            .max_corr.round(9)
            .is_monotonic_decreasing
        )
    assert len(collect_features_by_fold(spark.createDataFrame(ranking), WEEK_KEYS)) == 7
