"""Tests for season projections, stacking and recalibration. The last two also have SQL parity tests."""

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hashmark.operators.recalibration import apply_calibrators
from hashmark.plans import outlook
from hashmark.plans.workspace import Workspace
from hashmark.queries.games import regular_season_games
from hashmark.queries.models import project_season_wins
from hashmark.queries.plays import read_labelled_plays
from hashmark.sources.tables import read_table
from hashmark.toolkit.isotonic import fit_isotonic
from hashmark.toolkit.success_counts import success_quantiles
from tests.odd_rows import make_forecast, game
from tests.support import assert_same_rows, make_df, to_sorted_rows

LEVELS = (0.1, 0.5, 0.9)


def exact_quantiles(probs):
    pmf = reduce(np.convolve, ([1 - prob, prob] for prob in probs), [1.0])
    return [int(np.argmax(np.cumsum(pmf) >= level - 1e-9)) for level in LEVELS]


@pytest.fixture(scope="module")
def projected(spark, medium_dir, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("projections")))
    projections_df = project_season_wins(spark, medium_dir, workspace.root)
    return projections_df, pd.read_parquet(
        workspace.published(outlook.PROJECTION_STAGE).predictions("win_chances.parquet")
    )


def test_projections_match_schedule_and_published_win_probabilities(
    spark, medium_dir, projected
):
    projections_df, win_probs = projected
    games = regular_season_games(spark, medium_dir).toPandas()
    expected = []
    for (season, week), remaining in win_probs.groupby(["season", "week"]):
        season_games = games[games.season == season]
        played = season_games[season_games.week < week].dropna(
            subset="actual_margin_home"
        )
        assert sorted(remaining.game_id) == sorted(
            season_games[season_games.week >= week].game_id
        )
        assert (set(remaining.pred_home_wp) == {0.53}) == played.empty
        winners = [
            *played.home_team[played.actual_margin_home > 0],
            *played.away_team[played.actual_margin_home < 0],
        ]
        for team in sorted({*season_games.home_team, *season_games.away_team}):
            probs = [
                *remaining.pred_home_wp[remaining.home_team == team],
                *(1 - remaining.pred_home_wp[remaining.away_team == team]),
            ]
            wins = winners.count(team)
            win_quantiles = [
                wins + future_wins for future_wins in exact_quantiles(probs)
            ]
            expected.append(
                (
                    season,
                    week,
                    team,
                    wins,
                    len(probs),
                    pytest.approx(wins + sum(probs)),
                    *win_quantiles,
                )
            )
    assert to_sorted_rows(projections_df) == expected and {
        row[:2] for row in expected
    } == set(zip(games.season, games.week))


def test_projection_uses_only_prior_weeks_of_same_season(
    spark, medium_dir, workspace, projected
):
    holdout_condition = "season != 2021 OR week >= 8"
    plays_df = read_labelled_plays(spark, medium_dir).withColumn(
        "epa", F.expr(f"if({holdout_condition}, -epa, epa)")
    )
    perturbed_score = F.expr(f"if({holdout_condition}, 3, home_score)")
    schedules_df = read_table(spark, medium_dir, "schedules").withColumn(
        "home_score", perturbed_score
    )
    perturbed_df = outlook.project_seasons(workspace, plays_df, schedules_df)
    assert_same_rows(
        *(
            df.where("season = 2021 AND week <= 8")
            for df in (perturbed_df, projected[0])
        )
    )
    assert (
        len(
            {
                tuple(to_sorted_rows(df.where("season = 2021 AND week = 9")))
                for df in (perturbed_df, projected[0])
            }
        )
        == 2
    )


def test_chunked_convolution_of_large_group_matches_exact_quantiles(spark):
    groups = {
        "hot": np.random.default_rng(30).random(5000),
        "even": [0.5] * 3,
        "sure": [0.0, 1.0] * 40,
    }
    rows = [
        (name, trial, prob, len(probs))
        for name, probs in groups.items()
        for trial, prob in enumerate(probs)
    ]
    trials_df = make_df(
        spark, "name string, trial int, chance double, n_trials bigint", rows
    )
    actual_df = success_quantiles(
        trials_df, ["name"], LEVELS, 5000, trials_per_part=20, parts_per_merge=8
    )
    expected = [
        (name, pytest.approx(sum(probs)), exact_quantiles(probs))
        for name, probs in sorted(groups.items())
    ]
    assert to_sorted_rows(actual_df) == expected


def test_isotonic_fit_merged_across_ranges_matches_max_min_formula(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(31)
    points = pd.DataFrame(
        {"key": rng.choice(["a", "b"], 3000), "x": rng.integers(150, size=3000) / 150}
    )
    points["y"] = (
        rng.random(3000) < np.where(points.key == "a", points.x, 1 - points.x)
    ).astype(int)
    segments = fit_isotonic(
        spark.createDataFrame(points), ["key"], ranges_per_merge=2
    ).toPandas()
    for key, group in points.groupby("key"):
        totals = group.groupby("x").y.agg(["sum", "size"])
        cum_wins, cum_n = (
            np.r_[0, totals[column].cumsum()] for column in ("sum", "size")
        )
        for i, x in enumerate(totals.index):
            expected = max(
                (
                    (cum_wins[i + 1 :] - cum_wins[start])
                    / (cum_n[i + 1 :] - cum_n[start])
                ).min()
                for start in range(i + 1)
            )
            matching_segments = segments[
                (segments.key == key) & (segments.low <= x) & (x <= segments.high)
            ]
            assert list(matching_segments.value) == [expected]


def test_saved_calibration_map_applies_to_later_season(spark, workspace):
    history = [(0.2, 0), (0.4, 30), (0.6, 17), (0.8, 30)]
    games_df = make_df(
        spark,
        "schedules",
        [game(str(i), home_score=score) for i, (_, score) in enumerate(history)],
    )
    forecasts_df = make_df(
        spark,
        "forecasts",
        [
            make_forecast(i, game_id=str(i), pred_home_wp=p)
            for i, (p, _) in enumerate(history)
        ],
    )
    untrained_df = outlook.recalibrate_models(workspace, forecasts_df, games_df)
    assert to_sorted_rows(untrained_df, "n_train", "calibrated_home_wp") == [
        (0, p) for p, _ in history
    ]
    calibration_maps_df = spark.read.parquet(
        workspace.published(outlook.RECALIBRATION_STAGE).models(
            "calibration_maps.parquet"
        )
    )
    next_season = [("poisson", 2022, p) for p in (0, 0.3, 0.5, 0.75, 1)]
    next_season = make_df(
        spark, "model string, season int, pred_home_wp double", next_season
    )
    calibrated = to_sorted_rows(
        apply_calibrators(next_season, calibration_maps_df),
        "n_train",
        "calibrated_home_wp",
    )
    assert calibrated == [
        (4, pytest.approx(value)) for value in (0, 0.25, 0.5, 0.875, 1)
    ]


def test_stacking_upweights_accurate_model_in_next_week(spark, workspace):
    games_df = make_df(
        spark,
        "schedules",
        [game("1", week=1, home_score=30), game("2", week=2, home_score=None)],
    )
    forecasts = [
        make_forecast(0, game_id=game_id, model=model, pred_home_points=points)
        for game_id in "12"
        for model, points in (("right", 30), ("wrong", 26))
    ]
    stacked_df = outlook.stack_models(
        workspace, make_df(spark, "forecasts", forecasts), games_df
    ).where("target = 'home'")
    assert to_sorted_rows(stacked_df, "n_train", "stacked_pred") == [
        (0, 28),
        (1, pytest.approx(28 + 16 / 9)),
    ]
    weights = pd.read_parquet(
        workspace.published(outlook.STACKING_STAGE).models("stacking_weights.parquet")
    )
    assert list(weights.query("target == 'home'").weight) == pytest.approx(
        [0, 0, 4 / 9, -4 / 9]
    )
