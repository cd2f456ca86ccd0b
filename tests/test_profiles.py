from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from hashmark.operators.matchups import TEAM_FEATURES
from hashmark.queries import games, games_sql, plays, plays_sql
from tests.support import to_sorted_rows, run_sql


def assert_within_one_percent(estimates, values_by_group, n_percentiles):
    """Assert a rank error of at most 1% for each `(*group_key, percentile, count, estimate)` row in `estimates`."""
    assert len(estimates) == n_percentiles * len(values_by_group)
    for *key, pct, count, estimate in estimates:
        values = np.array(values_by_group[tuple(key)])
        assert (
            count == len(values)
            and np.isclose(values, estimate, rtol=0, atol=1e-9).any()
        )
        assert (values < estimate - 1e-9).mean() <= (pct + 1) / 100
        assert (values <= estimate + 1e-9).mean() >= (pct - 1) / 100


def test_epa_quantiles_by_situation(spark, small_dir):
    values_by_group = defaultdict(list)
    for row in run_sql(plays_sql.PLAYS_WITH_LABELS, small_dir).to_pylist():
        if row["is_valid_model_play"] and row["epa"] is not None:
            values_by_group[
                row["season"], row["down"], row["ydstogo_bin"], row["yardline_bin"]
            ].append(row["epa"])
    assert_within_one_percent(
        to_sorted_rows(plays.approx_situation_epa_quantiles(spark, small_dir)),
        values_by_group,
        5,
    )


def test_feature_deciles_by_season(spark, small_dir):
    values_by_group = defaultdict(list)
    for row in run_sql(games_sql.MATCHUP_FEATURES, small_dir).to_pylist():
        for feature in TEAM_FEATURES:
            if row[feature] is not None:
                values_by_group[row["season"], feature].append(row[feature])
    assert_within_one_percent(
        to_sorted_rows(games.approx_feature_quantiles(spark, small_dir)),
        values_by_group,
        9,
    )


def test_coverage_estimates_are_within_five_percent(spark, medium_dir):
    feed = pd.read_parquet(f"{medium_dir}/plays.parquet").fillna(
        {"season": -1, "week": -1}
    )
    for row in plays.approx_feed_coverage(spark, medium_dir).fillna(-1).collect():
        group = feed[(feed.season == row.season) | (row.grain == "all")]
        group = group[(group.week == row.week) | (row.grain != "week")]
        assert row.n_rows == len(group)
        assert row[-3:] == pytest.approx(
            tuple(group[["play_id", "game_id", "posteam"]].nunique()), rel=0.05, abs=2
        )
