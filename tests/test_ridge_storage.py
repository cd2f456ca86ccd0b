"""Tests for the disk usage of weekly ridge ratings and for schedules that span multiple cutoff batches."""

import os
import time

import pandas as pd
import pyarrow.parquet as pq

from hashmark.operators import cutoffs
from hashmark.operators.ridge import weekly_effects
from hashmark.toolkit import nested_systems, scratch
from tests.odd_rows import make_play
from tests.support import make_df
from tests.test_ridge import assert_close, exact_effects
from tests.test_weekly_ratings import make_round_robin_plays


def test_matchups_are_not_duplicated_per_week_and_solver_intermediates_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    plays = make_round_robin_plays(n_weeks=17)
    assert weekly_effects(make_df(spark, "plays", plays)).count() == 16 * 8
    assert sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ) < 3 * len(plays)
    assert not list(tmp_path.glob("*-vectors-*"))


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for root in local_dirs
        for _, _, names in os.walk(root)
        for name in names
        if name.startswith("shuffle_")
    }


def test_shuffle_files_are_deleted_between_solver_iterations(spark, monkeypatch):
    original_materialize = scratch.materialize
    files_by_step = [set()]

    def materialize_after_cleanup(df, label):
        # Poll because Spark deletes shuffle files asynchronously in a background thread.
        deadline = time.monotonic() + 20
        while (
            files_by_step[-1] & (existing_files := list_shuffle_files(spark))
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert not files_by_step[-1] & existing_files
        table = original_materialize(df, label)
        files_by_step.append(list_shuffle_files(spark) - existing_files)
        return table

    monkeypatch.setattr(scratch, "materialize", materialize_after_cleanup)
    assert (
        weekly_effects(
            make_df(spark, "plays", make_round_robin_plays(n_weeks=5)[::3])
        ).count()
        == 4 * 8
    )
    assert sum(map(bool, files_by_step)) > 2


def test_batched_cutoffs_handle_seasons_with_different_weeks(spark, monkeypatch):
    monkeypatch.setattr(cutoffs, "CUTOFFS_PER_BATCH", 3)
    rows = [
        *make_round_robin_plays(n_weeks=4, n_teams=3),
        *(make_play(1, season=2022, week=week) for week in (1, 9)),
    ]
    effects = weekly_effects(make_df(spark, "plays", rows)).toPandas()
    plays = pd.DataFrame(rows)
    effects_by_week = effects.groupby(["season", "week"])
    assert set(effects_by_week.groups) == {(2021, 1), (2021, 2), (2021, 3), (2022, 9)}
    for (season, week), week_effects in effects_by_week:
        assert_close(
            week_effects,
            exact_effects(plays.query(f"season == {season} and week < {week}")),
        )
