"""Task memory tests: larger inputs add tasks rather than grow them, and each task needs only one Python worker."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hashmark.models import scoring
from hashmark.operators.plays import label_plays
from hashmark.operators.team_weeks import clean_side_weeks
from hashmark.plans import corrections
from hashmark.queries.plays import reconcile_play_feeds
from hashmark.queries.streams import stream_land_plays
from hashmark.sources.tables import read_table
from hashmark.toolkit.partitions import scanning_in
from tests.odd_rows import make_play
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_file,
    make_df,
    largest_task,
    to_sorted_rows,
)

PLAYS = [make_play(play_id % 3000, week=play_id % 3) for play_id in range(4000)]
SMALL_PARTITION_SETTINGS = {"spark.hashmark.partitionBytes": "10000"}
# With these settings, Spark reads all files of a small table in a single task unless the job overrides them.
SINGLE_SPLIT_SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def games(spark):
    schema = "game_id string, season int, week int, home_score int, away_score int, home_win int, held_out boolean"
    rows = [
        (str(i), season, 2, 20, 10, 1, True, i / 2)
        for i, season in enumerate([2021, 2021, 2022, None])
    ]
    return make_df(spark, f"{schema}, x double", rows)


@pytest.fixture
def models(spark):
    split = {
        "node": 0,
        "feature": "x",
        "threshold": 0.25,
        "yes_node": 1,
        "no_node": 2,
        "missing_node": 1,
        "cover": 2,
    }
    leaves = [{"node": node, "cover": 1, "leaf_value": node} for node in (1, 2)]
    stump = {
        "objective": "squared_error",
        "base_margin": 20,
        "features": ["x"],
        "predicts": "home",
    }
    stump["nodes"] = [node | {"tree": 0} for node in (split, *leaves)]
    keys = [("poisson", 2021), ("other", 2021), ("poisson", None)]
    return make_df(
        spark,
        "stored_models",
        [stump | {"config": config, "season": season} for config, season in keys],
    )


def python_steps(plan):
    return len(re.findall("MapInArrow|ArrowEvalPython", plan))


def max_rows_per_file(directory):
    return max(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def last_write_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan).partition(
        "== Initial Plan =="
    )[0]


def test_predict_batches_and_scores_in_one_python_worker(games, models, plan_of):
    predictions_df = scoring.predict(games, models, ["season"], ["game_id"], ["config"])
    assert python_steps(plan_of(predictions_df)) == 1
    assert to_sorted_rows(
        predictions_df.filter("config = 'other'"), "game_id", "pred_home_points"
    ) == [("0", 21), ("1", 22)]


def test_broadcast_predict_avoids_join_and_matches_join_results(
    games, models, plan_of, monkeypatch
):
    args = (games, models, ["season"], ["game_id"], ["config"], "left")
    broadcast_df = scoring.predict(*args)
    assert "Join" not in plan_of(broadcast_df) and broadcast_df.count() == 6
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 0)
    assert_same_rows(broadcast_df, scoring.predict(*args))


def test_valid_plays_are_repartitioned_by_size_before_deduplication(
    spark, plan_of, set_conf
):
    set_conf(SMALL_PARTITION_SETTINGS)
    team_weeks_df = clean_side_weeks(label_plays(make_df(spark, "plays", PLAYS)))
    first_shuffle = plan_of(team_weeks_df).rpartition("Exchange ")[2]
    assert (
        "Aggregate" not in first_shuffle
        and int(re.search(r", (\d+)\), ", first_shuffle)[1]) > 25
    )
    assert to_sorted_rows(team_weeks_df, "plays") == [(1000,)] * 6


def test_explain_does_not_duplicate_games_per_model(games, models, plan_of):
    shap_df = scoring.explain(games, models, ["season"], ["game_id"], ["config"])
    assert "Join" not in plan_of(shap_df)
    assert (
        to_sorted_rows(shap_df, "game_id", "shap_value")
        == [("0", -0.5)] * 2 + [("1", 0.5)] * 2
    )


def test_explain_uses_one_python_worker_per_stage_above_broadcast_limit(
    games, models, plan_of, monkeypatch
):
    args = (games, models, ["season"], ["game_id"], ["config"])
    expected_df = scoring.explain(*args)
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 0)
    shap_df = scoring.explain(*args)
    assert (
        max(map(python_steps, plan_of(shap_df).split("Exchange hashpartitioning"))) == 1
    )
    assert_same_rows(shap_df, expected_df)


def test_stream_ingests_backlog_in_small_tasks(spark, tmp_path, set_conf):
    set_conf(SMALL_PARTITION_SETTINGS)
    append_file(tmp_path, "plays", make_arrow_table("plays", PLAYS))
    assert (
        stream_land_plays(spark, str(tmp_path), str(tmp_path / "out")).count() == 3000
    )
    assert max_rows_per_file(tmp_path / "out") < 100


def test_play_store_bucket_count_scales_with_input_size(spark, workspace, set_conf):
    set_conf(SMALL_PARTITION_SETTINGS)
    store = corrections.PlayStore(workspace)
    store.load(make_df(spark, "plays", PLAYS))
    assert store.read().count() == 3000 and max_rows_per_file(workspace.root) < 100


def test_play_store_shuffles_into_buckets_in_small_tasks(
    spark, workspace, tmp_path, set_conf
):
    set_conf(SMALL_PARTITION_SETTINGS | SINGLE_SPLIT_SETTINGS)
    pq.write_table(
        make_arrow_table("plays", PLAYS), tmp_path / "plays.parquet", row_group_size=100
    )
    store = corrections.PlayStore(workspace)
    with largest_task(spark) as max_task_rows:
        store.load(read_table(spark, str(tmp_path), "plays"))
    assert 0 < max_task_rows["sent"] <= 200 and store.read().count() == 3000


@pytest.mark.parametrize("settings", [{}, SINGLE_SPLIT_SETTINGS], ids=["unset", "set"])
def test_scanning_in_restores_session_conf_on_error(spark, set_conf, settings):
    set_conf(settings)
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), scanning_in(spark, 500):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_each_bucket_is_sorted_once_and_written_to_one_sorted_file(spark, workspace):
    original_conf = spark.conf.getAll
    corrections.PlayStore(workspace).load(
        make_df(spark, "plays", PLAYS[::-1]), n_buckets=5
    )
    assert (
        len(re.findall(r"\bSort \(", last_write_plan(spark))) == 1
        and spark.conf.getAll == original_conf
    )
    buckets = [
        pq.read_table(path).to_pydict()
        for path in Path(workspace.root).rglob("part-*.parquet")
    ]
    assert sorted(min(bucket["_bucket"]) for bucket in buckets) == [0, 1, 2, 3, 4]
    assert all(
        bucket["play_id"] == sorted(set(bucket["play_id"])) for bucket in buckets
    )


@pytest.mark.parametrize("n_copies", [0, 1000], ids=["even", "one play many times"])
def test_feed_reconciliation_runs_in_small_tasks(spark, tmp_path, set_conf, n_copies):
    set_conf(SMALL_PARTITION_SETTINGS | SINGLE_SPLIT_SETTINGS)
    for table_name, rows in (
        ("plays", PLAYS + [PLAYS[0]] * n_copies),
        ("plays_fallback", PLAYS[:500]),
    ):
        pq.write_table(
            make_arrow_table("plays", rows),
            tmp_path / f"{table_name}.parquet",
            row_group_size=100,
        )
    with largest_task(spark) as max_task_rows:
        reconciled_df = reconcile_play_feeds(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert 0 < max_task_rows["sent"] <= 200 and 0 < max_task_rows["received"] <= 200
    assert to_sorted_rows(reconciled_df) == [
        ("odd", "different", 3000, 500, 500, 0, "")
    ]


def test_initial_team_week_refresh_repartitions_before_aggregating(
    spark, workspace, plan_of, monkeypatch
):
    plans = []
    original_weeks_from = corrections.weeks_from
    monkeypatch.setattr(
        corrections,
        "weeks_from",
        lambda df: plans.append(plan_of(df)) or original_weeks_from(df),
    )
    corrections.PlayStore(workspace).load(make_df(spark, "plays", PLAYS))
    assert (
        to_sorted_rows(corrections.refresh_offense_weeks(workspace), "plays")
        == [(1000,)] * 3
    )
    assert "Exchange hashpartitioning(season" in plans[-1]
