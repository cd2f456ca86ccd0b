"""Each streaming job must match its batch result regardless of arrival order, restarts and failures."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hashmark.queries import streams, streams_sql
from hashmark.sources.tables import read_table, stream_table
from hashmark.streaming.forecasts import track_latest_forecasts, track_week_metrics
from hashmark.streaming.teams import track_form, track_pass_over_expected
from tests.odd_rows import make_forecast, game, make_play, write_with_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    with_row_counter,
    append_file,
    to_sorted_rows,
    run_sql,
)

STREAMED_TABLES = {
    "stream_land_plays": ["plays"],
    "stream_team_week_stats": ["plays"],
    "stream_pass_over_expected": ["plays"],
    "stream_team_form": ["plays"],
    "stream_price_requests": ["odds_requests"],
    "stream_calibration": ["forecasts"],
    "stream_week_metrics": ["forecasts", "schedules"],
    "stream_latest_forecasts": ["forecasts"],
}


@pytest.fixture(scope="module")
def deliveries(small_dir, tmp_path_factory):
    """Randomly split each table into three input batches holding 60%, 38% and 2% of its rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(17)
    batches = {}
    write_with_edge_case_rows(small_dir, tables_dir)
    for name in ("plays", "odds_requests", "forecasts", "schedules"):
        table = pq.read_table(tables_dir / f"{name}.parquet")
        split_points = [int(fraction * len(table)) for fraction in (0.6, 0.98)]
        batches[name] = [
            table.take(indices)
            for indices in np.split(rng.permutation(len(table)), split_points)
        ]
    return batches


def delete_last_commit(out_dir: str, batch_id: int) -> None:
    """Simulate a crash between writing a micro-batch and committing it, so the batch is replayed on restart."""
    (commits_dir,) = Path(out_dir).glob("checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_after_late_data_restarts_and_replay(
    spark, deliveries, workspace, tmp_path, name
):
    if "schedules" not in STREAMED_TABLES[name]:
        append_file(tmp_path, "schedules", pa.concat_tables(deliveries["schedules"]))
    for batch_id in range(3):
        for table in STREAMED_TABLES[name]:
            append_file(tmp_path, table, deliveries[table][batch_id])
        result_df = getattr(streams, name)(spark, str(tmp_path), workspace.root)
        if batch_id == 1:
            delete_last_commit(workspace.root, batch_id)
    assert_same_rows(result_df, run_sql(getattr(streams_sql, name.upper()), tmp_path))


def test_late_play_reaching_min_play_count_updates_only_affected_team_weeks(
    spark, workspace, tmp_path
):
    plays = [
        make_play(100 * week + i, week=week, epa=week)
        for week in (1, 2, 3)
        for i in range(20)
    ]
    unrelated_plays = [make_play(i, posteam="CCC", defteam="DDD") for i in range(20)]
    late_play = plays.pop(25)
    append_file(tmp_path, "plays", make_arrow_table("plays", plays + unrelated_plays))
    job = track_form(
        workspace, stream_table(spark, str(tmp_path), "plays", files_per_batch=1)
    )
    query = job.start()
    try:
        query.processAllAvailable()
        assert to_sorted_rows(
            job.read().filter("team = 'AAA'"), "week", "cume_epa_per_play"
        ) == [(1, None), (3, 1)]
        append_file(tmp_path, "plays", make_arrow_table("plays", [late_play]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(
        job.read().filter("team = 'AAA'"), "week", "cume_epa_per_play"
    ) == [(1, None), (2, 1), (3, 1.5)]
    changes_df = spark.read.parquet(f"{workspace.tables('team_form')}/*-changes")
    assert to_sorted_rows(changes_df, "team", "week") == [
        ("AAA", 2),
        ("AAA", 3),
        ("BBB", 2),
        ("BBB", 3),
    ]


def test_many_small_batches_with_replay_of_compaction_batch(
    spark, deliveries, tmp_path, pool, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "2"})

    def check_stream(name):
        data_dir = tmp_path / name / "in"
        out_dir = str(tmp_path / name / "out")
        full_tables = {
            table: pa.concat_tables(deliveries[table])
            for table in STREAMED_TABLES[name]
        }
        if "schedules" not in full_tables:
            append_file(
                data_dir, "schedules", pa.concat_tables(deliveries["schedules"])
            )
        for batch_ids in (range(17), [17]):
            for batch_id in batch_ids:
                for table, rows in full_tables.items():
                    append_file(data_dir, table, rows[batch_id::18])
            result_df = getattr(streams, name)(
                spark, str(data_dir), out_dir, files_per_batch=1
            )
            if 16 in batch_ids:
                assert [
                    path
                    for path in Path(out_dir).glob("tables/*/*16-*")
                    if "changes" not in path.name
                ]
                delete_last_commit(out_dir, 16)
        assert_same_rows(
            result_df, run_sql(getattr(streams_sql, name.upper()), data_dir)
        )

    names = [
        "stream_pass_over_expected",
        "stream_team_form",
        "stream_week_metrics",
        "stream_latest_forecasts",
    ]
    list(pool.map(check_stream, names))


def test_each_batch_is_read_once(spark, deliveries, workspace, tmp_path, pool):
    for table in ("plays", "forecasts", "schedules"):
        for rows in deliveries[table][1:]:
            append_file(tmp_path, table, rows)
    schedules_df = read_table(spark, str(tmp_path), "schedules")
    results_stream = stream_table(spark, str(tmp_path), "schedules")

    def count_reads_per_row(build_job, table, *extra_inputs):
        stream_df, row_counter = with_row_counter(
            stream_table(spark, str(tmp_path), table, files_per_batch=1)
        )
        build_job(workspace, stream_df, *extra_inputs).catch_up()
        return row_counter.value / sum(map(len, deliveries[table][1:]))

    jobs = [
        (track_form, "plays"),
        (track_pass_over_expected, "plays"),
        (track_latest_forecasts, "forecasts", schedules_df),
        (track_week_metrics, "forecasts", results_stream),
    ]
    assert list(pool.map(lambda job: count_reads_per_row(*job), jobs)) == [1] * 4


def test_pending_forecast_is_written_once_and_deleted_when_result_arrives(
    spark, workspace, tmp_path
):
    for forecasts, game_id in (
        ([make_forecast(1), make_forecast(1), make_forecast(2, game_id="never")], "a"),
        ([], "b"),
        ([], "odd"),
    ):
        append_file(tmp_path, "forecasts", make_arrow_table("forecasts", forecasts))
        append_file(
            tmp_path, "schedules", make_arrow_table("schedules", [game(game_id)])
        )
        metrics_df = streams.stream_week_metrics(spark, str(tmp_path), workspace.root)
    assert to_sorted_rows(metrics_df, "n_games") == [(2,)]
    changelog_df = spark.read.parquet(
        f"{workspace.tables('waiting_forecasts')}/*", mergeSchema=True
    )
    assert to_sorted_rows(changelog_df, "game_id", "_deleted") == [
        ("never", None),
        *[("odd", None)] * 2,
        *[("odd", True)] * 2,
    ]
