"""Streaming jobs that process all available input and then stop.

When rerun with the same `out_dir`, a job resumes from its checkpoint and processes only new files. Each micro-batch
reads at most `files_per_batch` files from each table.
"""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.numeric import nan_to_null
from hashmark.plans.workspace import Workspace
from hashmark.sources.tables import read_table, stream_table
from hashmark.streaming import forecasts, once, teams

FILES_PER_BATCH = 10_000


def stream_land_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the live play feed with exactly-once semantics and return the ingested plays."""
    plays = stream_table(spark, data_dir, "plays", files_per_batch)
    ingested_df = once.land_plays(Workspace.at(spark, out_dir), plays).catch_up()
    output_columns = (
        "play_id",
        "game_id",
        "season",
        "week",
        "posteam",
        "defteam",
        "play_type",
    )
    return ingested_df.select(*output_columns, nan_to_null("epa").alias("epa"))


def stream_team_week_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each team's weekly offense and defense statistics."""
    plays = stream_table(spark, data_dir, "plays", files_per_batch)
    return teams.track_team_weeks(Workspace.at(spark, out_dir), plays).catch_up()


def stream_pass_over_expected(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the expected-pass table and each offense's pass rate over expected."""
    plays = stream_table(spark, data_dir, "plays", files_per_batch)
    return teams.track_pass_over_expected(
        Workspace.at(spark, out_dir), plays
    ).catch_up()


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each team's form, recomputing subsequent weeks when plays arrive late."""
    plays = stream_table(spark, data_dir, "plays", files_per_batch)
    return teams.track_form(Workspace.at(spark, out_dir), plays).catch_up()


def stream_price_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Price incoming odds requests, processing each request exactly once."""
    requests = stream_table(spark, data_dir, "odds_requests", files_per_batch)
    return once.answer_requests(Workspace.at(spark, out_dir), requests).catch_up()


def stream_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each model's calibration bins."""
    forecast_stream = stream_table(spark, data_dir, "forecasts", files_per_batch)
    schedules = read_table(spark, data_dir, "schedules")
    return forecasts.track_calibration(
        Workspace.at(spark, out_dir), forecast_stream, schedules
    ).catch_up()


def stream_week_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each model's weekly error metrics. Forecasts and results may arrive in either order."""
    forecast_stream, result_stream = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("forecasts", "schedules")
    )
    return forecasts.track_week_metrics(
        Workspace.at(spark, out_dir), forecast_stream, result_stream
    ).catch_up()


def stream_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest pre-kickoff forecast for each model and game, handling out-of-order updates."""
    forecast_stream = stream_table(spark, data_dir, "forecasts", files_per_batch)
    schedules = read_table(spark, data_dir, "schedules")
    latest_df = forecasts.track_latest_forecasts(
        Workspace.at(spark, out_dir), forecast_stream, schedules
    ).catch_up()
    return latest_df.drop("issued_at")
