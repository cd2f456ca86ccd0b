"""Incrementally update forecast metrics and each model's latest pregame forecast as forecasts arrive.

The streaming queries are stateless. This keeps adaptive query execution (AQE) enabled for the joins in each
micro-batch, so it can split partitions skewed by a hot game.
"""

from pyspark.sql import DataFrame

from hashmark.operators.evaluation import (
    calibration_from_totals,
    calibration_totals,
    error_totals,
    metrics_from_totals,
)
from hashmark.operators.forecasts import (
    PREDICTION_COLUMNS,
    filter_pregame,
    finished,
    latest_forecasts,
    join_results,
)
from hashmark.operators.games import SCORE_COLUMNS
from hashmark.plans.workspace import Workspace
from hashmark.streaming.job import StreamJob
from hashmark.toolkit.joins import null_safe_join
from hashmark.toolkit.scratch import stored


def track_calibration(
    workspace: Workspace, forecasts: DataFrame, schedules: DataFrame
) -> StreamJob:
    """Build a job that maintains each model's calibration bins against a static results table."""
    keys = ["model", "bin_idx"]

    def compute_totals(df: DataFrame) -> DataFrame:
        return calibration_totals(join_results(df, schedules))

    totals = workspace.keyed_table(
        "calibration_totals", keys, compute_totals(forecasts).schema
    )
    bins = workspace.keyed_table(
        "calibration", keys, calibration_from_totals(totals.read(before=0)).schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(compute_totals(batch_df), batch_id)
        bins.upsert(calibration_from_totals(totals.written_in(batch_id)), batch_id)

    return StreamJob(workspace, "calibration", forecasts, apply_batch, bins.read)


def track_week_metrics(
    workspace: Workspace, forecasts: DataFrame, schedules: DataFrame
) -> StreamJob:
    """Build a job that maintains each model's weekly error metrics from streams of forecasts and results.

    A forecast is scored in the first batch in which its game's result is available. Until then it is buffered in a
    table, written only once. Each batch looks up only the results for its forecasts and the pending forecasts for
    its results.
    """
    keys = ["model", "season", "week"]
    forecasts = forecasts.selectExpr("game_id", "model", *PREDICTION_COLUMNS)
    schedules = finished(schedules).selectExpr(
        "game_id", "season", "week", *SCORE_COLUMNS
    )
    events_df = forecasts.selectExpr("struct(*) AS forecast").unionByName(
        schedules.selectExpr("struct(*) AS result"), allowMissingColumns=True
    )

    def add_row_key(df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr(
            "*", f"{batch_id}L AS batch", "monotonically_increasing_id() AS arrival"
        )

    results = workspace.keyed_table(
        "results", ["game_id"], schedules.schema, cluster_by=["game_id"]
    )
    pending = workspace.keyed_table(
        "waiting_forecasts",
        ["game_id", "batch", "arrival"],
        add_row_key(forecasts, 0).schema,
        cluster_by=["game_id"],
    )
    empty_totals_df = error_totals(
        join_results(pending.read(before=0), results.read(before=0)), keys
    )
    totals = workspace.keyed_table("week_error_totals", keys, empty_totals_df.schema)
    metrics = workspace.keyed_table(
        "week_metrics", keys, metrics_from_totals(empty_totals_df, keys).schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored(batch_df, "arrivals") as df:
            new_forecasts, new_results = (
                df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
                for name in df.columns
            )
            results.upsert(new_results, batch_id)
            matched_results = results.look_up(new_forecasts)
            resolved_forecasts = pending.look_up(
                new_results, before=batch_id, on=["game_id"]
            )
            scored_df = join_results(new_forecasts, matched_results).unionByName(
                join_results(resolved_forecasts.select(*forecasts.columns), new_results)
            )
            unscored_df = add_row_key(
                null_safe_join(new_forecasts, matched_results, ["game_id"], "anti"),
                batch_id,
            )
            workspace.write_together(
                lambda: pending.upsert(
                    unscored_df, batch_id, deleted_keys=resolved_forecasts
                ),
                lambda: totals.add(error_totals(scored_df, keys), batch_id),
            )
        metrics.upsert(metrics_from_totals(totals.written_in(batch_id), keys), batch_id)

    return StreamJob(workspace, "week_metrics", events_df, apply_batch, metrics.read)


def track_latest_forecasts(
    workspace: Workspace, forecasts: DataFrame, schedules: DataFrame
) -> StreamJob:
    """Build a job that maintains each model's latest pregame forecast for every game in a static schedule."""
    keys = ["model", "game_id"]
    table = workspace.keyed_table(
        "latest_forecasts",
        keys,
        latest_forecasts(forecasts).schema,
        cluster_by=["game_id"],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        sort_key = "struct(issued_at, forecast_id)"
        with stored(
            latest_forecasts(filter_pregame(batch_df, schedules)), "candidates"
        ) as candidates:
            existing = table.look_up(candidates, before=batch_id).selectExpr(
                *keys, f"{sort_key} AS held"
            )
            table.upsert(
                candidates.join(existing, keys, "left").filter(
                    f"held IS NULL OR {sort_key} > held"
                ),
                batch_id,
            )

    return StreamJob(workspace, "latest_forecasts", forecasts, apply_batch, table.read)
