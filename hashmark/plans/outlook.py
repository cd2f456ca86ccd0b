"""Season projection, stacking and recalibration jobs that fit on earlier games and publish the fitted outputs."""

from pyspark.sql import DataFrame

from hashmark.operators import projections, recalibration, stacking
from hashmark.operators.forecasts import filter_pregame, latest_forecasts, join_games
from hashmark.operators.games import filter_regular_season
from hashmark.plans.workspace import Workspace
from hashmark.sources.formats import write_parquet
from hashmark.toolkit.scratch import materialize

PROJECTION_STAGE = "project-wins"
STACKING_STAGE = "stack"
RECALIBRATION_STAGE = "recalibrate"


def project_seasons(
    workspace: Workspace, plays: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Publish weekly win probabilities for all remaining games and return the win projections computed from them."""
    games = filter_regular_season(schedules)
    standings = materialize(projections.standings(plays, games), "standings")
    with workspace.publishing(PROJECTION_STAGE) as staging:
        win_probabilities = write_parquet(
            projections.predict_remaining_games(games, standings),
            staging.predictions("win_chances.parquet"),
        )
        return write_parquet(
            projections.project_wins(standings, win_probabilities),
            staging.predictions("season_wins.parquet"),
        )


def stack_models(
    workspace: Workspace, forecasts: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Publish weekly model weights, then use the saved weights to stack and publish the latest pregame forecasts."""
    latest = materialize(
        latest_forecasts(filter_pregame(forecasts, schedules)), "latest"
    )
    game_deviations = materialize(
        stacking.deviations(latest, filter_regular_season(schedules)), "deviations"
    )
    with workspace.publishing(STACKING_STAGE) as staging:
        weights = write_parquet(
            stacking.fit_weights(game_deviations),
            staging.models("stacking_weights.parquet"),
        )
        return write_parquet(
            stacking.apply_weights(game_deviations, weights),
            staging.predictions("stacked.parquet"),
        )


def recalibrate_models(
    workspace: Workspace, forecasts: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Publish a calibrator per model and season, and return the latest pregame probabilities calibrated with them."""
    latest = latest_forecasts(filter_pregame(forecasts, schedules)).filter(
        "pred_home_wp BETWEEN 0 AND 1"
    )
    game_forecasts = materialize(join_games(latest, schedules), "latest")
    with workspace.publishing(RECALIBRATION_STAGE) as staging:
        calibrators = write_parquet(
            recalibration.fit_calibrators(game_forecasts),
            staging.models("calibration_maps.parquet"),
        )
    calibrated = recalibration.apply_calibrators(game_forecasts, calibrators)
    return calibrated.select(
        "model", "game_id", "season", "n_train", "pred_home_wp", "calibrated_home_wp"
    )
