"""Queries that evaluate, compare, ensemble and publish logged forecasts."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.probability import poisson_mean
from hashmark.operators import evaluation, forecasts
from hashmark.operators.bootstrap import bootstrap_mean_intervals
from hashmark.operators.forecasts import POINTS_COLUMNS
from hashmark.operators.games import OUTCOME_COLUMNS, with_outcome
from hashmark.plans import outlook, report
from hashmark.plans.export import export_forecasts
from hashmark.plans.workspace import Workspace
from hashmark.sources.metric_files import write_sparse_metric_files
from hashmark.sources.tables import read_table


def _read_forecasts_and_schedules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecasts"), read_table(
        spark, data_dir, "schedules"
    )


def _read_forecasts_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.join_results(*_read_forecasts_and_schedules(spark, data_dir))


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to game results, with points floored at 0, predicted and actual margins, and decimal odds."""
    game_forecasts = forecasts.floor_points(
        forecasts.join_games(*_read_forecasts_and_schedules(spark, data_dir))
    )
    id_columns = ("forecast_id", "model", "game_id", "season", "week")
    return with_outcome(forecasts.with_margin_and_price(game_forecasts)).selectExpr(
        *id_columns,
        *POINTS_COLUMNS,
        "pred_margin_home",
        *OUTCOME_COLUMNS,
        "pred_home_decimal_odds",
    )


def skellam_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home-win probability implied by each forecast's expected home and away scores."""
    skellam_forecasts = forecasts.with_skellam_win_probability(
        forecasts.deduplicate_forecasts(
            read_table(spark, data_dir, "forecasts"), *POINTS_COLUMNS
        )
    )
    poisson_means = (
        poisson_mean(f"pred_{side}_points").alias(f"lambda_{side}")
        for side in ("home", "away")
    )
    return skellam_forecasts.select(
        "forecast_id", "model", "game_id", *poisson_means, "pred_home_wp_skellam"
    )


def evaluate_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points, margin and win-probability errors per model and season."""
    return evaluation.evaluate(
        _read_forecasts_with_results(spark, data_dir), ["model", "season"]
    )


def evaluate_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points, margin and win-probability errors per model and week."""
    return evaluation.evaluate(
        _read_forecasts_with_results(spark, data_dir), ["model", "season", "week"]
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and actual home-win rates across ten probability bins."""
    return evaluation.calibration(_read_forecasts_with_results(spark, data_dir))


def bootstrap_brier_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's season Brier score, to tell real differences from noise."""
    errors = evaluation.with_errors(_read_forecasts_with_results(spark, data_dir))
    intervals = bootstrap_mean_intervals(
        errors, ["model", "season"], "brier_score_loss_home_wp"
    )
    return intervals.withColumnsRenamed({"n": "n_games", "mean": "brier"})


def paired_model_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors minus the primary model's on the same games, by week of the season."""
    return evaluation.gaps_to_primary(_read_forecasts_with_results(spark, data_dir))


def skellam_vs_direct_wp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each model's points-implied (Skellam) and directly predicted win probabilities."""
    return evaluation.skellam_against_direct(
        _read_forecasts_with_results(spark, data_dir)
    )


def ensemble_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the models' latest forecasts into one forecast per game."""
    return forecasts.blend(read_table(spark, data_dir, "forecasts"))


def stack_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stack the models' latest pregame forecasts using weights fitted on the season's earlier weeks."""
    return outlook.stack_models(
        Workspace.at(spark, out_dir), *_read_forecasts_and_schedules(spark, data_dir)
    )


def recalibrate_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recalibrate each model's win probabilities using its results from earlier seasons, and save the calibrators."""
    return outlook.recalibrate_models(
        Workspace.at(spark, out_dir), *_read_forecasts_and_schedules(spark, data_dir)
    )


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model's season metrics to a separate file, and union the files into one sorted table."""
    with Workspace.at(spark, out_dir).publishing("comparison") as staging:
        path = staging.predictions(report.SEASON_METRICS)
        write_sparse_metric_files(
            evaluate_seasons(spark, data_dir), path, order=["season"]
        )
        return report.compare_models(staging)


def performance_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metric files and the Markdown report, and return its comparison, season and week lines."""
    workspace = Workspace.at(spark, out_dir)
    with workspace.publishing("metrics") as metrics_workspace:
        report.write_evaluation(
            metrics_workspace, _read_forecasts_with_results(spark, data_dir)
        )
    return report.write_report(workspace, metrics_workspace).filter(
        "section != 'calibration'"
    )


def export_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each model's forecasts as sorted Parquet and CSV files, and read the CSV back."""
    return export_forecasts(
        Workspace.at(spark, out_dir), *_read_forecasts_and_schedules(spark, data_dir)
    )
