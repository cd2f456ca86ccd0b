"""Recalibrate each model's win probabilities against observed outcomes from earlier seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.forecasts import finished
from hashmark.toolkit.isotonic import fit_isotonic, interpolate
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join

CALIBRATOR_KEYS = ("model", "season")


def fit_calibrators(forecasts: DataFrame) -> DataFrame:
    """Fit an isotonic calibrator per model and season, trained on that model's earlier seasons.

    `forecasts` must include each game's season and scores, with probabilities in [0, 1]. The season after a model's
    latest also gets a calibrator, for future forecasts. A tie does not count as a win.
    """
    seasons = forecasts.groupBy("model").agg(
        F.expr("array_append(collect_set(season), max(season) + 1) AS seasons")
    )
    training_data = (
        null_safe_join(finished(forecasts), broadcast_if_small(seasons), ["model"])
        .selectExpr(
            "*", "explode(filter(seasons, later -> later > season)) AS later_season"
        )
        .selectExpr(
            "model",
            "later_season AS season",
            "pred_home_wp AS x",
            "int(home_score > away_score) AS y",
        )
    )
    return fit_isotonic(training_data, CALIBRATOR_KEYS)


def apply_calibrators(forecasts: DataFrame, calibrators: DataFrame) -> DataFrame:
    """Add `calibrated_home_wp` and the training set size `n_train`. Probabilities with no calibrator are unchanged."""
    train_counts = calibrators.groupBy(*CALIBRATOR_KEYS).agg(
        F.expr("sum(n) AS n_train")
    )
    calibrated = interpolate(
        forecasts, calibrators, CALIBRATOR_KEYS, "pred_home_wp", "calibrated_home_wp"
    )
    return null_safe_join(
        calibrated, broadcast_if_small(train_counts), CALIBRATOR_KEYS, "left"
    ).withColumns(
        {
            "n_train": F.expr("coalesce(n_train, 0)"),
            "calibrated_home_wp": F.coalesce("calibrated_home_wp", "pred_home_wp"),
        }
    )
