"""Stack model forecasts using weights fitted on the season's earlier weeks (Wolpert, 1992).

The stacked prediction is the mean across models plus the weighted sum of each model's deviation from that mean.
Weights are fitted by ridge regression, so without training data they are 0 and the prediction is the unweighted
mean. A model with no forecast for a game is excluded from that game's prediction.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.kernels import blending
from hashmark.operators.forecasts import floor_points
from hashmark.operators.games import with_outcome
from hashmark.toolkit.joins import broadcast_if_small, collect_summary, null_safe_join

PENALTY = 1.0

# Bounds memory use: each game row holds an array of models, and each regression needs one sum per model pair.
MAX_MODELS = 1_000

_FIT_KEYS = ("season", "week", "target")


def deviations(
    latest_forecasts: DataFrame, games: DataFrame, max_models: int = MAX_MODELS
) -> DataFrame:
    """Compute `mean_pred`, `n_models`, per-model `deviations` and the `outcome` (if known) per game and `target`.

    `latest_forecasts` must have one forecast per model and game. Points are floored at 0, and probabilities outside
    [0, 1] are ignored. Raises an error if there are more than `max_models` models.
    """
    collect_summary(latest_forecasts.select("model").distinct(), "models", max_models)
    unpivot_expr = """
        stack(
            3,
            'home', pred_home_points, home_score,
            'away', pred_away_points, away_score,
            'wp', if(pred_home_wp BETWEEN 0 AND 1, pred_home_wp, NULL), home_win
        ) AS (target, value, result)
    """
    return (
        null_safe_join(floor_points(latest_forecasts), with_outcome(games), ["game_id"])
        .selectExpr("*", unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy(
            "game_id",
            *_FIT_KEYS,
            F.expr("if(actual_margin_home IS NULL, NULL, result) AS outcome"),
        )
        .agg(
            F.expr("avg(value) AS mean_pred"),
            F.expr("sort_array(collect_list(struct(model, value))) AS said"),
        )
        .selectExpr(
            "* EXCEPT (said)",
            "bigint(size(said)) AS n_models",
            "transform(said, one -> struct(one.model AS model, one.value - mean_pred AS deviation)) AS deviations",
        )
    )


def fit_weights(game_deviations: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit each model's `weight` per season, week and target.

    Games are aggregated in one pass into weekly sums of cross-products. These sums are additive, so each week's
    regression is computed incrementally from the previous one, and a task only needs one season's sums.
    """

    def fit_group(cross_products: pa.Table) -> pa.Table:
        return blending.fit_weekly_weights(cross_products, penalty)

    cross_products = (
        game_deviations.selectExpr(
            *_FIT_KEYS,
            "outcome - mean_pred AS miss",
            "deviations",
            "inline(deviations)",
        )
        .selectExpr(
            "* EXCEPT (deviations)", "inline(deviations) AS (other, other_deviation)"
        )
        .groupBy(*_FIT_KEYS, "model", "other")
        .agg(
            F.expr("sum(if(miss IS NULL, 0, deviation * other_deviation)) AS product"),
            F.expr("sum(coalesce(deviation * miss, 0)) AS pull"),
        )
    )
    return cross_products.groupBy("season", "target").applyInArrow(
        fit_group, blending.WEIGHTS_SCHEMA
    )


def apply_weights(game_deviations: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute `stacked_pred` per game and target, clipped to its valid range, with the training set size `n_train`."""
    n_train_expr = "sum(n_scored) OVER (PARTITION BY season, target ORDER BY week) - n_scored AS n_train"
    train_sizes = (
        game_deviations.groupBy(*_FIT_KEYS)
        .agg(F.expr("count(outcome) AS n_scored"))
        .selectExpr(*_FIT_KEYS, n_train_expr)
    )
    weight_maps = weights.groupBy(*_FIT_KEYS).agg(
        F.expr("map_from_entries(collect_list(struct(model, weight))) AS weights")
    )
    term_expr = "coalesce(try_element_at(weights, one.model), 0) * one.deviation"
    blend_expr = f"greatest(aggregate(deviations, mean_pred, (total, one) -> total + {term_expr}), 0)"
    return game_deviations.join(
        broadcast_if_small(train_sizes.join(weight_maps, list(_FIT_KEYS), "left")),
        list(_FIT_KEYS),
    ).selectExpr(
        "game_id",
        "target",
        "season",
        "week",
        "n_models",
        "n_train",
        "mean_pred",
        f"least({blend_expr}, if(target = 'wp', 1, NULL)) AS stacked_pred",
    )
