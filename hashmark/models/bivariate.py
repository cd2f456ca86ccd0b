"""Bivariate Poisson models, in which a shared component makes a game's two scores positively correlated."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.functions.probability import outcome_chances
from hashmark.kernels.poisson import SHARED_SCORING_SCHEMA, fit_shared_scoring
from hashmark.operators.games import HAS_RESULT, SCORE_COLUMNS
from hashmark.settings import COLD_START
from hashmark.toolkit.joins import collect_summary, create_local_df

# A side's expected points are its cold-start points times the exponential of a weighted sum of these terms: an
# intercept, its own offense and the opposing defense. Null terms are treated as 0.
TERMS = {
    "home": ("1", "home_off_epa", "away_def_epa"),
    "away": ("1", "away_off_epa", "home_def_epa"),
}

# A ridge penalty on the coefficients stabilizes the fit in the first weeks of a season.
PENALTY = 10.0

# A shared component cannot model negative correlation, and the regression weights diverge as correlation nears 1.
MAX_CORRELATION = 0.9
MAX_STEPS = 50
_SIDE_OF_TERM = np.repeat([0, 1], [len(terms) for terms in TERMS.values()])


def fit_constant_means(games: DataFrame) -> DataFrame:
    """Fit the maximum-likelihood means of the home, away and shared scoring components for each season.

    The likelihood depends only on the frequency of each final score. That aggregate has a few thousand rows per
    season regardless of the number of games.
    """
    score_counts = (
        games.filter(HAS_RESULT)
        .groupBy("season", *SCORE_COLUMNS)
        .agg(F.expr("count(*) AS n_games"))
    )
    return score_counts.groupBy("season").applyInArrow(
        fit_shared_scoring, SHARED_SCORING_SCHEMA
    )


def fit_regressions(
    training: DataFrame,
    fold_keys: Sequence[str],
    max_correlation: float = MAX_CORRELATION,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit the `coefficients` of both sides' `TERMS` and the capped score `correlation` for each fold.

    The two equations are solved jointly by Fisher scoring on the model's means and covariance (Gourieroux,
    Monfort and Trognon, 1984). Each step is one aggregation of cross products over all folds. It re-reads `training`,
    so if that expands stored games into their folds, the copies are neither materialized nor shuffled. Raises an
    error if the fit has not converged after `max_steps`.
    """
    features = sorted({term for terms in TERMS.values() for term in terms} - {"1"})
    train_df = training.selectExpr(*fold_keys, *SCORE_COLUMNS, *features)
    fit_schema = StructType.fromDDL(
        "n_train bigint, coefficients array<double>, correlation double"
    )
    schema = StructType([*(train_df.schema[key] for key in fold_keys), *fit_schema])
    coefficients, fits = {}, []
    for _ in range(max_steps):
        fits_df = F.broadcast(create_local_df(train_df.sparkSession, fits, schema))
        fold_stats = collect_summary(
            _cross_products(_with_means(train_df, fits_df, fold_keys), fold_keys),
            "folds",
        )
        fits, largest_step = [], 0.0
        for *key, n_train, products in fold_stats:
            previous = coefficients.get(tuple(key), np.zeros(len(_SIDE_OF_TERM)))
            step, correlation = _fisher_scoring_step(
                products, previous, max_correlation
            )
            coefficients[tuple(key)] = previous + step
            fits.append((*key, n_train, (previous + step).tolist(), correlation))
            largest_step = max(largest_step, np.abs(step).max())
        if largest_step < 1e-4:
            return F.broadcast(create_local_df(train_df.sparkSession, fits, schema))
    raise ArithmeticError(
        f"The joint score regression did not settle in {max_steps} steps."
    )


def forecast_jointly(
    games: DataFrame,
    regressions: DataFrame,
    on: Sequence[str],
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Add both sides' expected points, their shared component and the home, tie and away probabilities.

    The shared component cancels out of the margin, so the same expected points give a stronger favourite than two
    independent models would. Games with no matching regression get the cold-start points and zero correlation.
    """
    scale = "sqrt(pred_home_points * pred_away_points)"
    lambda_shared = f"least(coalesce(correlation, 0) * {scale}, {max_correlation} * least(pred_home_points, pred_away_points))"
    probabilities = outcome_chances(
        F.expr("pred_home_points - lambda_shared"),
        F.expr("pred_away_points - lambda_shared"),
    )
    return (
        _with_means(games, regressions, on)
        .selectExpr("*", f"{lambda_shared} AS lambda_shared")
        .withColumn("chances", probabilities)
        .selectExpr(
            *games.columns,
            "coalesce(n_train, 0) AS n_train",
            "pred_home_points",
            "pred_away_points",
            "lambda_shared",
            f"lambda_shared / {scale} AS score_correlation",
            "chances.home AS prob_home",
            "chances.tie AS prob_tie",
            "chances.away AS prob_away",
        )
    )


def _with_means(
    games: DataFrame, regressions: DataFrame, on: Sequence[str]
) -> DataFrame:
    weighted_terms = {side: [] for side in TERMS}
    for k, (side, term) in enumerate(
        (side, term) for side in TERMS for term in TERMS[side]
    ):
        weighted_terms[side].append(f"coalesce(coefficients[{k}] * {term}, 0)")
    means = {
        f"pred_{side}_points": F.expr(
            f"{COLD_START[f'pred_{side}_points']}d * exp({' + '.join(weighted_terms[side])})"
        )
        for side in TERMS
    }
    return games.join(regressions, list(on), "left").withColumns(means)


def _cross_products(df: DataFrame, fold_keys: Sequence[str]) -> DataFrame:
    """Compute, per fold, the upper triangle of the Gram matrix of the weighted terms and both Pearson residuals."""
    columns = [
        *(
            f"sqrt(pred_{side}_points) * coalesce({term}, 0)"
            for side, terms in TERMS.items()
            for term in terms
        ),
        *(
            f"({side}_score - pred_{side}_points) / sqrt(pred_{side}_points)"
            for side in TERMS
        ),
    ]
    sums = ", ".join(
        f"sum(z{i} * z{j})" for i, j in zip(*np.triu_indices(len(columns)))
    )
    return (
        df.selectExpr(
            *fold_keys, *(f"{column} AS z{k}" for k, column in enumerate(columns))
        )
        .groupBy(*fold_keys)
        .agg(F.expr("count(*) AS n_train"), F.expr(f"array({sums}) AS products"))
    )


def _fisher_scoring_step(
    products: list[float], coefficients: np.ndarray, max_correlation: float
) -> tuple[np.ndarray, float]:
    n_terms = len(coefficients)
    gram = np.zeros((n_terms + 2, n_terms + 2))
    gram[np.triu_indices(n_terms + 2)] = products
    gram += np.triu(gram, 1).T
    correlation = float(
        np.clip(
            gram[-2, -1] / max(np.sqrt(gram[-2, -2] * gram[-1, -1]), 1e-12),
            0,
            max_correlation,
        )
    )

    precision = np.linalg.inv([[1, correlation], [correlation, 1]])[_SIDE_OF_TERM]
    information = gram[:n_terms, :n_terms] * precision[
        :, _SIDE_OF_TERM
    ] + PENALTY * np.eye(n_terms)
    score = (gram[:n_terms, n_terms:] * precision).sum(axis=1) - PENALTY * coefficients
    step = np.linalg.solve(information, score)
    return step / max(1, np.abs(step).max()), correlation
