"""Solve the weekly ridge regressions for one season and target from precomputed cross-product sums."""

import numpy as np
import pyarrow as pa

WEIGHTS_SCHEMA = "season int, week int, target string, model string, weight double"


def fit_weekly_weights(sums: pa.Table, penalty: float) -> pa.Table:
    """Fit each model's weight for each week, using only earlier weeks.

    Each input row holds one week's Gram matrix entry (`product`) for the pair (`model`, `other`).
    """
    models = np.unique(sums["model"].to_numpy())
    row_idx, col_idx = (
        np.searchsorted(models, sums[name].to_numpy()) for name in ("model", "other")
    )
    weeks, products, rhs_terms = (
        sums[name].to_numpy() for name in ("week", "product", "pull")
    )
    gram = penalty * np.eye(len(models))
    rhs = np.zeros(len(models))
    weights = []
    for week in (all_weeks := np.unique(weeks)):
        weights.append(np.linalg.solve(gram, rhs))
        in_week = weeks == week
        gram[row_idx[in_week], col_idx[in_week]] += products[in_week]
        rhs[row_idx[in_week & (row_idx == col_idx)]] += rhs_terms[
            in_week & (row_idx == col_idx)
        ]
    season, target = (
        pa.repeat(sums[name][0], len(all_weeks) * len(models))
        for name in ("season", "target")
    )
    columns = [
        season,
        all_weeks.repeat(len(models)),
        target,
        np.tile(models, len(all_weeks)),
        np.concatenate(weights),
    ]
    return pa.table(columns, ["season", "week", "target", "model", "weight"])
