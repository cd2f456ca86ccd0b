import math

import numpy as np
import pandas as pd
import pytest

from hashmark.models.bivariate import (
    fit_constant_means,
    fit_regressions,
    forecast_jointly,
)
from tests.support import make_df, to_sorted_rows


def log_likelihood(scores, lambda_home, lambda_away, lambda_shared):
    def pmf(count, mean):
        return math.exp(-mean) * mean**count / math.factorial(count)

    def joint_pmf(home, away):
        shared_counts = range(min(home, away) + 1)
        return sum(
            pmf(home - k, lambda_home)
            * pmf(away - k, lambda_away)
            * pmf(k, lambda_shared)
            for k in shared_counts
        )

    return sum(math.log(joint_pmf(*score) or 1e-300) for score in scores)


def test_constant_means_maximize_log_likelihood(spark):
    home_only, away_only, shared = np.random.default_rng(14).poisson(
        [[5], [3], [4]], (3, 300)
    )
    seasons = {
        1: list(zip((home_only + shared).tolist(), (away_only + shared).tolist())),
        2: [(0, 9), (9, 0), (4, 5)],
        3: [(3, 3), (7, 7)],
        4: [(0, 0)],
        5: [(0, 6), (0, 2)],
    }
    rows = [
        (season, *score) for season, scores in seasons.items() for score in scores
    ] + [(1, None, 3), (6, -1, 3)]
    games = make_df(spark, "season int, home_score int, away_score int", rows)
    fits = {season: fit for season, *fit in to_sorted_rows(fit_constant_means(games))}
    assert fits.keys() == seasons.keys()
    assert [fits[season][3] for season in seasons] == [
        pytest.approx(4, abs=0.7),
        0,
        5,
        0,
        0,
    ]
    for season, (n_games, *means, max_loglik) in fits.items():
        scores = seasons[season]
        home, away = np.mean(scores, axis=0)
        assert (n_games, means[0] + means[2], means[1] + means[2]) == pytest.approx(
            (len(scores), home, away)
        )
        assert max_loglik == pytest.approx(log_likelihood(scores, *means))
        candidates = np.r_[
            np.linspace(0, min(home, away), 30), means[2] - 1e-4, means[2] + 1e-4
        ].clip(0, min(home, away))
        assert all(
            max_loglik >= log_likelihood(scores, home - lam, away - lam, lam) - 1e-10
            for lam in candidates
        )


def test_joint_regression_recovers_known_means_and_covariance(spark):
    rng = np.random.default_rng(15)
    columns = ["home_off_epa", "away_def_epa", "away_off_epa", "home_def_epa"]
    games = pd.DataFrame(rng.normal(0, 0.15, (8000, 4)), columns=columns).assign(
        season=1
    )
    home = 26 * np.exp(games[columns[:2]] @ [0.8, 0.4])
    away = 20 * np.exp(games[columns[2:]] @ [0.5, 0.7])
    shared = rng.poisson(6, len(games))
    games = games.assign(
        home_score=rng.poisson(home - 6) + shared,
        away_score=rng.poisson(away - 6) + shared,
        home=home,
        away=away,
    )
    regressions = fit_regressions(spark.createDataFrame(games[:7000]), ["season"])
    holdout = forecast_jointly(
        spark.createDataFrame(games[7000:]), regressions, ["season"]
    ).toPandas()

    np.testing.assert_allclose(
        holdout[["pred_home_points", "pred_away_points"]],
        holdout[["home", "away"]],
        rtol=0.03,
    )
    assert holdout.lambda_shared.mean() == pytest.approx(6, abs=0.8)
    np.testing.assert_allclose(
        holdout.prob_home + holdout.prob_tie + holdout.prob_away, 1
    )
    assert holdout.prob_home.mean() == pytest.approx(
        (holdout.home_score > holdout.away_score).mean(), abs=0.04
    )
