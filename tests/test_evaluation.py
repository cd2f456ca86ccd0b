import math

import numpy as np
import pytest
from hashmark.operators.bootstrap import bootstrap_mean_intervals
from hashmark.queries import forecasts, forecasts_sql
from tests.support import assert_same_rows, make_df, to_sorted_rows, run_sql

SCORED_SCHEMA = """
    model string, home_score int, away_score int, pred_home_points double, pred_away_points double, pred_home_wp double
"""


@pytest.fixture
def opening_week(spark):
    scores = [(11, 17), (23, 27), (30, 38), (34, 2), (35, 36)]
    return make_df(
        spark, SCORED_SCHEMA, [("m", *score, 24.5, 22.0, 0.53) for score in scores]
    )


def test_bootstrap_intervals_match_normal_approximation(spark):
    rng = np.random.default_rng(5)
    groups = {
        "smooth": rng.random(900),
        "copies": np.r_[np.ones(300), rng.random(600)],
        None: rng.random(200),
    }
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, xs in groups.items() for x in [*xs, None]],
    )
    intervals = bootstrap_mean_intervals(df, ["name"], "x", values_per_shard=100)
    assert len(to_sorted_rows(intervals)) == len(groups)
    for name, n, mean, low, high in to_sorted_rows(intervals):
        std_error = groups[name].std(ddof=1) / math.sqrt(n)
        assert (n, mean) == (len(groups[name]), pytest.approx(groups[name].mean()))
        assert (low, high) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.5 * std_error
        )
    assert_same_rows(
        bootstrap_mean_intervals(
            df.repartition(3), ["name"], "x", values_per_shard=100
        ),
        intervals,
    )


def test_single_value_yields_zero_width_interval(spark):
    intervals = bootstrap_mean_intervals(
        make_df(spark, "name string, x double", [("one", 0.3)]), ["name"], "x"
    )
    assert to_sorted_rows(intervals, "ci_low", "ci_high") == [pytest.approx((0.3, 0.3))]


def test_empty_resample_is_redrawn(spark):
    df = make_df(spark, "name int, x double", [(name, 0.3) for name in range(40)])
    assert (
        to_sorted_rows(
            bootstrap_mean_intervals(df, ["name"], "x", n_resamples=1), "ci_low"
        )
        == [(pytest.approx(0.3),)] * 40
    )


def test_brier_intervals_contain_season_scores(spark, medium_dir):
    seasons = (
        run_sql(forecasts_sql.EVALUATE_SEASONS, medium_dir)
        .to_pandas()
        .dropna(subset="brier_score_loss_home_wp")
    )
    intervals = forecasts.bootstrap_brier_intervals(spark, medium_dir).toPandas()
    joined = intervals.merge(seasons, "outer", ["model", "season"])
    np.testing.assert_allclose(joined.brier, joined.brier_score_loss_home_wp)
    assert joined.eval("0 <= ci_low < brier < ci_high <= 1").all()
