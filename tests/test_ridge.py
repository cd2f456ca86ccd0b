import numpy as np
import pandas as pd
import pytest

from hashmark.operators.ridge import season_effects, fit_team_effects, weekly_effects
from hashmark.queries.teams import ridge_team_effects
from tests.odd_rows import make_play
from tests.support import NAN, make_df


def exact_effects(plays: pd.DataFrame, penalty: float = 100) -> pd.DataFrame:
    """Solve the ridge regression in closed form, using a design matrix with one row per play."""
    teams = sorted({*plays.posteam, *plays.defteam})
    design = np.hstack(
        [plays[[side]].to_numpy() == teams for side in ("posteam", "defteam")]
    ).astype(float)
    weights = plays.get("plays", pd.Series(1, plays.index)).to_numpy()
    league_epa = np.average(plays.epa, weights=weights)
    weighted = design.T * weights
    effects = np.linalg.solve(
        weighted @ design + penalty * np.eye(2 * len(teams)),
        weighted @ (plays.epa - league_epa),
    )
    values = np.r_[weighted.sum(axis=1), effects].reshape(4, -1).T
    return pd.DataFrame(
        values, teams, ["off_plays", "def_plays", "off_effect", "def_effect"]
    ).assign(league_epa=league_epa)


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame):
    actual = actual.set_index("team").sort_index()
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual[expected.columns], expected, rtol=0, atol=1e-7)


def filter_valid_plays(plays: pd.DataFrame) -> pd.DataFrame:
    return plays.dropna(subset=["season", "week", "posteam", "defteam", "epa"])


def test_season_effects_minimize_ridge_loss(spark, medium_dir):
    effects = ridge_team_effects(spark, medium_dir).toPandas()
    plays_by_season = filter_valid_plays(
        pd.read_parquet(f"{medium_dir}/plays.parquet")
    ).groupby("season")
    assert set(effects.season) == set(plays_by_season.groups)
    for season, plays in plays_by_season:
        assert_close(effects[effects.season == season], exact_effects(plays))


def test_weekly_effects_use_only_prior_weeks(spark):
    rng = np.random.default_rng(3)
    teams = ["A", "a", "", "B", "C", None]
    rows = [
        make_play(
            i,
            week=int(rng.choice([0, 2, 3, 7])),
            posteam=teams[i % 6],
            defteam=rng.choice(teams[2:]),
            epa=epa,
        )
        for i, epa in enumerate([*rng.normal(size=400), NAN, None])
    ]
    rows += [rows[0]] * 30 + [
        make_play(999, week=7, posteam="late"),
        make_play(998, week=None),
    ]
    effects = weekly_effects(make_df(spark, "plays", rows), penalty=5).toPandas()
    plays = filter_valid_plays(pd.DataFrame(rows))
    assert set(effects.week) == {2, 3, 7}
    for week, week_effects in effects.groupby("week"):
        assert_close(week_effects, exact_effects(plays[plays.week < week], penalty=5))


def test_fit_handles_play_counts_skewed_to_one_matchup(spark):
    rng = np.random.default_rng(4)
    pairs = [(f"T{a}", f"T{b}", 35) for a, b in rng.integers(0, 12, (80, 2))] + [
        ("T0", "T1", 10**8)
    ]
    matchups = pd.DataFrame(pairs, columns=["posteam", "defteam", "plays"]).assign(
        season=1, epa=rng.normal(size=81)
    )
    effects_df = fit_team_effects(
        spark.createDataFrame(matchups.assign(total_epa=matchups.plays * matchups.epa)),
        ["season"],
    )
    assert_close(effects_df.toPandas(), exact_effects(matchups))


def test_penalty_must_be_positive(spark):
    with pytest.raises(ValueError, match="penalty"):
        season_effects(make_df(spark, "plays", [make_play(1)]), penalty=0)
