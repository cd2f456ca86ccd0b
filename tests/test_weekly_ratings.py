"""Tests that pregame ratings are computed for every week without the cost scaling as games times weeks."""

import pandas as pd
import pytest

from hashmark.operators.pregame import rating_edges
from tests.odd_rows import game, make_play
from tests.support import make_df, measured, to_sorted_rows
from tests.test_ridge import exact_effects


def make_round_robin_plays(n_weeks, n_teams=8):
    """Return one play per week for each offense against every other team's defense."""
    matchups = [
        (offense, defense)
        for offense in range(n_teams)
        for defense in range(n_teams)
        if offense != defense
    ]
    return [
        make_play(
            0,
            week=week,
            posteam=f"T{offense}",
            defteam=f"T{defense}",
            epa=(offense * offense - defense * week) % 7 / 4,
        )
        for week in range(n_weeks)
        for offense, defense in matchups
    ]


def test_matchups_are_not_reshuffled_for_each_later_week(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plays = make_round_robin_plays(n_weeks=17)
    games = [
        game(str(week), week=week, home_team="T1", away_team="T2")
        for week in range(1, 19)
    ]
    with measured(spark) as row_counts:
        edges_df = rating_edges(
            make_df(spark, "plays", plays), make_df(spark, "schedules", games)
        )
        ratings = to_sorted_rows(edges_df, "week", "home_off_effect", "away_def_effect")
    assert len(ratings) == 18 and row_counts["shuffled"] < 40 * len(plays)
    for week, *effects in ratings:
        expected = exact_effects(pd.DataFrame(plays).query(f"week < {week}"))
        assert effects == pytest.approx(
            [expected.off_effect["T1"], expected.def_effect["T2"]], abs=1e-8
        )
