import numpy as np
import pandas as pd
import pytest

from hashmark.operators.form import with_form
from hashmark.operators.imputation import fill_with_season_means
from hashmark.operators.matchups import TEAM_FEATURES, matchups
from hashmark.operators.plays import label_plays
from hashmark.operators.pregame import matchup_edges
from hashmark.operators.redundancy import pair_correlations
from hashmark.operators.selection import (
    feature_columns,
    rank_features,
    score_correlations,
    collect_feature_names,
)
from tests.odd_rows import game, make_play
from tests.support import NAN, make_df, to_sorted_rows

WEEKS_SCHEMA = "season int, team string, week int, x double"


def make_week_plays(week, epa, n_plays=20):
    return [make_play(100 * week + n, week=week, epa=epa) for n in range(n_plays)]


def test_form_features_handle_missing_values(spark):
    values = [None, 1, 2, None, 4, None, None, None, 8, 3]
    weeks = make_df(
        spark, WEEKS_SCHEMA, [(1, "A", 2 * n, x) for n, x in enumerate(values)]
    )
    _, cumulative, rolling, ewm = zip(
        *to_sorted_rows(with_form(weeks, ["x"]), "week", "cume_x", "roll3_x", "ewm_x")
    )
    assert cumulative == pytest.approx(
        [None, None, 1, 1.5, 1.5, 7 / 3, 7 / 3, 7 / 3, 7 / 3, 3.75]
    )
    assert rolling == pytest.approx([None, None, 1, 1.5, 1.5, 3, 4, 4, None, 8])
    assert ewm == pytest.approx(
        [None, None, 1, 1.3, 1.3, 2.325316, 2.325316, 2.325316, 2.325316, 5.477335]
    )


@pytest.mark.parametrize(("alpha", "window"), [(0.3, 3), (0.05, 1), (0.95, 5)])
def test_form_features_match_pandas(spark, alpha, window):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        np.where(rng.random((40, 30)) < 0.3, NAN, rng.normal(size=(40, 30)))
    )
    rows = [
        (1, str(team), week, None if np.isnan(x) else x)
        for team in pdf
        for week, x in pdf[team].items()
    ]
    weeks = make_df(spark, WEEKS_SCHEMA, rows)
    form = (
        with_form(weeks, ["x"], rolling_weeks=window, alpha=alpha)
        .toPandas()
        .astype({"team": int})
    )
    windows = {
        "cume_x": pdf.expanding(),
        f"roll{window}_x": pdf.rolling(window, min_periods=1),
        "ewm_x": pdf.ewm(alpha=alpha, adjust=False),
    }
    for name, pandas_window in windows.items():
        actual = form.pivot(index="week", columns="team", values=name)
        np.testing.assert_allclose(actual, pandas_window.mean().shift(), atol=1e-12)


def test_matchups_schema_lists_schedule_columns_before_team_features(spark):
    columns = matchups(
        label_plays(make_df(spark, "plays", [])), make_df(spark, "schedules", [])
    ).columns
    assert len(columns) == 103
    assert columns[:6] == [
        "season",
        "week",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    ]
    assert columns[6:] == ["game_type", "game_id", *TEAM_FEATURES, "home_field"]


def test_week_below_min_plays_has_null_features_and_is_excluded_from_windows(spark):
    plays = make_df(
        spark,
        "plays",
        make_week_plays(1, 1.0)
        + make_week_plays(2, 9.0, n_plays=19)
        + make_week_plays(3, 2.0),
    )
    schedule = make_df(
        spark, "schedules", [game(str(week), week=week) for week in (1, 2, 3)]
    )
    columns = (
        "home_off_plays",
        "home_off_cume_epa_per_play",
        "away_def_roll3_epa_per_play_def",
        "away_off_plays",
    )
    assert to_sorted_rows(matchups(label_plays(plays), schedule), "week", *columns) == [
        (1, 20, None, None, None),
        (2, None, None, None, None),
        (3, 20, 1.0, 1.0, None),
    ]


def test_pregame_ratings_forward_fill_byes_and_exclude_current_week(spark):
    plays = make_df(
        spark,
        "plays",
        make_week_plays(0, 1.0) + make_week_plays(3, 2.0) + make_week_plays(18, 50.0),
    )
    schedule = make_df(
        spark, "schedules", [game(str(week), week=week) for week in (1, 3, 4, 18)]
    )
    edges = matchup_edges(label_plays(plays), schedule)
    assert to_sorted_rows(edges, "week", "home_off_epa", "home_edge", "away_edge") == [
        (1, 1.0, 2.0, None),
        (3, 1.0, 2.0, None),
        (4, 1.5, 3.0, None),
        (18, 1.5, 3.0, None),
    ]


def test_nulls_are_imputed_per_season(spark):
    games = make_df(
        spark,
        "id int, season int, x int",
        [(1, 1, 1), (2, 1, 2), (3, 1, None), (4, 2, None)],
    )
    assert to_sorted_rows(fill_with_season_means(games, ["x"]), "id", "x") == [
        (1, 1),
        (2, 2),
        (3, 1.5),
        (4, None),
    ]
    imputed_from_subset = fill_with_season_means(
        games, ["x"], learn_from=games.where("id = 1")
    )
    assert to_sorted_rows(imputed_from_subset, "id", "x") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, None),
    ]


def test_imputation_preserves_constant_column(spark):
    games = make_df(
        spark, "season int, x double", [(1, 0.1)] * 3 + [(1, None), (1, NAN)]
    )
    assert set(to_sorted_rows(fill_with_season_means(games, ["x"]), "x")) == {(0.1,)}


def test_constant_and_all_null_columns_have_no_correlations(spark):
    schema = "home_score double, away_score double, falling double, constant double, empty double"
    games = make_df(
        spark,
        schema,
        [(1, 7, 9, 0.1, None), (2, 7, 6, 0.1, None), (3, 7, 3, 0.1, None)],
    )
    assert to_sorted_rows(score_correlations(games)) == [
        ("falling", pytest.approx(1), None, pytest.approx(1))
    ]


def test_feature_columns_exclude_keys_scores_and_labels(spark):
    games = make_df(
        spark,
        "season int, home_score int, home_win int, note string, a double, b bigint",
        [],
    )
    assert feature_columns(games) == ["a", "b"]
    assert feature_columns(games, selected=["b", "home_score", "unknown", "a"]) == [
        "b",
        "a",
    ]


def test_ranking_applies_threshold_and_breaks_ties_by_name(spark):
    rows = [
        ("b", 0.5 + 1e-14),
        ("a", 0.5),
        ("c", 0.9),
        ("x_ewm_y", 0.35),
        ("weak", 0.34),
        ("none", None),
    ]
    correlations = make_df(spark, "feature string, max_corr double", rows)
    assert collect_feature_names(rank_features(correlations)) == [
        "c",
        "a",
        "b",
        "x_ewm_y",
    ]
    assert collect_feature_names(rank_features(correlations, max_features=2)) == [
        "c",
        "a",
    ]
    assert collect_feature_names(rank_features(correlations, pregame_only=True)) == [
        "x_ewm_y"
    ]
    assert (
        collect_feature_names(rank_features(correlations, min_correlation=0.95)) == []
    )


def test_pair_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(1e6, 1, (300, 4)), columns=list("abcd")).mask(
        rng.random((300, 4)) < 0.2
    )
    pdf["e"] = np.where(pdf.a.isna(), pdf.b, 0.1)
    expected = pdf.corr()
    games = make_df(
        spark, "a double, b double, c double, d double, e double", pdf.values.tolist()
    )
    pairs = to_sorted_rows(pair_correlations(games.repartition(5)))
    assert len(pairs) == 10
    for a, b, n_games, correlation in pairs:
        assert n_games == len(pdf[[a, b]].dropna())
        assert correlation == (
            None if (a, b) == ("a", "e") else pytest.approx(expected[a][b], abs=1e-8)
        )


def test_single_non_constant_feature_yields_no_pairs(spark):
    assert (
        pair_correlations(
            make_df(spark, "a double, b double", [(1, 5), (2, 5)])
        ).count()
        == 0
    )
