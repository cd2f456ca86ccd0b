"""Tests that check job output on small input tables against hand-calculated results."""

import math

import pytest

from hashmark.queries import forecasts, games, odds, plays, teams
from tests.odd_rows import HOUR, NOON, make_forecast, game, make_play
from tests.support import NAN, make_arrow_table, append_file, to_sorted_rows

# Probability that two independent Poisson counts with mean 1 are equal: exp(-2) * sum(1 / (k!)^2).
TIE_PROBABILITY = math.exp(-2) * sum(1 / math.factorial(k) ** 2 for k in range(20))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for table_name, rows in tables.items():
            append_file(tmp_path, table_name, make_arrow_table(table_name, rows))
        return job(spark, str(tmp_path))

    return run_job


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def make_three_team_plays():
    """Return plays for teams A, B and C.

    In week 1, A has EPA 1 and 3 against B, and C has EPA -1 against B and 5 against A. In week 2, A plays C.
    """
    specs = [
        (1, "A", "B", 1),
        (1, "A", "B", 3),
        (1, "C", "B", -1),
        (1, "C", "A", 5),
        (2, "A", "C", 100),
    ]
    return [
        make_play(i, week=week, posteam=team, defteam=opponent, epa=epa)
        for i, (week, team, opponent, epa) in enumerate(specs)
    ]


def test_opponent_adjusted_epa(run):
    adjusted_df = run(teams.opponent_adjusted_epa, plays=make_three_team_plays()).drop(
        "season"
    )
    assert to_sorted_rows(adjusted_df) == [
        *((1, team, *[None] * 7) for team in "ABC"),
        (2, "A", 2, 2, 5, 1, 2, 3, 5),
        (2, "C", 2, 2, None, 3, None, 1, None),
    ]


def test_pass_rush_adjusted_epa(run):
    rushes = [
        make_play(10 + week, week=week, posteam="A", defteam="B", epa=7, rush=1)
        | {"pass": 0}
        for week in (1, 2)
    ]
    adjusted_df = run(
        teams.pass_rush_adjusted_epa, plays=make_three_team_plays() + rushes
    ).filter("team = 'A' AND week = 2")
    assert to_sorted_rows(adjusted_df, "play_kind", "off_epa", "adj_off_epa") == [
        ("pass", 2, 3),
        ("rush", 7, 7),
    ]


def test_schedule_adjusted_rates(run):
    play_rows = make_three_team_plays()
    play_rows[0] |= {"pass": 0, "fumble_lost": 1}
    play_rows[3] |= {"down": 4, "xpass": None, "interception": 2}
    adjusted_df = run(teams.schedule_adjusted_rates, plays=play_rows).filter(
        "team = 'A' AND week = 2"
    )
    assert to_sorted_rows(
        adjusted_df,
        "metric",
        "league_rate",
        "off_rate",
        "def_rate",
        "opp_def_rate",
        "adj_off_rate",
    ) == approx_rows(
        ("proe", 1 / 6, 0, None, 1 / 6, 0),
        ("rroe", -1 / 6, 0, None, -1 / 6, 0),
        ("turnover", 1 / 4, 1 / 2, 0, 1 / 3, 5 / 12),
    )


def test_team_rest_days(run):
    schedules = [
        game("friendly", game_type="PRE", kickoff=NOON - 36 * HOUR, away_team="CCC"),
        game("last season", season=2020, kickoff=NOON - HOUR),
        game("a"),
        game("b", home_team="CCC", away_team="AAA"),
        game("c", week=1, kickoff=NOON + 6 * HOUR),
        game("d", kickoff=None),
    ]
    rest_days_df = (
        run(games.team_rest_days, schedules=schedules)
        .filter("season = 2021")
        .drop("season", "week")
    )
    assert to_sorted_rows(rest_days_df) == [
        ("a", 1.5, None, None),
        ("b", 1.5, 1.5, 0),
        ("c", 0.25, 0.25, 0),
        ("d", *[None] * 3),
    ]


def test_turnover_rates(run):
    play_rows = [
        make_play(1, interception=1, fumble_lost=1),
        make_play(2, interception=2),
        make_play(3),
        make_play(4, defteam=None),
    ]
    rates_df = run(teams.turnover_rates, plays=play_rows).drop("season", "week")
    assert to_sorted_rows(rates_df) == [
        ("AAA", 4, 1, 0, 0, -1, 0.25, 0),
        ("BBB", 0, 0, 3, 1, 1, 0, 1 / 3),
    ]


def test_situational_efficiency(run):
    play_rows = [
        make_play(1, epa=1),
        make_play(2, epa=NAN),
        make_play(3, epa=4, posteam="B"),
        make_play(4, epa=None, posteam="C"),
    ]
    efficiency_df = run(
        teams.situational_efficiency,
        plays=[*play_rows, make_play(5, epa=9, penalty=1), make_play(6, down=None)],
    )
    assert to_sorted_rows(
        efficiency_df, "team", "plays", "mean_epa", "league_epa", "epa_over_league"
    ) == [
        ("AAA", 2, 1, 2.5, -1.5),
        ("B", 1, 4, 2.5, 1.5),
        ("C", 1, None, 2.5, None),
    ]


def test_valid_play_team_weeks(run):
    passes = [make_play(i, epa=1) for i in range(15)]
    rushes = [
        make_play(i, epa=-1, rush=1, defteam="CCC") | {"pass": 0} for i in range(15, 20)
    ]
    team_weeks_df = run(
        teams.valid_play_team_weeks,
        plays=[*passes, *passes, *rushes, make_play(20, epa=9, qb_kneel=1)],
    )
    assert to_sorted_rows(team_weeks_df) == [
        ("offense", 2021, 3, "AAA", 20, 0.5, 15, 5, 1, -1, 0.75)
    ]


def test_schedule_play_coverage(run):
    schedules = [
        game("full"),
        game("short"),
        game("lost"),
        game("future", away_score=None),
    ]
    play_rows = [
        make_play(i, game_id="full", posteam=("AAA", "BBB")[i % 2]) for i in range(40)
    ]
    play_rows += [make_play(50, game_id="short")] * 20 + [
        make_play(51, game_id="short", week=4),
        make_play(60, game_id="stray"),
    ]
    assert to_sorted_rows(
        run(plays.schedule_play_coverage, plays=play_rows, schedules=schedules)
    ) == [
        ("full", "ok", 40, 40, 20, 20),
        ("future", "unplayed", 0, 0, 0, 0),
        ("lost", "missing_plays", 0, 0, 0, 0),
        ("short", "thin", 21, 2, 20, 0),
        ("stray", "unscheduled", 1, 1, 0, 0),
    ]


def test_prior_season_training_sets(run):
    schedules = [
        game("won", season=2020),
        game("tied", home_score=17),
        game("off", home_score=None),
        game("x", week=4),
    ]
    assert to_sorted_rows(
        run(games.prior_season_training_sets, schedules=schedules).filter(
            "season = 2021"
        )
    ) == [
        (2021, 3, False, 2, 0, 0, 24.5, 22, 0.53),
        (2021, 3, True, 2, 1, 1, 24, 17, 1),
        (2021, 4, False, 1, 2, 1, 17, 17, 0),
        (2021, 4, True, 1, 3, 2, 20.5, 17, 0.5),
    ]


def test_paired_model_gap(run):
    def make_margin_forecast(forecast_id, model, margin, wp, **overrides):
        return make_forecast(
            forecast_id,
            model=model,
            pred_home_points=margin,
            pred_away_points=0,
            pred_home_wp=wp,
            **overrides
        )

    # The home team wins by 7, so the primary model has margin errors of 2 and 4 and Brier scores of 0.25 and 0.
    forecast_rows = [
        make_margin_forecast(1, "poisson", 5, 0.5),
        make_margin_forecast(2, "poisson", 11, 1),
        make_margin_forecast(3, "a", 6, 0.8),
        make_margin_forecast(4, "b", None, 0),
    ]
    gaps_df = run(
        forecasts.paired_model_gap,
        forecasts=[
            *forecast_rows,
            make_margin_forecast(5, "a", 50, 0, game_id="alone"),
        ],
        schedules=[game("odd"), game("alone")],
    )
    assert to_sorted_rows(gaps_df) == approx_rows(
        ("a", 3, 1, 1 - 3, 1, 0.04 - 0.125), ("b", 3, 0, None, 1, 1 - 0.125)
    )


def test_ensemble_forecasts(run):
    forecast_rows = [
        make_forecast(9, issued_at=None, pred_home_points=99),
        make_forecast(1, pred_home_points=50),
        make_forecast(2, pred_home_points=30, pred_away_points=NAN, pred_home_wp=0.7),
        *[
            make_forecast(
                3,
                model="other",
                pred_home_points=-4,
                pred_away_points=10,
                pred_home_wp=55,
            )
        ]
        * 2,
    ]
    assert to_sorted_rows(
        run(forecasts.ensemble_forecasts, forecasts=forecast_rows)
    ) == [("odd", 2, 15, 10, 5, 0.7)]


def test_skellam_vs_direct_wp(run):
    even_forecast = make_forecast(
        1, pred_home_points=20, pred_away_points=20, pred_home_wp=0.9
    )
    blowout_forecast = make_forecast(
        2, pred_home_points=700, pred_away_points=-1, pred_home_wp=0.8
    )
    forecast_rows = [
        even_forecast,
        blowout_forecast,
        make_forecast(3, pred_home_wp=1.5),
    ]
    comparison_df = run(
        forecasts.skellam_vs_direct_wp, forecasts=forecast_rows, schedules=[game("odd")]
    )
    assert to_sorted_rows(comparison_df) == approx_rows(
        ("poisson", 2021, 2, (0.01 + 0.04) / 2, 0.25 / 2, (0.4 + 0.2) / 2)
    )


def test_odds_method_comparison(run):
    markets = [
        (1, 0, 0.5),
        (1, 1, 0.5),
        (2, 0, 0.75),
        (2, 1, 0.25),
        (3, 0, 0.1),
        (3, 1, 0.1),
    ]
    comparison_df = run(odds.odds_method_comparison, markets=markets)
    even_odds_df = comparison_df.filter("bin_idx = 4")
    assert to_sorted_rows(
        even_odds_df, "n_outcomes", "mean_prob", "mean_added_prob"
    ) == approx_rows(*[(2, 0.5, 0.025)] * 7)
    uneven_odds_df = comparison_df.filter(
        "bin_idx != 4 AND odds_method IN ('additive', 'basic')"
    )
    assert to_sorted_rows(
        uneven_odds_df, "odds_method", "bin_idx", "mean_added_prob"
    ) == approx_rows(
        ("additive", 2, 0.025),
        ("additive", 7, 0.025),
        ("basic", 2, 0.0125),
        ("basic", 7, 0.0375),
    )


def test_forecast_moneylines(run):
    moneylines_df = run(
        odds.forecast_moneylines,
        forecasts=[make_forecast(1, pred_home_wp=0.8)] * 2
        + [make_forecast(2, pred_home_wp=1)],
    )
    odds_rows = to_sorted_rows(moneylines_df, "side", "decimal_odds", "american")
    assert odds_rows == approx_rows(("away", 1 / 0.21, 376), ("home", 1 / 0.84, -525))


def test_forecast_three_way_prices(run):
    forecast_rows = [
        make_forecast(1, pred_home_points=1, pred_away_points=1),
        make_forecast(2, pred_home_points=700, pred_away_points=0),
    ]
    prices_df = run(
        odds.forecast_three_way_prices,
        forecasts=[*forecast_rows, make_forecast(3, pred_away_points=NAN)],
    )
    win_prob = (1 - TIE_PROBABILITY) / 2
    assert to_sorted_rows(
        prices_df, "forecast_id", "outcome", "prob", "decimal_odds"
    ) == approx_rows(
        (1, "away", win_prob, 1 / (1.05 * win_prob)),
        (1, "home", win_prob, 1 / (1.05 * win_prob)),
        (1, "tie", TIE_PROBABILITY, 1 / (1.05 * TIE_PROBABILITY)),
        (2, "away", 0, None),
        (2, "home", 1, 1 / 1.05),
        (2, "tie", 0, None),
    )
