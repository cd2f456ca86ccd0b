"""Edge-case rows to append to the sample tables. All values, including the malformed text, are synthetic test data."""

from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from hashmark.odds.methods import METHODS
from hashmark.odds.requests import CATEGORIES
from tests.support import NAN, TABLES, make_arrow_table, append_file

NOON = datetime(2021, 10, 3, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)


def make_play(play_id: int, **overrides) -> dict:
    """Build a default first-down pass play, with optional field overrides."""
    defaults = {
        "game_id": "odd",
        "season": 2021,
        "week": 3,
        "posteam": "AAA",
        "defteam": "BBB",
        "loaded_at": NOON,
    }
    snap = {
        "down": 1,
        "ydstogo": 10,
        "yardline_100": 50,
        "play_type": "pass",
        "pass": 1,
        "epa": 0.25,
        "xpass": 0.5,
    }
    return {"play_id": play_id} | defaults | snap | overrides


def game(game_id: str, **overrides) -> dict:
    defaults = {
        "season": 2021,
        "week": 3,
        "game_type": "REG",
        "home_team": "AAA",
        "away_team": "BBB",
        "kickoff": NOON,
    }
    return (
        {"game_id": game_id}
        | defaults
        | {"home_score": 24, "away_score": 17}
        | overrides
    )


def make_forecast(forecast_id: int, **overrides) -> dict:
    defaults = {"model": "poisson", "game_id": "odd", "issued_at": NOON - HOUR}
    predictions = {
        "pred_home_points": 24.5,
        "pred_away_points": 20.25,
        "pred_home_wp": 0.625,
    }
    return {"forecast_id": forecast_id} | defaults | predictions | overrides


def make_correction(
    correction_id: int,
    play_id: int,
    hours: int = 1,
    withdrawn: bool = False,
    **overrides,
) -> dict:
    corrected_play = make_play(play_id, loaded_at=NOON + hours * HOUR, **overrides)
    return {"correction_id": correction_id, "withdrawn": withdrawn} | corrected_play


def _plays() -> list[dict]:
    team_weeks = [
        {},
        {"week": 4, "epa": NAN},
        {"week": 6, "pass": 2, "rush": 1, "epa": -0.5},
        {"week": 7, "pass": NAN, "xpass": None, "down": None},
        {"week": None},
        {"season": None},
        {"season": 0, "week": 0},
        {"posteam": None, "defteam": None},
        {"posteam": "", "defteam": "aaa "},
        {
            "posteam": "CCC",
            "defteam": "CCC",
            "ydstogo": NAN,
            "yardline_100": -3.5,
            "down": 9,
            "xpass": NAN,
        },
        {
            "posteam": "DDD",
            "season_type": "reg",
            "play_type": "PUNT",
            "interception": 1,
            "fumble_lost": 1,
        },
    ]
    plays = [
        make_play(100 * group + n, **overrides)
        for group, overrides in enumerate(team_weeks)
        for n in range(20)
    ]
    below_threshold_plays = [make_play(5000 + n, week=5) for n in range(19)]
    return [*plays, *below_threshold_plays, *[plays[0]] * 50]


def _make_schedules() -> list[dict]:
    return [
        game("odd", stadium=' Añejo "Old", Bowl\nNorth '),
        game("odd twin", stadium="", home_score=17),
        game(
            "ODD",
            week=5,
            game_type=None,
            away_score=None,
            kickoff=None,
            stadium="back\\slash\r\n#1",
        ),
        game("", week=7, home_team="", away_team="AAA"),
        game("odd self", home_team="CCC", away_team="CCC"),
        game("odd type", game_type="REG "),
        game("odd future", season=2031, home_score=None, away_score=None),
    ]


def _make_forecasts() -> list[dict]:
    probabilities = (0, 0.1, 0.3, 0.32, 0.5, 0.7, 1, 1.1, -0.2, NAN, None)
    rows = [
        make_forecast(n, pred_home_wp=value) for n, value in enumerate(probabilities)
    ]
    return [
        *rows,
        *[rows[3]] * 20,
        make_forecast(20, issued_at=None, pred_home_points=3000, pred_away_points=2950),
        make_forecast(21, issued_at=NOON, pred_home_points=-4, pred_away_points=0),
        make_forecast(22, game_id="ODD", pred_home_points=NAN),
        make_forecast(23, game_id="odd twin", model='a/b=c %41,"é"'),
        make_forecast(24, game_id="", model="", pred_home_wp=None),
        make_forecast(25, game_id="unknown"),
    ]


def _make_markets() -> list[tuple]:
    prob_lists = [[0.4], [0.5, 0.5], [0.3, 0.3], [0.9, 0.9, 0.9], [1e-9, 0.999]]
    prob_lists += [[0.5, invalid_prob] for invalid_prob in (None, NAN, 1, -0.5)]
    return [
        (market, 2 * idx, prob)
        for market, probs in enumerate(prob_lists)
        for idx, prob in enumerate(probs)
    ]


def _make_odds_requests() -> list[tuple]:
    prob_lists = ([0.53], [0.51, 0.28, 0.23])
    param_sets = [
        *product(
            prob_lists, CATEGORIES, METHODS, (0, 0.07, 3), (None, 0.02), (True, False)
        ),
        *(
            (probs, None, None, None, None, None)
            for probs in (None, [], [None], [0.5, NAN], [0.5, -0.5])
        ),
        *(
            ([0.6, 0.4], "dec", "shin", m, g, None)
            for m, g in ((NAN, 0), (-1, 0), (0.1, 1), (0.1, NAN), (0.01, 0.5))
        ),
        ([0.2, 0.2], "US", "power", 0.1, 0, True),
        ([0.2, 0.2], "us", "Power", 0.1, 0, True),
        ([0.2, 0.2], "us", "power", 0.1, 0, True),
    ]
    requests = [(n, NOON, *params) for n, params in enumerate(param_sets)]
    return requests + requests[::7]


def _make_play_corrections() -> list[dict]:
    return [
        make_correction(1, 0, epa=3),
        make_correction(1, 0, epa=3),
        make_correction(3, 1, hours=1, withdrawn=True),
        make_correction(2, 1, hours=2, posteam=None, epa=NAN),
        make_correction(4, 2),
        make_correction(5, 2, withdrawn=True),
        make_correction(6, 9001, week=19),
        make_correction(7, 9002, withdrawn=True),
        *(make_correction(10 + n, 5000 + n, week=6) for n in range(19)),
    ]


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy the sample tables, appending a file of edge-case rows to each table that has them defined."""
    edge_case_rows = {
        "plays": _plays(),
        "schedules": _make_schedules(),
        "forecasts": _make_forecasts(),
        "markets": _make_markets(),
        "odds_requests": _make_odds_requests(),
        "play_corrections": _make_play_corrections(),
    }
    for name in TABLES:
        append_file(target_dir, name, pq.read_table(f"{source_dir}/{name}.parquet"))
        if name in edge_case_rows:
            append_file(target_dir, name, make_arrow_table(name, edge_case_rows[name]))
