from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from hashmark.odds import solver
from hashmark.odds.fractional import with_fraction
from hashmark.odds.markets import (
    quote_fair_odds,
    price_markets,
    require_priced,
    with_all_formats,
)
from hashmark.odds.requests import price_requests
from tests.odd_rows import NOON
from tests.support import assert_same_rows, make_df, to_sorted_rows


def make_markets_df(spark, *market_probs):
    rows = [
        (market_id, idx, prob)
        for market_id, probs in enumerate(market_probs)
        for idx, prob in enumerate(probs)
    ]
    return make_df(spark, "markets", rows)


@pytest.mark.parametrize(
    ("method", "odds", "reported"),
    [
        ("basic", [1.904762, 3.174603, 4.761905], {}),
        (
            "wpo",
            [1.935484, 3.157895, 4.615385],
            {"specific_margin": [0.033333, 0.055556, 0.083333]},
        ),
        ("additive", [1.935484, 3.157895, 4.615385], {}),
        ("odds_ratio", [1.923351, 3.154485, 4.693403], {"odds_ratio": 1.083012}),
        ("power", [1.935571, 3.149036, 4.633938], {"exponent": 0.952759}),
        ("shin", [1.927758, 3.161735, 4.651584], {"z_value": 0.025099}),
        ("balanced_book", [1.951220, 3.149606, 4.545455], {"z_value": 0.025}),
    ],
)
def test_prices_match_reference_values_and_target_overround(
    spark, method, odds, reported
):
    rng = np.random.default_rng(7)
    random_markets = [rng.dirichlet(np.full(size, 0.8)) for size in (2, 3, 5, 40, 1200)]
    prices = price_markets(
        make_markets_df(spark, [0.5, 0.3, 0.2], *random_markets), method
    ).toPandas()
    reference_market = prices[prices.market_id == 0].sort_values("outcome_idx")
    for column, expected in {"decimal_odds": odds, **reported}.items():
        np.testing.assert_allclose(reference_market[column], expected, atol=1e-6)
    np.testing.assert_allclose(
        (1 / prices.decimal_odds).groupby(prices.market_id).sum(), 1.05, rtol=1e-12
    )


def test_market_without_root_in_range_is_unsolvable(spark):
    prices_df = price_markets(
        make_markets_df(spark, [0.4], [0.999, 0.001], [0.6, 0.4]), "odds_ratio"
    )
    assert to_sorted_rows(
        prices_df.where("decimal_odds IS NULL"), "market_id", "status"
    ) == [
        (0, "unsolvable"),
        (1, "unsolvable"),
        (1, "unsolvable"),
    ]


@pytest.mark.parametrize("max_listed", [10, 1], ids=["in one row", "across tasks"])
def test_market_is_not_priced_when_solver_does_not_converge(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(solver, "MAX_STEPS", 2)
    prices_df = price_markets(
        make_markets_df(spark, [0.6, 0.4]), "odds_ratio", max_listed=max_listed
    )
    assert (
        to_sorted_rows(prices_df, "status", "decimal_odds")
        == [("unsolvable", None)] * 2
    )


def test_extremely_long_odds_convert_to_fraction(spark):
    quotes_df = quote_fair_odds(make_markets_df(spark, [1e-20, 0.5], [None]))
    assert to_sorted_rows(quotes_df, "status", "fraction") == [
        ("bad_prob", None),
        ("ok", "1/1"),
        ("ok", f"{10**20}/1"),
    ]


def test_require_priced_raises_on_unpriced_market(spark):
    assert (
        require_priced(
            price_markets(make_markets_df(spark, [0.6, 0.4]), "basic")
        ).count()
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="market_id 1 is low_sum"):
        require_priced(
            price_markets(make_markets_df(spark, [0.6, 0.4], [0.2, 0.2]), "basic")
        ).count()


@pytest.mark.parametrize("method", ["wpo", "odds_ratio", "power", "shin"])
def test_distributed_pricing_matches_single_row_pricing(spark, method):
    rng = np.random.default_rng(8)
    skewed = [0.99999, *[1e-7] * 20]
    markets_df = make_markets_df(
        spark,
        [0.6, 0.4],
        rng.dirichlet(np.ones(3000)),
        skewed,
        [0.01] * 30,
        [*[0.1] * 30, None],
    )
    distributed_df = price_markets(markets_df, method, gross_margin=0.01, max_listed=10)
    assert_same_rows(
        distributed_df, price_markets(markets_df, method, gross_margin=0.01)
    )


def test_fractional_odds_match_limit_denominator(spark):
    rng = np.random.default_rng(9)
    odds = [
        *rng.uniform(0, 3, 30_000),
        *rng.lognormal(2, 3, 2_000),
        1,
        2,
        1.004,
        1.996,
        1 - 1e-17,
        1 / 1.05,
    ]
    for value, fraction in to_sorted_rows(
        with_fraction(make_df(spark, "d double", zip(odds)), "d")
    ):
        assert fraction == "{}/{}".format(
            *Fraction(value - 1).limit_denominator(100).as_integer_ratio()
        )


def test_american_odds_change_sign_at_evens_and_round_half_to_even(spark):
    prices_df = make_df(spark, "decimal_odds double", zip([None, 1, 1.5, 2, 3.125]))
    assert to_sorted_rows(with_all_formats(prices_df)) == [
        (None, None, None),
        (1, None, "0/1"),
        (1.5, -200, "1/2"),
        (2, 100, "1/1"),
        (3.125, 212, "17/8"),
    ]


def test_naive_quotes_in_every_category(spark):
    requests = [
        (i, NOON, [0.53], category)
        for i, category in enumerate([None, "dec", "frac", "all"])
    ]
    assert to_sorted_rows(
        price_requests(make_df(spark, "odds_requests", requests))
    ) == [
        (0, 0, "ok", -113, None, None, None, None),
        (1, 0, "ok", None, 1.89, None, None, None),
        (2, 0, "ok", None, None, "47/53", None, None),
        (3, 0, "ok", pytest.approx(-112.765957), 1.89, "89/100", 0.53, None),
    ]


def test_extreme_requests_do_not_fail_the_batch(spark):
    edge_cases = [
        ([5e-324, 0.5], 0.6),
        ([1e-300], 0.0),
        ([1 - 1e-16, 1e-200], 0.05),
        ([0.5, 0.5], 1e300),
        ([5e-324], 1),
    ]
    methods = (
        "naive",
        "basic",
        "wpo",
        "odds_ratio",
        "power",
        "additive",
        "shin",
        "balanced_book",
    )
    cases = [
        (p, "all", method, m, 0, scaled)
        for p, m in edge_cases
        for method in methods
        for scaled in (True, False)
    ]
    requests = [(i, NOON, *case) for i, case in enumerate([([0.5, 0.5], "us"), *cases])]
    responses = to_sorted_rows(
        price_requests(make_df(spark, "odds_requests", requests))
    )
    assert {response[0] for response in responses} == set(range(len(requests)))
    assert responses[0][:4] == (0, 0, "ok", 100)


@pytest.mark.parametrize(
    "options", [{"method": "Shin"}, {"margin": -0.1}, {"gross_margin": 1}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        price_markets(make_markets_df(spark), **{"method": "shin", **options})
