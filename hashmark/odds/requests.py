"""Process pricing requests, each with its own array of probabilities and its own settings.

Each request is validated and priced independently, so an invalid request cannot affect the others.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.odds import american_odds, fair_american_odds, fair_decimal_odds
from hashmark.odds.fractional import with_fraction
from hashmark.odds.methods import (
    IS_PROB_SUM_TOO_LOW,
    METHODS,
    RootEquation,
    is_probability,
)
from hashmark.odds.solver import solve_array

CATEGORIES = ("us", "dec", "frac", "all")
RESPONSE_SCHEMA = """
    request_id bigint, outcome_idx int, status string, american double, decimal_odds double, fraction string,
    implied_probability double, method_value double
"""

# Request settings, with defaults for null values.
_SETTINGS_WITH_DEFAULTS = (
    "coalesce(category, 'us') AS category",
    "coalesce(odds_method, 'naive') AS method",
    "coalesce(margin, 0) AS m",
    "coalesce(gross_margin, 0) AS g",
    "coalesce(normalize_probs, true) AS normalize",
)

# Maps each error status to its failure condition. The first match sets the request's status.
_VALIDATION_RULES = {
    "bad_prob": f"n = 0 OR NOT forall(probs, prob -> {is_probability('prob')})",
    "bad_category": f"category NOT IN {CATEGORIES}",
    "bad_method": f"method NOT IN {tuple(METHODS)}",
    "bad_margin": "m < 0 OR isnan(m)",
    "bad_gross_margin": "g < 0 OR g >= 1 OR isnan(g)",
    "low_sum": f"method != 'naive' AND {IS_PROB_SUM_TOO_LOW}",
}


def _with_status(requests: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in _VALIDATION_RULES.items()
    )
    return requests.selectExpr(
        "request_id",
        "probs",
        *_SETTINGS_WITH_DEFAULTS,
        "coalesce(array_size(probs), 0) AS n",
        "aggregate(probs, 0d, (total, prob) -> total + prob) AS prob_sum",
    ).selectExpr("*", f"CASE {when_clauses} ELSE 'ok' END AS status")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's outcome count and validation status, deduplicating retries."""
    return (
        _with_status(requests)
        .selectExpr("request_id", "n AS n_outcomes", "status")
        .distinct()
    )


def price_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and outcome with odds in the requested formats, deduplicating retries.

    A request that is invalid or has no solution keeps its rows, with null prices.
    """
    outcomes = _solve_method_parameter(_with_status(requests).distinct()).selectExpr(
        "* EXCEPT (probs, ps)", "posexplode_outer(probs) AS (outcome_idx, prob)"
    )
    booked_sql = _case_by_method(
        {name: method.booked for name, method in METHODS.items()}
    )
    value_sql = _case_by_method(
        {name: method.value for name, method in METHODS.items()}
    )
    priced = (
        outcomes.withColumn(
            "status", F.expr("if(status = 'ok' AND x IS NULL, 'unsolvable', status)")
        )
        .selectExpr(
            "*",
            "if(status = 'ok', prob / scale, NULL) AS p",
            "try_divide(prob_sum, scale) AS p_sum",
        )
        .selectExpr(
            "*",
            f"if(status = 'ok', try_divide(1, {booked_sql}), NULL) AS exact_odds",
            f"if(status = 'ok', {value_sql}, NULL) AS method_value",
        )
    )
    return _format_odds(priced)


def _solve_method_parameter(requests: DataFrame) -> DataFrame:
    """Add the method's parameter `x`: null if the request is invalid or unsolvable, 0 if the method has none."""
    parameter_exprs = {
        name: (
            solve_array(method.parameter, "ps")
            if isinstance(method.parameter, RootEquation)
            else method.parameter or "0d"
        )
        for name, method in METHODS.items()
    }
    return (
        requests.selectExpr(
            "*",
            "if(status = 'ok' AND normalize AND method != 'naive', prob_sum, 1) AS scale",
        )
        .selectExpr("*", "transform(probs, prob -> prob / scale) AS ps")
        .selectExpr(
            "*", f"if(status = 'ok', {_case_by_method(parameter_exprs)}, NULL) AS x"
        )
    )


def _format_odds(priced: DataFrame) -> DataFrame:
    """Convert the odds to the requested formats.

    The naive method rounds differently: decimal odds have two places, and in category 'all' the American
    odds stay unrounded while the fraction is derived from the rounded decimal odds.
    """
    is_naive = F.expr("method = 'naive'")
    is_naive_all = F.expr("method = 'naive' AND category = 'all'")
    fair_american = fair_american_odds("p")
    quotes = priced.withColumns(
        {
            "decimal_odds": F.when(is_naive, fair_decimal_odds("p")).otherwise(
                F.expr("exact_odds")
            ),
            "american": F.when(is_naive_all, fair_american)
            .when(is_naive, F.rint(fair_american))
            .otherwise(american_odds("exact_odds")),
        }
    )
    fraction_odds_sql = (
        "CASE category WHEN 'frac' THEN exact_odds WHEN 'all' THEN decimal_odds END"
    )
    return with_fraction(quotes, fraction_odds_sql).selectExpr(
        "request_id",
        "outcome_idx",
        "status",
        "if(category IN ('us', 'all'), american, NULL) AS american",
        "if(category IN ('dec', 'all'), decimal_odds, NULL) AS decimal_odds",
        "fraction",
        "if(status = 'ok' AND category = 'all', prob, NULL) AS implied_probability",
        "method_value",
    )


def _case_by_method(formulas: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {formula}" for name, formula in formulas.items()
    )
    return f"CASE method {when_clauses} END"
