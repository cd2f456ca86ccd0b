"""Price a table of markets: one row per outcome, with `market_id`, `outcome_idx` and `prob`.

A market that cannot be priced keeps its rows, with null prices and a `status` giving the reason: 'bad_prob',
'low_sum' or 'unsolvable'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.odds import american_odds, fair_american_odds, fair_decimal_odds
from hashmark.functions.probability import probability_bin
from hashmark.odds.fractional import with_fraction
from hashmark.odds.methods import (
    IS_PROB_SUM_TOO_LOW,
    MARGIN_METHODS,
    METHODS,
    RootEquation,
    is_probability,
)
from hashmark.odds.solver import solve_array, solve_rows
from hashmark.settings import MARGIN
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join
from hashmark.toolkit.scratch import materialize

# Markets with at most this many outcomes are collected into an array in one row. Larger ones stay distributed.
MAX_LISTED_OUTCOMES = 10_000

_MARKET_AGGREGATES = {
    "n": "count(*)",
    "prob_sum": "sum(prob)",
    "all_valid": f"bool_and({is_probability('prob')})",
}
_STATUS_SQL = f"CASE WHEN NOT all_valid THEN 'bad_prob' WHEN {IS_PROB_SUM_TOO_LOW} THEN 'low_sum' ELSE 'ok' END"
_NORMALIZED_PROB_SQL = "if(status = 'ok', prob / prob_sum, NULL)"
_MARKET_COLUMNS = ("market_id", "m", "g", "n", "prob_sum", "status")


def enrich_outcomes(
    markets: DataFrame,
    methods: Sequence[str] = (),
    margin: float = MARGIN,
    gross_margin: float = 0.0,
    max_listed: int = MAX_LISTED_OUTCOMES,
) -> DataFrame:
    """Add the market `status`, the formula inputs, and an `x_<method>` column for each root-finding method.

    `outcome_idx` is unique within a market, so only a market with an index outside [0, `max_listed`) can be
    large. Parquet statistics usually rule that out without reading the data, leaving one scan and one shuffle.
    """
    if not (margin >= 0 and 0 <= gross_margin < 1):
        raise ValueError(
            "The margin must be at least 0, and the gross margin at least 0 and below 1."
        )
    if unknown := set(methods) - set(MARGIN_METHODS):
        raise ValueError(
            f"Unknown pricing methods {sorted(unknown)}; choose from {', '.join(MARGIN_METHODS)}."
        )
    parameters = {f"x_{name}": METHODS[name].parameter for name in methods}
    equations = {
        column: value
        for column, value in parameters.items()
        if isinstance(value, RootEquation)
    }
    margin_exprs = (f"{float(margin)!r}d AS m", f"{float(gross_margin)!r}d AS g")

    out_of_range = markets.filter(f"outcome_idx < 0 OR outcome_idx >= {max_listed}")
    if out_of_range.isEmpty():
        return _enrich_collected_markets(markets, equations, margin_exprs)
    large_ids = broadcast_if_small(out_of_range.select("market_id").distinct())
    small_markets, large_markets = (
        null_safe_join(markets, large_ids, ["market_id"], how)
        for how in ("anti", "semi")
    )
    enriched_large = _enrich_distributed_markets(
        materialize(large_markets, "large-markets"), equations, margin_exprs
    )
    return _enrich_collected_markets(
        small_markets, equations, margin_exprs
    ).unionByName(enriched_large)


def _summarize_markets(
    markets: DataFrame, margin_exprs: Sequence[str], **extra_aggs: str
) -> DataFrame:
    aggs = [
        F.expr(f"{sql} AS {name}")
        for name, sql in (_MARKET_AGGREGATES | extra_aggs).items()
    ]
    return (
        markets.groupBy("market_id")
        .agg(*aggs)
        .selectExpr("*", *margin_exprs)
        .selectExpr("*", f"{_STATUS_SQL} AS status")
    )


def _enrich_collected_markets(
    markets: DataFrame, equations: dict[str, RootEquation], margin_exprs: Sequence[str]
) -> DataFrame:
    root_exprs = [
        f"if(status = 'ok', {solve_array(equation, 'ps')}, NULL) AS {name}"
        for name, equation in equations.items()
    ]
    return (
        _summarize_markets(
            markets, margin_exprs, outcomes="collect_list(struct(outcome_idx, prob))"
        )
        .selectExpr(
            "*", f"transform(outcomes.prob, prob -> {_NORMALIZED_PROB_SQL}) AS ps"
        )
        .selectExpr(*_MARKET_COLUMNS, *root_exprs, "outcomes")
        .selectExpr(*_MARKET_COLUMNS, *equations, "inline(outcomes)")
        .selectExpr("*", f"{_NORMALIZED_PROB_SQL} AS p", "1d AS p_sum")
    )


def _enrich_distributed_markets(
    markets: DataFrame, equations: dict[str, RootEquation], margin_exprs: Sequence[str]
) -> DataFrame:
    summaries = broadcast_if_small(_summarize_markets(markets, margin_exprs))
    outcomes = null_safe_join(markets, summaries, ["market_id"]).selectExpr(
        *_MARKET_COLUMNS,
        "outcome_idx",
        "prob",
        f"{_NORMALIZED_PROB_SQL} AS p",
        "1d AS p_sum",
    )
    enriched = outcomes
    for name, equation in equations.items():
        roots = solve_rows(
            equation, outcomes.filter("status = 'ok'")
        ).withColumnRenamed("x", name)
        enriched = null_safe_join(enriched, roots, ["market_id"], "left")
    return enriched


def _with_prices(outcomes: DataFrame, method_name: str) -> DataFrame:
    """Add one method's parameter `x`, the `priced` flag, and the margin-adjusted probability `booked`."""
    method = METHODS[method_name]
    parameter_sql = (
        f"x_{method_name}"
        if isinstance(method.parameter, RootEquation)
        else method.parameter or "0d"
    )
    return (
        outcomes.withColumn("x", F.expr(parameter_sql))
        .withColumn("priced", F.expr("status = 'ok' AND x IS NOT NULL"))
        .withColumn("booked", F.expr(f"if(priced, {method.booked}, NULL)"))
    )


def normalize_markets(markets: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Validate each market and normalize its probabilities to sum to 1."""
    return enrich_outcomes(markets, margin=margin).selectExpr(
        "market_id",
        "outcome_idx",
        "status",
        "if(status = 'ok', prob_sum, NULL) AS prob_sum",
        "p AS normalized_prob",
    )


def price_markets(
    markets: DataFrame,
    method: str,
    margin: float = MARGIN,
    gross_margin: float = 0.0,
    max_listed: int = MAX_LISTED_OUTCOMES,
) -> DataFrame:
    """Return each outcome's unrounded, margin-adjusted `decimal_odds`, its raw `prob`, and any method-specific value."""
    outcomes = enrich_outcomes(markets, [method], margin, gross_margin, max_listed)
    value_sql = METHODS[method].value
    value_name = METHODS[method].value_name
    return _with_prices(outcomes, method).selectExpr(
        "market_id",
        "outcome_idx",
        "prob",
        "if(status = 'ok' AND NOT priced, 'unsolvable', status) AS status",
        "try_divide(1, booked) AS decimal_odds",
        *([f"if(priced, {value_sql}, NULL) AS {value_name}"] if value_name else []),
    )


def quote_fair_odds(markets: DataFrame) -> DataFrame:
    """Convert raw probabilities to fair decimal, American and fractional odds, regardless of the market's probability sum."""
    outcomes = enrich_outcomes(markets).selectExpr(
        "market_id",
        "outcome_idx",
        "if(status = 'bad_prob', status, 'ok') AS status",
        "if(status = 'bad_prob', NULL, prob) AS prob",
    )
    quotes = outcomes.withColumns(
        {
            "decimal_odds": fair_decimal_odds("prob"),
            "american": F.rint(fair_american_odds("prob")).try_cast("bigint"),
        }
    )
    return with_fraction(quotes, "1 / prob").drop("prob")


def with_all_formats(prices: DataFrame) -> DataFrame:
    """Add the `american` and `fraction` forms of `decimal_odds`."""
    quotes = prices.withColumn(
        "american", american_odds("decimal_odds").try_cast("bigint")
    )
    return with_fraction(quotes, "decimal_odds")


def compare_methods(
    markets: DataFrame, margin: float = MARGIN, methods: Sequence[str] = MARGIN_METHODS
) -> DataFrame:
    """Return the mean probability each method adds per probability bin, over the markets that every method can price."""
    outcomes = enrich_outcomes(markets, methods, margin)
    for name in methods:
        outcomes = _with_prices(outcomes, name).withColumn(name, F.expr("booked - p"))
    bins = (
        outcomes.filter(f"{' + '.join(methods)} IS NOT NULL")
        .groupBy(probability_bin("p").alias("bin_idx"))
        .agg(
            F.expr("count(*) AS n_outcomes"),
            F.expr("avg(p) AS mean_prob"),
            *(F.expr(f"avg({name}) AS {name}") for name in methods),
        )
    )
    unpivoted = bins.unpivot(
        ["bin_idx", "n_outcomes", "mean_prob"],
        list(methods),
        "odds_method",
        "mean_added_prob",
    )
    return unpivoted.select(
        "odds_method", "bin_idx", "n_outcomes", "mean_prob", "mean_added_prob"
    )


def require_priced(prices: DataFrame, id_column: str = "market_id") -> DataFrame:
    """Fail the job on the first market or request whose status is not 'ok', for callers that cannot handle null prices."""
    return prices.filter(
        f"assert_true(status = 'ok', '{id_column} ' || {id_column} || ' is ' || status) IS NULL"
    )
