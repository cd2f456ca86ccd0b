"""DuckDB SQL equivalents of the `odds` queries, run against views of the input tables.

Roots are found by bisection, and fractional odds by a brute-force search over denominators.
"""

from hashmark.queries.forecasts_sql import OUTCOME_PROBABILITIES

_SHIN_Y = "sqrt({x} * {p} + (1 - {x}) * {p} * {p})"


def _overround_residual(x: str) -> str:
    """Return SQL for the sum of the margin-adjusted probabilities `ps` minus 1 + m, at parameter value `x`."""
    return f"""(CASE method
        WHEN 'odds_ratio' THEN list_sum([{x} * q / (1 - q + {x} * q) FOR q IN ps])
        WHEN 'power' THEN list_sum([pow(q, {x}) FOR q IN ps])
        ELSE list_sum([{_SHIN_Y.format(x=x, p="q")} FOR q IN ps]) ** 2 / (1 - g)
    END - (1 + m))"""


def _price_outcomes(source_query: str) -> str:
    """Build a query that returns one row per outcome, with decimal odds in column `d`.

    `source_query` must provide the columns `id`, `method`, `m`, `g`, `status`, `idxs`, `probs` and `ps`.
    """
    return f"""
    WITH RECURSIVE lists AS MATERIALIZED ({source_query}),
    brackets AS (
        SELECT id, method, m, g, ps, low::double AS low, high::double AS high, 0 AS halvings
        FROM lists JOIN (VALUES ('odds_ratio', 0.05, 5), ('power', 0.0001, 1.1), ('shin', 0, 0.4)) r (method, low, high)
            USING (method)
        WHERE CASE WHEN status = 'ok' AND m > 0 THEN {_overround_residual("low::double")} * {_overround_residual("high::double")} <= 0 END
        UNION ALL
        SELECT id, method, m, g, ps, if(below, low, middle), if(below, middle, high), halvings + 1
        FROM (
            SELECT *, ({_overround_residual("middle")} > 0) = (method != 'power') AS below
            FROM (SELECT *, (low + high) / 2 AS middle FROM brackets WHERE halvings < 60)
        )
    ), solved AS (
        SELECT lists.*, len(ps) AS n, CASE
            WHEN method = 'balanced_book' THEN ((1 - g) * (1 + m) - 1) / nullif(len(ps) - 1, 0)
            WHEN method NOT IN ('odds_ratio', 'power', 'shin') THEN 0
            WHEN m = 0 THEN if(method = 'shin', 0, 1)
            ELSE root END AS x
        FROM lists LEFT JOIN (SELECT id, method, low AS root FROM brackets WHERE halvings = 60) USING (id, method)
    ), outcomes AS (
        SELECT * EXCLUDE (status, idxs, probs, ps), if(status = 'ok' AND x IS NULL, 'unsolvable', status) AS status,
            unnest(idxs) AS outcome_idx, unnest(probs) AS prob, unnest(ps) AS p
        FROM (
            SELECT *, CASE WHEN status = 'ok' AND method = 'shin'
                THEN list_sum([{_SHIN_Y.format(x="x", p="q")} FOR q IN ps]) END AS y_sum
            FROM solved
        )
    )
    SELECT *,
        CASE WHEN status = 'ok' THEN CASE method
            WHEN 'naive' THEN 1 / prob
            WHEN 'basic' THEN 1 / (p * (1 + m))
            WHEN 'wpo' THEN (1 / p) / (1 + m / (p * n))
            WHEN 'odds_ratio' THEN (1 - p + x * p) / (x * p)
            WHEN 'power' THEN 1 / pow(p, x)
            WHEN 'additive' THEN 1 / (p + m / n)
            WHEN 'shin' THEN (1 - g) / ({_SHIN_Y.format(x="x", p="p")} * y_sum)
            ELSE ((n - 1) * x + 1) / ((1 + m) * (p * (1 - x) + x))
        END END AS d,
        CASE WHEN status != 'ok' OR method IN ('naive', 'basic', 'additive') THEN NULL
            WHEN method = 'wpo' THEN m / (p * n) ELSE x END AS method_value
    FROM outcomes
    """


def _american_odds(decimal_odds: str) -> str:
    return f"round_even(if({decimal_odds} >= 2, 100 * ({decimal_odds} - 1), -100 / nullif({decimal_odds} - 1, 0)), 0)"


def _fractional_odds(profit: str) -> str:
    numerator = f"round({profit} * q)"
    candidate = f"{{'miss': abs({profit} - {numerator} / q), 'q': q, 'text': {numerator}::hugeint || '/' || q}}"
    return f"list_min([{candidate} FOR q IN range(1, 101)]).text"


_FAIR_AMERICAN = "if(prob > 0.5, -100 * prob / (1 - prob), 100 * (1 - prob) / prob)"

_MARKETS = """
SELECT *, [q / nullif(total, 0) FOR q IN probs] AS ps FROM (
    SELECT market_id AS id, 0.05::double AS m, 0::double AS g, sum(prob) AS total,
        list(outcome_idx ORDER BY outcome_idx) AS idxs, list(prob ORDER BY outcome_idx) AS probs,
        CASE WHEN count(*) FILTER (prob > 0 AND prob < 1) < count(*) THEN 'bad_prob'
            WHEN count(*) > 1 AND sum(prob) < 1 - 0.05 - 1e-12 THEN 'low_sum' ELSE 'ok' END AS status
    FROM markets GROUP BY market_id
)
"""


def _price_markets(*methods: str) -> str:
    return _price_outcomes(
        f"SELECT *, unnest({list(methods)}) AS method FROM ({_MARKETS})"
    )


def _odds_query(method: str, value_alias: str | None = None) -> str:
    value_column = f", method_value AS {value_alias}" if value_alias else ""
    return f"SELECT id AS market_id, outcome_idx, status, d AS decimal_odds{value_column} FROM ({_price_markets(method)})"


ODDS_NORMALIZE = f"""
SELECT id AS market_id, outcome_idx, status, if(status = 'ok', total, NULL) AS prob_sum,
    if(status = 'ok', p, NULL) AS normalized_prob
FROM (SELECT *, unnest(idxs) AS outcome_idx, unnest(ps) AS p FROM ({_MARKETS}))
"""

ODDS_NAIVE = f"""
WITH checked AS (
    SELECT *, bool_and(coalesce(prob > 0 AND prob < 1, false)) OVER (PARTITION BY market_id) AS usable FROM markets
)
SELECT market_id, outcome_idx, if(usable, 'ok', 'bad_prob') AS status, round_even(1 / prob, 2) AS decimal_odds,
    round_even({_FAIR_AMERICAN}, 0)::bigint AS american, {_fractional_odds("(1 / prob - 1)")} AS fraction
FROM (SELECT * REPLACE (if(usable, prob, NULL) AS prob) FROM checked)
"""

ODDS_BASIC = _odds_query("basic")
ODDS_WPO = _odds_query("wpo", "specific_margin")
ODDS_RATIO = _odds_query("odds_ratio", "odds_ratio")
ODDS_POWER = _odds_query("power", "exponent")
ODDS_ADDITIVE = _odds_query("additive")
ODDS_SHIN = _odds_query("shin", "z_value")
ODDS_BALANCED_BOOK = _odds_query("balanced_book", "z_value")

ODDS_ALL_FORMATS = f"""
SELECT id AS market_id, outcome_idx, status, d AS decimal_odds, {_american_odds("d")}::bigint AS american,
    {_fractional_odds("(d - 1)")} AS fraction, if(status = 'ok', prob, NULL) AS implied_probability
FROM ({_price_markets("basic")})
"""

ODDS_METHOD_COMPARISON = f"""
SELECT method AS odds_method, bin_idx, count(*) AS n_outcomes, avg(p) AS mean_prob, avg(1 / d - p) AS mean_added_prob
FROM (
    SELECT *, [i FOR i IN range(10) IF p <= (i + 1) * 0.1::double][1]::int AS bin_idx
    FROM ({_price_markets("basic", "wpo", "odds_ratio", "power", "additive", "shin", "balanced_book")})
    QUALIFY bool_and(status = 'ok') OVER (PARTITION BY id)
)
GROUP BY ALL
"""

_REQUESTS = """
WITH settings AS (
    SELECT DISTINCT ON (request_id) request_id AS id, probs, coalesce(len(probs), 0)::int AS n_outcomes,
        list_sum(probs) AS total, coalesce(category, 'us') AS category, coalesce(odds_method, 'naive') AS method,
        coalesce(margin, 0) AS m, coalesce(gross_margin, 0) AS g, coalesce(normalize_probs, true) AS scaled
    FROM odds_requests
)
SELECT *, if(n_outcomes = 0, [NULL], range(n_outcomes))::int[] AS idxs,
    [q / if(scaled, nullif(total, 0), 1) FOR q IN probs] AS ps,
    CASE WHEN n_outcomes = 0 OR len([q FOR q IN probs IF q > 0 AND q < 1]) < n_outcomes THEN 'bad_prob'
        WHEN category NOT IN ('us', 'dec', 'frac', 'all') THEN 'bad_category'
        WHEN method NOT IN ('naive', 'basic', 'wpo', 'odds_ratio', 'power', 'additive', 'shin', 'balanced_book')
            THEN 'bad_method'
        WHEN m < 0 OR isnan(m) THEN 'bad_margin'
        WHEN g < 0 OR g >= 1 OR isnan(g) THEN 'bad_gross_margin'
        WHEN n_outcomes > 1 AND method != 'naive' AND total < 1 - m - 1e-12 THEN 'low_sum'
        ELSE 'ok' END AS status
FROM settings
"""

VALIDATE_ODDS_REQUESTS = (
    f"SELECT id AS request_id, n_outcomes, status FROM ({_REQUESTS})"
)

PRICE_ODDS_REQUESTS = f"""
SELECT id AS request_id, outcome_idx, status,
    CASE WHEN status != 'ok' OR category NOT IN ('us', 'all') THEN NULL
        WHEN method != 'naive' THEN {_american_odds("d")}
        WHEN category = 'all' THEN {_FAIR_AMERICAN}
        ELSE round_even({_FAIR_AMERICAN}, 0) END AS american,
    if(category IN ('dec', 'all'), quoted, NULL) AS decimal_odds,
    CASE category WHEN 'frac' THEN {_fractional_odds("(d - 1)")} WHEN 'all' THEN {_fractional_odds("(quoted - 1)")} END AS fraction,
    if(status = 'ok' AND category = 'all', prob, NULL) AS implied_probability, method_value
FROM (SELECT *, if(method = 'naive', round_even(d, 2), d) AS quoted FROM ({_price_outcomes(_REQUESTS)}))
"""

FORECAST_MONEYLINES = f"""
SELECT *, 1 / (prob * 1.05) AS decimal_odds, {_american_odds("decimal_odds")}::bigint AS american
FROM (
    SELECT forecast_id, unnest(['home', 'away']) AS side, model, game_id,
        unnest([pred_home_wp, 1 - pred_home_wp]) AS prob
    FROM (SELECT DISTINCT * FROM forecasts WHERE pred_home_wp > 0 AND pred_home_wp < 1)
)
"""

FORECAST_THREE_WAY_PRICES = f"""
SELECT *, CASE WHEN prob >= 0.000001 THEN 1 / (prob * 1.05) END AS decimal_odds
FROM (
    SELECT forecast_id, unnest(['home', 'tie', 'away']) AS outcome, model, game_id, unnest([home, tie, away]) AS prob
    FROM (SELECT DISTINCT * FROM forecasts) JOIN ({OUTCOME_PROBABILITIES}) USING (forecast_id)
)
"""
