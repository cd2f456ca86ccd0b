"""DuckDB SQL equivalents of the `forecasts` queries, run against views of the input tables."""

from hashmark.queries.games_sql import REGULAR_SEASON_GAMES
from hashmark.queries.plays_sql import nan_to_null

CLEAN_FORECASTS = f"""
SELECT * REPLACE ({nan_to_null("pred_home_points", "pred_away_points", "pred_home_wp")}) FROM forecasts
"""

_DECIMAL_ODDS = "CASE WHEN pred_home_wp > 0 AND pred_home_wp < 1 THEN round_even(1 / pred_home_wp, 2) END"

_FORECASTS_WITH_RESULTS = f"""
SELECT *, home_score - away_score AS margin, if(margin > 0, 1, 0) AS y,
    CASE WHEN pred_home_wp BETWEEN 0 AND 1 THEN pred_home_wp END AS p,
    home_score - pred_home_points AS home_miss, away_score - pred_away_points AS away_miss,
    margin - (pred_home_points - pred_away_points) AS margin_miss, margin - {_DECIMAL_ODDS} AS odds_miss
FROM ({CLEAN_FORECASTS}) JOIN schedules USING (game_id) WHERE home_score + away_score IS NOT NULL
"""

# Home win, tie and away win probabilities, summed over truncated Poisson score distributions.
# Only forecasts with both point predictions are included.
OUTCOME_PROBABILITIES = f"""
WITH means AS (
    SELECT DISTINCT forecast_id, greatest(pred_home_points, 0.01) AS h, greatest(pred_away_points, 0.01) AS a
    FROM ({CLEAN_FORECASTS}) WHERE pred_home_points + pred_away_points IS NOT NULL
), terms AS (
    SELECT forecast_id, k, exp(k * ln(h) - h - lgamma(k + 1)) AS p_home, exp(k * ln(a) - a - lgamma(k + 1)) AS p_away
    FROM (SELECT *, unnest(range((greatest(h, a) + 12 * sqrt(greatest(h, a)) + 30)::bigint)) AS k FROM means)
)
SELECT forecast_id, sum(p_home * away_below) AS home, sum(p_home * p_away) AS tie, sum(p_away * home_below) AS away
FROM (
    SELECT *, sum(p_home) OVER fewer AS home_below, sum(p_away) OVER fewer AS away_below FROM terms
    WINDOW fewer AS (PARTITION BY forecast_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
"""

FORECAST_OUTCOMES = f"""
SELECT forecast_id, model, game_id, season, week, home AS pred_home_points, away AS pred_away_points,
    home - away AS pred_margin_home, home_score - away_score AS actual_margin_home,
    if(home_score > away_score, 1, 0) AS home_win, {_DECIMAL_ODDS} AS pred_home_decimal_odds
FROM (
    SELECT *, if(pred_home_points < 0, 0, pred_home_points) AS home,
        if(pred_away_points < 0, 0, pred_away_points) AS away
    FROM ({CLEAN_FORECASTS}) JOIN schedules USING (game_id)
)
"""

SKELLAM_WIN_PROBABILITY = f"""
SELECT DISTINCT forecast_id, model, game_id, if(pred_home_points < 0.01, 0.01, pred_home_points) AS lambda_home,
    if(pred_away_points < 0.01, 0.01, pred_away_points) AS lambda_away, home + tie / 2 AS pred_home_wp_skellam
FROM ({CLEAN_FORECASTS}) LEFT JOIN ({OUTCOME_PROBABILITIES}) USING (forecast_id)
"""

_METRICS = """
    count(*) AS n_games,
    avg(abs(home_miss)) AS mae_home, avg(abs(away_miss)) AS mae_away, avg(abs(margin_miss)) AS mae_margin,
    avg(home_miss ** 2) AS mse_home, avg(away_miss ** 2) AS mse_away, avg(margin_miss ** 2) AS mse_margin,
    sqrt(mse_home) AS rmse_home, sqrt(mse_away) AS rmse_away, sqrt(mse_margin) AS rmse_margin,
    avg((y - p) ** 2) AS brier_score_loss_home_wp,
    avg(-ln(least(greatest(if(y = 1, p, 1 - p), 1e-15), 1 - 1e-15))) FILTER (p IS NOT NULL) AS log_loss_home_wp,
    avg(abs(odds_miss)) AS mae_margin_vs_odds, avg(odds_miss ** 2) AS mse_margin_vs_odds
"""

EVALUATE_SEASONS = f"SELECT model, season, {_METRICS} FROM ({_FORECASTS_WITH_RESULTS}) GROUP BY model, season"

EVALUATE_WEEKS = f"SELECT model, season, week, {_METRICS} FROM ({_FORECASTS_WITH_RESULTS}) GROUP BY model, season, week"

CALIBRATION_BINS = f"""
SELECT model, bin_idx, (bin_idx + 0.5)::double / 10 AS pred_bin, count(*) AS n_games, avg(p) AS pred_home_wp_mean,
    avg(y) AS actual_home_wp
FROM (SELECT *, [i FOR i IN range(10) IF p <= (i + 1) * 0.1::double][1]::int AS bin_idx FROM ({_FORECASTS_WITH_RESULTS}))
WHERE p IS NOT NULL GROUP BY ALL
"""

PAIRED_MODEL_GAP = f"""
WITH games AS (
    SELECT model, game_id, week, avg(abs(margin_miss)) AS miss, avg((y - p) ** 2) AS brier FROM ({_FORECASTS_WITH_RESULTS}) GROUP BY ALL
)
SELECT own.model, own.week, count(own.miss - base.miss) AS n_margin_games, avg(own.miss - base.miss) AS mae_margin_gap,
    count(own.brier - base.brier) AS n_wp_games, avg(own.brier - base.brier) AS brier_gap
FROM games own JOIN games base USING (game_id) WHERE own.model != 'poisson' AND base.model = 'poisson' GROUP BY ALL
"""

SKELLAM_VS_DIRECT_WP = f"""
SELECT model, season, count(*) AS n_games, avg((y - p) ** 2) AS brier_direct,
    avg((y - home - tie / 2) ** 2) AS brier_skellam, avg(abs(p - home - tie / 2)) AS mean_abs_gap
FROM ({_FORECASTS_WITH_RESULTS}) JOIN ({OUTCOME_PROBABILITIES}) USING (forecast_id) WHERE p IS NOT NULL GROUP BY ALL
"""

ENSEMBLE_FORECASTS = f"""
WITH latest AS (
    SELECT game_id, if(pred_home_points < 0, 0, pred_home_points) AS home,
        if(pred_away_points < 0, 0, pred_away_points) AS away, pred_home_wp AS p
    FROM ({CLEAN_FORECASTS})
    QUALIFY row_number() OVER (PARTITION BY model, game_id ORDER BY issued_at DESC NULLS LAST, forecast_id DESC) = 1
)
SELECT game_id, count(*) AS n_models, avg(home) AS pred_home_points, avg(away) AS pred_away_points,
    avg(home) - avg(away) AS pred_margin_home, avg(p) FILTER (p BETWEEN 0 AND 1) AS pred_home_wp
FROM latest GROUP BY game_id
"""

MODEL_COMPARISON = f"""
SELECT (row_number() OVER (ORDER BY season, model))::int AS row_no, season, model, n_games, mae_margin, mse_margin,
    brier_score_loss_home_wp, log_loss_home_wp, mae_margin_vs_odds, mse_margin_vs_odds
FROM ({EVALUATE_SEASONS})
"""


def _format_metric_cells(decimals: int, *metrics: str) -> str:
    """Build SQL that formats metrics as text, rounding to 9 decimal places and then half to even at `decimals`."""
    rounded = (
        f"round_even(round({metric} * 1e9) / 1e{9 - decimals}, 0) / 1e{decimals}"
        for metric in metrics
    )
    return ", ".join(
        f"coalesce(printf('%.{decimals}f', {expr}), 'N/A')" for expr in rounded
    )


_TRAILING_CELLS = f"""
    {_format_metric_cells(3, "brier_score_loss_home_wp", "log_loss_home_wp")}, {_format_metric_cells(2, "mae_margin_vs_odds", "mse_margin_vs_odds")}
"""
_DETAIL_CELLS = _format_metric_cells(
    2, "mae_margin", "mae_home", "mae_away", "mse_margin", "mse_home", "mse_away"
)

PERFORMANCE_REPORT = f"""
SELECT section, model, season, week, '| ' || cells || ' |' AS line FROM (
    SELECT 'comparison' AS section, model, season, NULL::int AS week,
        concat_ws(' | ', season, model, {_format_metric_cells(2, "mae_margin", "mse_margin")}, {_TRAILING_CELLS}) AS cells
    FROM ({EVALUATE_SEASONS}) WHERE model IN ('poisson', 'baseline_rmse', 'poisson_prior_seasons')
    UNION ALL
    SELECT 'season', model, season, NULL, concat_ws(' | ', season, {_DETAIL_CELLS}, {_TRAILING_CELLS})
    FROM ({EVALUATE_SEASONS}) WHERE model = 'poisson'
    UNION ALL
    SELECT 'week', model, season, week, concat_ws(' | ', season, week || '.0', {_DETAIL_CELLS}, {_TRAILING_CELLS})
    FROM ({EVALUATE_WEEKS}) WHERE model = 'poisson'
)
"""

EXPORT_PREDICTIONS = f"""
SELECT model, row_number() OVER (PARTITION BY model ORDER BY season, week, game_id, forecast_id) AS row_no,
    forecast_id, season, week, game_id, nullif(stadium, '') AS stadium, home_score, away_score,
    pred_home_points, pred_away_points, pred_home_wp
FROM ({CLEAN_FORECASTS}) JOIN schedules USING (game_id)
"""

LAST_PREGAME_FORECASTS = f"""
SELECT model, game_id, forecast_id, pred_home_points, pred_away_points, pred_home_wp
FROM ({CLEAN_FORECASTS}) JOIN schedules USING (game_id) WHERE issued_at < kickoff
QUALIFY row_number() OVER (PARTITION BY model, game_id ORDER BY issued_at DESC, forecast_id DESC) = 1
"""

# Solve the normal equations by Gauss-Jordan elimination. The augmented matrix is stored as one row per
# entry (i, j), with the right-hand side in column 0.
STACK_FORECASTS = f"""
WITH RECURSIVE said AS (
    SELECT game_id, season, week, model, unnest(['home', 'away', 'wp']) AS target,
        unnest([
            if(pred_home_points < 0, 0, pred_home_points), if(pred_away_points < 0, 0, pred_away_points),
            if(pred_home_wp BETWEEN 0 AND 1, pred_home_wp, NULL)
        ]) AS value,
        unnest([home_score, away_score, home_win]) + 0 * actual_margin_home AS outcome
    FROM ({LAST_PREGAME_FORECASTS}) JOIN ({REGULAR_SEASON_GAMES}) USING (game_id)
), votes AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY model) AS i, avg(value) OVER (PARTITION BY game_id, target) AS mean_pred,
        value - mean_pred AS deviation, dense_rank() OVER (ORDER BY season, week, target) AS fit
    FROM said WHERE value IS NOT NULL
), history AS MATERIALIZED (
    SELECT f.fit, game_id, i, deviation, outcome - mean_pred AS miss
    FROM (SELECT DISTINCT fit, season, week, target FROM votes) f
    JOIN votes v ON v.season = f.season AND v.target = f.target AND v.week < f.week AND outcome IS NOT NULL
), cells AS (
    SELECT fit, a.i, b.i AS j, a.deviation * b.deviation AS cell FROM history a JOIN history b USING (fit, game_id)
    UNION ALL SELECT fit, i, 0, deviation * miss FROM history
    UNION ALL SELECT fit, i, j, (i = j)::int
    FROM (SELECT DISTINCT fit FROM votes), (SELECT DISTINCT i FROM votes), (SELECT i AS j FROM votes UNION SELECT 0)
), steps AS (
    SELECT 1 AS k, fit, i, j, sum(cell) AS cell FROM cells GROUP BY fit, i, j
    UNION ALL
    SELECT k + 1, fit, i, j, if(i = k, above / corner, cell - beside * above / corner)
    FROM (
        SELECT *, max(if(i = k, cell, NULL)) OVER (PARTITION BY fit, j) AS above,
            max(if(j = k, cell, NULL)) OVER (PARTITION BY fit, i) AS beside,
            max(if(i = k AND j = k, cell, NULL)) OVER (PARTITION BY fit) AS corner
        FROM steps
    )
    WHERE corner IS NOT NULL
)
SELECT game_id, target, season, week, count(*) AS n_models, coalesce(max(n_train), 0) AS n_train,
    max(mean_pred) AS mean_pred,
    least(greatest(max(mean_pred) + sum(weight * deviation), 0), if(target = 'wp', 1, NULL)) AS stacked_pred
FROM votes
JOIN (SELECT fit, i, arg_max(cell, k) AS weight FROM steps WHERE j = 0 GROUP BY ALL) USING (fit, i)
LEFT JOIN (SELECT fit, count(DISTINCT game_id) AS n_train FROM history GROUP BY ALL) USING (fit)
GROUP BY game_id, target, season, week
"""

# Isotonic regression by the max-min formula: the fitted value at p is the maximum over a <= p of the
# minimum over b >= p of the mean outcome on the interval [a, b].
RECALIBRATE_FORECASTS = f"""
WITH dated AS MATERIALIZED (
    SELECT model, game_id, season, pred_home_wp AS p, (home_score > away_score)::int AS y
    FROM ({LAST_PREGAME_FORECASTS}) JOIN schedules USING (game_id) WHERE pred_home_wp BETWEEN 0 AND 1
), maps AS MATERIALIZED (
    SELECT *, row_number() OVER () AS map FROM (SELECT DISTINCT model, season FROM dated)
), points AS MATERIALIZED (
    SELECT map, p, count(*) AS n, sum(y)::bigint AS wins, (sum(count(*)) OVER rising)::bigint AS n_so_far,
        (sum(sum(y)) OVER rising)::bigint AS wins_so_far
    FROM maps m JOIN dated d ON d.model = m.model AND d.season < m.season AND y IS NOT NULL
    GROUP BY map, p WINDOW rising AS (PARTITION BY map ORDER BY p)
), knots AS MATERIALIZED (
    SELECT map, p, max(least_mean) AS value
    FROM (
        SELECT map, b.p, min((b.wins_so_far - a.wins_so_far + a.wins) / (b.n_so_far - a.n_so_far + a.n))
            OVER (PARTITION BY map, a.p ORDER BY b.p DESC) AS least_mean
        FROM points a JOIN points b USING (map) WHERE a.p <= b.p
    )
    GROUP BY ALL
)
SELECT model, game_id, season, coalesce(n_train, 0) AS n_train, d.p AS pred_home_wp,
    coalesce(
        below.value + (above.value - below.value) * (d.p - below.p) / (above.p - below.p), below.value, above.value, d.p
    ) AS calibrated_home_wp
FROM (
    FROM dated JOIN maps USING (model, season)
    LEFT JOIN (SELECT map, max(n_so_far) AS n_train FROM points GROUP BY ALL) USING (map)
) d
ASOF LEFT JOIN knots below ON d.map = below.map AND d.p >= below.p
ASOF LEFT JOIN knots above ON d.map = above.map AND d.p < above.p
"""
