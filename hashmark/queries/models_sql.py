"""DuckDB SQL equivalents of the `models` queries that require no training, run against views of the input tables."""

from hashmark.queries.games_sql import FEATURE_VALUES

_NODES = "SELECT model_id, unnest(nodes, recursive := true) FROM stored_models"

SCORE_GAMES = f"""
WITH RECURSIVE inputs AS MATERIALIZED (SELECT game_id, season, week, feature, value FROM ({FEATURE_VALUES})),
tree_nodes AS MATERIALIZED ({_NODES}),
pairs AS (FROM (SELECT DISTINCT game_id, season, week FROM inputs) JOIN stored_models USING (season)),
walk AS (
    SELECT game_id, model_id, tree, node FROM pairs JOIN tree_nodes USING (model_id) WHERE node = 0
    UNION ALL
    SELECT game_id, model_id, tree,
        CASE WHEN value IS NULL THEN missing_node WHEN value < threshold THEN yes_node ELSE no_node END
    FROM walk JOIN tree_nodes USING (model_id, tree, node) JOIN inputs USING (game_id, feature)
), leaves AS (
    SELECT game_id, model_id, sum(leaf_value) AS total FROM walk JOIN tree_nodes USING (model_id, tree, node)
    GROUP BY ALL
), predictions AS (
    SELECT config, game_id, season, week, predicts, base_margin + coalesce(total, 0) AS raw,
        CASE objective WHEN 'poisson' THEN exp(raw) WHEN 'logistic' THEN 1 / (1 + exp(-raw)) ELSE raw END AS value,
        week = 1 AND config != 'poisson_prior_seasons' AS cold
    FROM pairs LEFT JOIN leaves USING (game_id, model_id)
)
SELECT config, game_id, season, week,
    if(cold, 24.5, max(greatest(value, 0)) FILTER (predicts = 'home')) AS pred_home_points,
    if(cold, 22.0, max(greatest(value, 0)) FILTER (predicts = 'away')) AS pred_away_points,
    if(cold, 0.53, max(value) FILTER (predicts = 'wp')) AS pred_home_wp
FROM predictions GROUP BY config, game_id, season, week, cold
"""

FEATURE_IMPORTANCES = f"""
WITH gains AS (
    SELECT model_id, config, season, predicts, feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS mean_gain
    FROM (SELECT *, unnest(features) AS feature FROM stored_models) LEFT JOIN ({_NODES}) USING (model_id, feature)
    GROUP BY ALL
)
SELECT config, season, predicts, feature, n_splits,
    coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id), 0), 0) AS importance
FROM gains
"""

MEAN_IMPORTANCE = f"""
SELECT *,
    (row_number() OVER (PARTITION BY config, family ORDER BY round(importance, 12) DESC, feature))::int AS feature_rank
FROM (
    SELECT config, if(predicts = 'wp', 'wp', 'points') AS family, feature, avg(importance) AS importance
    FROM ({FEATURE_IMPORTANCES}) GROUP BY ALL
)
"""
