"""DuckDB SQL equivalents of the `games` queries, run against views of the input tables."""

from hashmark.queries import teams_sql

_SCHEDULE_COLUMNS = (
    "season, week, home_team, away_team, home_score, away_score, game_type, game_id"
)
_TEAM_COLUMNS = "COLUMNS('^(?:home|away)_(?:off|def)_.*')"

_GAMES = f"""
SELECT {_SCHEDULE_COLUMNS} FROM schedules WHERE week BETWEEN 1 AND 18 AND coalesce(game_type, 'REG') IN ('REG', 'Regular')
"""

REGULAR_SEASON_GAMES = f"""
SELECT *, home_score - away_score AS actual_margin_home, if(home_score > away_score, 1, 0) AS home_win FROM ({_GAMES})
"""


def _join_team_features(role: str, side: str, stats_table: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT season, week, team AS {role}_team, COLUMNS(* EXCLUDE (season, week, team)) AS "{role}_{side}_\\0"
        FROM {stats_table}
    ) USING (season, week, {role}_team)"""


MATCHUP_FEATURES = f"""
WITH offense AS (
    FROM ({teams_sql.PASS_OVER_EXPECTED}) JOIN ({teams_sql.OFFENSE_FORM}) USING (season, week, team)
), defense AS (
    SELECT * RENAME (
        epa_per_play_def AS epa_per_play, pass_epa_def AS pass_epa, rush_epa_def AS rush_epa, pass_rate_def AS pass_rate
    )
    FROM ({teams_sql.TEAM_WEEK_DEFENSE}) JOIN ({teams_sql.DEFENSE_FORM}) USING (season, week, team)
)
SELECT *, 1::double AS home_field FROM ({_GAMES})
{_join_team_features("home", "off", "offense")} {_join_team_features("home", "def", "defense")}
{_join_team_features("away", "off", "offense")} {_join_team_features("away", "def", "defense")}
"""

GAME_FEATURES = f"""
SELECT season, week, home_team, away_team,
    coalesce(home_score, avg(home_score) OVER same_season) AS home_score,
    coalesce(away_score, avg(away_score) OVER same_season) AS away_score,
    game_type, game_id,
    coalesce({_TEAM_COLUMNS}, avg({_TEAM_COLUMNS}) OVER same_season) AS "\\0",
    home_field
FROM ({MATCHUP_FEATURES}) WINDOW same_season AS (PARTITION BY season)
"""

BUILD_GAME_FEATURES = GAME_FEATURES

FEATURE_VALUES = f"FROM ({GAME_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_TEAM_COLUMNS}))"

SEASON_IMPUTATION_MEANS = f"""
SELECT season, feature, count(*) AS n_games, count(*) FILTER (value IS NULL) AS n_missing, avg(value) AS fill_value
FROM ({MATCHUP_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN (home_score, away_score, {_TEAM_COLUMNS}))
GROUP BY ALL
"""

VARIANCE_FILTER = f"""
SELECT feature, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM ({FEATURE_VALUES}) GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

FEATURE_CORRELATIONS = f"""
SELECT feature, abs(nullif(corr(value, home_score), 'NaN')) AS corr_home,
    abs(nullif(corr(value, away_score), 'NaN')) AS corr_away, greatest(corr_home, corr_away) AS max_corr
FROM ({FEATURE_VALUES}) GROUP BY feature HAVING count(DISTINCT value) > 1
"""

FEATURE_PAIR_CORRELATIONS = f"""
WITH varying AS (
    SELECT game_id, feature, value FROM ({FEATURE_VALUES}) QUALIFY count(DISTINCT value) OVER (PARTITION BY feature) > 1
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_games,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM varying a JOIN varying b ON a.game_id = b.game_id AND a.feature < b.feature GROUP BY ALL
"""


def _top_six_features(condition: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY round(max_corr, 12) DESC, feature))::int AS feature_rank, feature, max_corr
    FROM ({FEATURE_CORRELATIONS}) WHERE {condition} QUALIFY feature_rank <= 6
    """


TOP_FEATURES = _top_six_features("max_corr >= 0.35")

TOP_PREGAME_FEATURES = _top_six_features(
    "max_corr IS NOT NULL AND regexp_matches(feature, '_(cume|roll3|ewm)_')"
)

SLIM_FEATURE_MATRIX = f"""
SELECT game_id, feature_rank, feature, value AS feature_value, home_score, away_score
FROM ({FEATURE_VALUES}) JOIN ({TOP_FEATURES}) USING (feature)
"""


def _prior_weeks_mean_epa(stats_table: str, role: str) -> str:
    return f"(SELECT avg(epa) FROM {stats_table} w WHERE w.season = g.season AND w.week < g.week AND w.team = g.{role}_team)"


PREGAME_MATCHUP_EDGES = f"""
WITH offense AS (SELECT *, epa_per_play AS epa FROM ({teams_sql.TEAM_WEEK_OFFENSE}) WHERE plays >= 20),
defense AS (SELECT *, epa_per_play_def AS epa FROM ({teams_sql.TEAM_WEEK_DEFENSE}) WHERE plays_def >= 20)
SELECT *, home_off_epa + away_def_epa AS home_edge, away_off_epa + home_def_epa AS away_edge,
    home_edge - away_edge AS edge_diff
FROM (
    SELECT game_id, season, week,
        {_prior_weeks_mean_epa("offense", "home")} AS home_off_epa, {_prior_weeks_mean_epa("defense", "home")} AS home_def_epa,
        {_prior_weeks_mean_epa("offense", "away")} AS away_off_epa, {_prior_weeks_mean_epa("defense", "away")} AS away_def_epa
    FROM ({_GAMES}) g
)
"""

WALK_FORWARD_FOLDS = f"""
SELECT g.season, f.week AS fold_week, game_id, g.week, if(g.week = f.week, 'test', 'train') AS fold_role
FROM ({_GAMES}) g JOIN (SELECT DISTINCT season, week FROM ({_GAMES})) f ON g.season = f.season AND g.week <= f.week
"""

PRIOR_SEASON_TRAINING_SETS = f"""
WITH games AS (SELECT *, home_score + away_score IS NOT NULL AS scored FROM ({_GAMES})),
folds AS (
    SELECT *, unnest([false, true]) AS use_prior_seasons
    FROM (SELECT season, week, count(*) AS n_test FROM games GROUP BY ALL)
)
SELECT f.season, f.week, use_prior_seasons, n_test, count(game_id) AS n_train, count(*) FILTER (scored) AS n_scored,
    coalesce(avg(home_score) FILTER (scored), 24.5) AS mean_home_score,
    coalesce(avg(away_score) FILTER (scored), 22.0) AS mean_away_score,
    coalesce(avg((home_score > away_score)::int), 0.53) AS home_win_rate
FROM folds f LEFT JOIN games g
    ON (g.season = f.season AND g.week < f.week) OR (use_prior_seasons AND g.season < f.season)
GROUP BY ALL
"""

_REST_DAYS = """(
    SELECT (epoch_us(game.kickoff) - max(epoch_us(earlier.kickoff))) / 86400000000
    FROM schedules earlier
    WHERE earlier.season = game.season AND earlier.kickoff < game.kickoff
        AND game.{role}_team IN (earlier.home_team, earlier.away_team)
) AS {role}_rest_days"""

TEAM_REST_DAYS = f"""
SELECT *, home_rest_days - away_rest_days AS rest_diff
FROM (
    SELECT game_id, season, week, {_REST_DAYS.format(role="home")}, {_REST_DAYS.format(role="away")}
    FROM schedules game
    WHERE game_id IN (SELECT game_id FROM ({REGULAR_SEASON_GAMES}))
)
"""

_PRIOR_GAMES = f"""
SELECT g.* REPLACE (f.week AS week)
FROM ({MATCHUP_FEATURES}) g JOIN (SELECT DISTINCT season, week FROM ({_GAMES})) f
    ON g.season = f.season AND g.week < f.week
"""

WALK_FORWARD_BINS = f"""
WITH counted AS (
    SELECT season, week, feature, value, count(*) AS n
    FROM ({_PRIOR_GAMES}) UNPIVOT (value FOR feature IN (COLUMNS('^(?:home|away)_off_(?:epa_per_play|pass_rate)$')))
    GROUP BY ALL
), binned AS (
    SELECT *, if(
        count(*) OVER whole <= 10, value, floor((sum(n) OVER (whole ORDER BY value) - n / 2) / sum(n) OVER whole * 10)
    ) AS bin
    FROM counted WINDOW whole AS (PARTITION BY season, week, feature)
)
SELECT season, week, feature, (row_number() OVER (PARTITION BY season, week, feature ORDER BY bin))::int AS bin_no,
    min(value) AS lower_edge
FROM binned GROUP BY season, week, feature, bin
"""

WALK_FORWARD_FEATURES = f"""
WITH correlations AS (
    SELECT season, week, feature,
        greatest(abs(nullif(corr(value, home_score), 'NaN')), abs(nullif(corr(value, away_score), 'NaN'))) AS max_corr
    FROM ({_PRIOR_GAMES}) UNPIVOT (value FOR feature IN (COLUMNS('_(?:cume|roll3|ewm)_.*(?:epa|rate)')))
    WHERE home_score >= 0 AND away_score >= 0
    GROUP BY season, week, feature HAVING count(DISTINCT value) > 1
)
SELECT season, week,
    (row_number() OVER (PARTITION BY season, week ORDER BY round(max_corr, 9) DESC, feature))::int AS feature_rank,
    feature, max_corr
FROM correlations WHERE max_corr IS NOT NULL QUALIFY feature_rank <= 6
"""
