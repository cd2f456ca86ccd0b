"""DuckDB SQL equivalents of the final output of each `streams` job, run against views of the input tables."""

from hashmark.queries import forecasts_sql, odds_sql, teams_sql

STREAM_LAND_PLAYS = """
SELECT DISTINCT play_id, game_id, season, week, posteam, defteam, play_type, if(isnan(epa), NULL, epa) AS epa
FROM plays WHERE season BETWEEN 2020 AND 2024
"""

STREAM_TEAM_WEEK_STATS = f"""
SELECT 'offense' AS side, * FROM ({teams_sql.TEAM_WEEK_OFFENSE})
UNION ALL SELECT 'defense', * FROM ({teams_sql.TEAM_WEEK_DEFENSE})
"""

STREAM_PASS_OVER_EXPECTED = f"""
SELECT season, week, team, plays, pass_rate, exp_pass_rate, proe, rroe FROM ({teams_sql.PASS_OVER_EXPECTED})
"""

STREAM_TEAM_FORM = f"""
SELECT 'offense' AS side, season, week, team, cume_epa_per_play, roll3_epa_per_play, ewm_epa_per_play
FROM ({teams_sql.OFFENSE_FORM})
UNION ALL
SELECT 'defense', season, week, team, cume_epa_per_play_def, roll3_epa_per_play_def, ewm_epa_per_play_def
FROM ({teams_sql.DEFENSE_FORM})
"""

STREAM_PRICE_REQUESTS = odds_sql.PRICE_ODDS_REQUESTS

STREAM_CALIBRATION = forecasts_sql.CALIBRATION_BINS

STREAM_WEEK_METRICS = forecasts_sql.EVALUATE_WEEKS

STREAM_LATEST_FORECASTS = forecasts_sql.LAST_PREGAME_FORECASTS
