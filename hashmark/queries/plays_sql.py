"""DuckDB SQL equivalents of the `plays` queries, run against views of the input tables."""


def nan_to_null(*columns: str) -> str:
    return ", ".join(
        f"if(isnan({column}), NULL, {column}) AS {column}" for column in columns
    )


def _label_plays(source: str) -> str:
    return f"""
    SELECT * REPLACE ({nan_to_null("epa", "xpass")}),
        coalesce(pass != 0 AND NOT isnan(pass), false) AS is_pass,
        coalesce(rush != 0 AND NOT isnan(rush), false) AS is_rush,
        coalesce(season_type, 'REG') = 'REG'
            AND coalesce(play_type, 'no_play') NOT IN ('no_play', 'kickoff', 'extra_point', 'two_point_attempt', 'punt')
            AND (1 IN (special_teams_play, timeout, penalty, qb_spike, qb_kneel)) IS NOT TRUE AS is_valid_model_play,
        CASE WHEN isnan(ydstogo) IS NOT FALSE THEN 'unk' WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 7 THEN 'med'
            WHEN ydstogo <= 10 THEN 'long' WHEN ydstogo <= 15 THEN 'xl' ELSE 'xlplus' END AS ydstogo_bin,
        CASE WHEN isnan(yardline_100) IS NOT FALSE THEN 'unk' WHEN yardline_100 <= 20 THEN 'red'
            WHEN yardline_100 <= 40 THEN 'front' WHEN yardline_100 <= 60 THEN 'mid'
            WHEN yardline_100 <= 80 THEN 'back' ELSE 'deep' END AS yardline_bin
    FROM {source}
    """


PLAYS_WITH_LABELS = _label_plays("plays")

WEEKLY_STATS = """
    count(*) AS plays, avg(epa) AS epa_per_play,
    count(*) FILTER (is_pass) AS pass_plays, count(*) FILTER (is_rush) AS rush_plays,
    avg(epa) FILTER (is_pass) AS pass_epa, avg(epa) FILTER (is_rush) AS rush_epa, avg(is_pass::int) AS pass_rate
"""

INGEST_SEASONS = """
SELECT dataset, season, 'primary' AS source, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
    min(week) AS first_week, max(week) AS last_week
FROM (
    SELECT 'plays' AS dataset, season, week, game_id FROM plays
    UNION ALL SELECT 'schedules', season, week, game_id FROM schedules
)
WHERE season BETWEEN 2020 AND 2024
GROUP BY dataset, season
"""

NORMALIZE_PLAY_SCHEMA = f"""
SELECT play_id, game_id, season_year AS season, game_week AS week, season_type, pos_team AS posteam,
    def_team AS defteam, down, NULL::double AS ydstogo, if(isnan(yardline), NULL, yardline) AS yardline_100, play_type,
    if(pass_attempt = 1, 1, 0)::double AS pass, if(rush_attempt = 1, 1, 0)::double AS rush, 0::double AS epa,
    {nan_to_null("xpass", "special_teams_play", "timeout", "penalty", "qb_spike", "qb_kneel")}
FROM plays_fallback
"""

PREPARE_PLAYS = f"""
SELECT play_id, game_id, is_pass, is_rush, is_valid_model_play, ydstogo_bin, yardline_bin FROM ({PLAYS_WITH_LABELS})
"""

PLAY_EXCLUSION_AUDIT = """
SELECT season,
    CASE WHEN season_type != 'REG' THEN 'season_type'
        WHEN play_type IN ('no_play', 'kickoff', 'extra_point', 'two_point_attempt', 'punt') THEN 'play_type'
        WHEN play_type IS NULL THEN 'missing_play_type' WHEN special_teams_play = 1 THEN 'special_teams_play'
        WHEN timeout = 1 THEN 'timeout' WHEN penalty = 1 THEN 'penalty' WHEN qb_spike = 1 THEN 'qb_spike'
        WHEN qb_kneel = 1 THEN 'qb_kneel' ELSE 'valid' END AS reason,
    count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM plays GROUP BY season, reason
"""

SCHEDULE_PLAY_COVERAGE = """
WITH counts AS (
    SELECT coalesce(s.game_id, p.game_id) AS game_id, s.game_id IS NULL AS unscheduled,
        home_score + away_score IS NULL AS unplayed, count(play_id) AS n_rows, count(DISTINCT play_id) AS n_plays,
        count(*) FILTER (p.season = s.season AND p.week = s.week AND posteam = home_team) AS home_rows,
        count(*) FILTER (p.season = s.season AND p.week = s.week AND posteam = away_team) AS away_rows
    FROM schedules s FULL JOIN plays p ON s.game_id = p.game_id GROUP BY 1, 2, 3
)
SELECT game_id,
    CASE WHEN unscheduled THEN 'unscheduled' WHEN n_rows = 0 AND unplayed THEN 'unplayed'
        WHEN n_rows = 0 THEN 'missing_plays' WHEN home_rows < 20 OR away_rows < 20 THEN 'thin' ELSE 'ok' END AS status,
    n_rows, n_plays, home_rows, away_rows
FROM counts
"""

EXPECTED_PASS_TABLE = f"""
SELECT season, down, ydstogo_bin, yardline_bin, avg(xpass) AS exp_pass_prob FROM ({PLAYS_WITH_LABELS}) GROUP BY ALL
"""

PLAYS_WITH_EXPECTATION = f"""
SELECT *, avg(xpass) OVER (PARTITION BY season, down, ydstogo_bin, yardline_bin) AS exp_pass_prob
FROM ({PLAYS_WITH_LABELS})
"""

PLAY_EXPECTED_PASS = f"""
SELECT play_id, season, week, posteam, down, ydstogo_bin, yardline_bin, is_pass, exp_pass_prob
FROM ({PLAYS_WITH_EXPECTATION})
"""

_MERGED_PLAYS = """
WITH winners AS (
    FROM play_corrections
    QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY loaded_at DESC, correction_id DESC) = 1
)
SELECT * EXCLUDE (withdrawn) FROM winners WHERE NOT withdrawn
UNION ALL BY NAME
SELECT DISTINCT * FROM plays WHERE play_id NOT IN (SELECT play_id FROM winners)
"""

MERGE_PLAY_CORRECTIONS = f"""
SELECT play_id, correction_id, game_id, season, week, posteam, defteam, play_type,
    {nan_to_null("pass", "rush", "epa")}
FROM ({_MERGED_PLAYS})
"""

REFRESH_TEAM_WEEKS = f"""
WITH merged AS ({_MERGED_PLAYS}),
weeks AS (SELECT season, week, posteam AS team, {WEEKLY_STATS} FROM ({_label_plays("merged")}) GROUP BY ALL),
versions AS (
    FROM (FROM plays UNION ALL BY NAME FROM merged) WHERE play_id IN (SELECT play_id FROM play_corrections)
)
SELECT *, EXISTS (
    FROM versions v WHERE v.season IS NOT DISTINCT FROM w.season AND v.week IS NOT DISTINCT FROM w.week
        AND v.posteam IS NOT DISTINCT FROM w.team
) AS touched
FROM weeks w
"""

_RECONCILED_NUMERIC_COLUMNS = (
    "yardline_100",
    "xpass",
    "special_teams_play",
    "timeout",
    "penalty",
    "qb_spike",
    "qb_kneel",
)
_RECONCILED_COLUMNS = (
    "season",
    "week",
    "season_type",
    "posteam",
    "defteam",
    "down",
    "play_type",
    *_RECONCILED_NUMERIC_COLUMNS,
)
_COLUMN_DIFF_EXPRS = ", ".join(
    [
        *(
            f"if(p.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)"
            for name in _RECONCILED_COLUMNS
        ),
        *(
            f"if((ifnull(p.{name}, 0) = 0) != (ifnull(f.{name}, 0) = 0), '{name}', NULL)"
            for name in ("pass", "rush")
        ),
    ]
)

RECONCILE_PLAY_FEEDS = f"""
WITH compared AS (
    SELECT game_id, p.play_id IS NOT NULL AS in_primary, f.play_id IS NOT NULL AS in_fallback,
        if(in_primary AND in_fallback, list_distinct([{_COLUMN_DIFF_EXPRS}]), []) AS differing
    FROM (SELECT DISTINCT * REPLACE ({nan_to_null(*_RECONCILED_NUMERIC_COLUMNS, "pass", "rush")}) FROM plays) p
    FULL JOIN (SELECT DISTINCT * FROM ({NORMALIZE_PLAY_SCHEMA})) f USING (play_id, game_id)
), games AS (
    SELECT game_id, count(*) FILTER (in_primary) AS n_primary, count(*) FILTER (in_fallback) AS n_fallback,
        count(*) FILTER (in_primary AND in_fallback) AS n_matched, count(*) FILTER (len(differing) > 0) AS n_differing,
        coalesce(array_to_string(list_sort(list_distinct(flatten(list(differing)))), ','), '') AS differing_columns
    FROM compared GROUP BY game_id
)
SELECT game_id,
    CASE WHEN n_fallback = 0 THEN 'primary_only' WHEN n_primary = 0 THEN 'fallback_only'
        WHEN n_primary = n_matched AND n_fallback = n_matched AND n_differing = 0 THEN 'equal' ELSE 'different'
    END AS status,
    * EXCLUDE (game_id)
FROM games
"""
