"""DuckDB SQL equivalents of the `teams` queries, run against views of the input tables."""

from hashmark.queries.plays_sql import (
    PLAYS_WITH_LABELS,
    PLAYS_WITH_EXPECTATION,
    WEEKLY_STATS,
)

OFFENSE_STATS = ("epa_per_play", "pass_epa", "rush_epa", "pass_rate", "proe", "rroe")
DEFENSE_STATS = ("epa_per_play_def", "pass_epa_def", "rush_epa_def", "pass_rate_def")


def _form_query(weekly_query: str, stat_columns: tuple[str, ...]) -> str:
    mean_exprs = ", ".join(f"""
        avg({stat}) OVER earlier AS cume_{stat},
        avg({stat}) OVER recent AS roll3_{stat},
        list_reduce(
            list([slot, {stat}]) FILTER ({stat} IS NOT NULL) OVER earlier,
            lambda a, b: [b[1], (pow(0.7, b[1] - a[1]) * a[2] + 0.3 * b[2]) / (pow(0.7, b[1] - a[1]) + 0.3)]
        )[2] AS ewm_{stat}""" for stat in stat_columns)
    return f"""
    SELECT season, week, team, {mean_exprs}
    FROM (SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY week NULLS LAST) AS slot FROM ({weekly_query}))
    WINDOW earlier AS (PARTITION BY season, team ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        recent AS (PARTITION BY season, team ORDER BY slot ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    """


TEAM_WEEK_OFFENSE = f"SELECT season, week, posteam AS team, {WEEKLY_STATS} FROM ({PLAYS_WITH_LABELS}) GROUP BY ALL"

TEAM_WEEK_DEFENSE = f"""
FROM (SELECT season, week, defteam, {WEEKLY_STATS} FROM ({PLAYS_WITH_LABELS}) GROUP BY ALL) AS weeks (
    season, week, team, plays_def, epa_per_play_def, pass_plays_def, rush_plays_def, pass_epa_def, rush_epa_def,
    pass_rate_def
)
"""

VALID_PLAY_TEAM_WEEKS = f"""
WITH clean AS (SELECT DISTINCT ON (play_id) * FROM ({PLAYS_WITH_LABELS}) WHERE is_valid_model_play),
sides AS (SELECT 'offense' AS side, posteam AS team, * FROM clean UNION ALL SELECT 'defense', defteam, * FROM clean)
SELECT side, season, week, team, {WEEKLY_STATS} FROM sides GROUP BY ALL HAVING count(*) >= 20
"""

PASS_OVER_EXPECTED = f"""
SELECT *, pass_rate - exp_pass_rate AS proe, (1 - pass_rate) - (1 - exp_pass_rate) AS rroe
FROM (
    SELECT season, week, posteam AS team, {WEEKLY_STATS}, avg(exp_pass_prob) AS exp_pass_rate
    FROM ({PLAYS_WITH_EXPECTATION}) GROUP BY ALL HAVING count(*) >= 20
)
"""

OFFENSE_FORM = _form_query(PASS_OVER_EXPECTED, OFFENSE_STATS)

DEFENSE_FORM = _form_query(
    f"FROM ({TEAM_WEEK_DEFENSE}) WHERE plays_def >= 20", DEFENSE_STATS
)

SITUATIONAL_EFFICIENCY = f"""
WITH used AS (
    SELECT *, avg(epa) OVER (PARTITION BY season, down, ydstogo_bin, yardline_bin) AS league
    FROM ({PLAYS_WITH_LABELS})
    WHERE is_valid_model_play AND season IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL
)
SELECT season, posteam AS team, down, ydstogo_bin, yardline_bin, count(*) AS plays, avg(epa) AS mean_epa,
    max(league) AS league_epa, avg(epa) - max(league) AS epa_over_league
FROM used GROUP BY ALL
"""

TURNOVER_RATES = """
WITH offense AS (
    SELECT season, week, posteam AS team, count(*) AS n, count(*) FILTER (1 IN (interception, fumble_lost)) AS lost
    FROM plays GROUP BY ALL
), defense AS (
    SELECT season, week, defteam AS team, count(*) AS n, count(*) FILTER (1 IN (interception, fumble_lost)) AS won
    FROM plays GROUP BY ALL
)
SELECT season, week, team, coalesce(offense.n, 0) AS off_plays, coalesce(lost, 0) AS giveaways,
    coalesce(defense.n, 0) AS def_plays, coalesce(won, 0) AS takeaways, takeaways - giveaways AS turnover_margin,
    coalesce(lost / offense.n, 0) AS giveaway_rate, coalesce(won / defense.n, 0) AS takeaway_rate
FROM offense FULL JOIN defense USING (season, week, team)
WHERE season IS NOT NULL AND week IS NOT NULL AND team IS NOT NULL
"""

_ADJUSTED_EPA_TEMPLATE = """
WITH used AS (
    SELECT season, week, posteam, defteam, epa FROM {plays}
    WHERE season + week IS NOT NULL AND posteam || defteam IS NOT NULL AND NOT isnan(epa)
), past AS (
    SELECT u.season, c.week, posteam, defteam,
        avg(epa) OVER (PARTITION BY u.season, c.week) AS league,
        avg(epa) OVER (PARTITION BY u.season, c.week, posteam) AS gained,
        avg(epa) OVER (PARTITION BY u.season, c.week, defteam) AS allowed
    FROM used u JOIN (SELECT DISTINCT season, week FROM used) c ON u.season = c.season AND u.week < c.week
)
SELECT season, week, team, league_epa, off_epa, def_epa, opp_def_epa, opp_off_epa,
    off_epa - opp_def_epa + league_epa AS adj_off_epa, def_epa - opp_off_epa + league_epa AS adj_def_epa
FROM (SELECT season, week, posteam AS team FROM used UNION SELECT season, week, defteam FROM used)
LEFT JOIN (SELECT season, week, max(league) AS league_epa FROM past GROUP BY ALL) USING (season, week)
LEFT JOIN (
    SELECT season, week, posteam AS team, max(gained) AS off_epa, avg(allowed) AS opp_def_epa FROM past GROUP BY ALL
) USING (season, week, team)
LEFT JOIN (
    SELECT season, week, defteam AS team, max(allowed) AS def_epa, avg(gained) AS opp_off_epa FROM past GROUP BY ALL
) USING (season, week, team)
"""

OPPONENT_ADJUSTED_EPA = _ADJUSTED_EPA_TEMPLATE.format(plays="plays")

_PASSES, _RUSHES = (
    f"(FROM ({PLAYS_WITH_LABELS}) WHERE is_{kind})" for kind in ("pass", "rush")
)

PASS_RUSH_ADJUSTED_EPA = f"""
SELECT 'pass' AS play_kind, * FROM ({_ADJUSTED_EPA_TEMPLATE.format(plays=_PASSES)})
UNION ALL SELECT 'rush', * FROM ({_ADJUSTED_EPA_TEMPLATE.format(plays=_RUSHES)})
"""

SCHEDULE_ADJUSTED_RATES = f"""
WITH valued AS (
    SELECT season, week, posteam, defteam, unnest(['proe', 'rroe']) AS metric,
        unnest([is_pass::int - exp_pass_prob, exp_pass_prob - is_pass::int]) AS value
    FROM ({PLAYS_WITH_EXPECTATION})
    UNION ALL
    SELECT season, week, posteam, defteam, 'turnover', if(1 IN (interception, fumble_lost), 1, 0) FROM plays
), used AS (
    FROM valued WHERE season + week IS NOT NULL AND posteam || defteam IS NOT NULL
), past AS (
    SELECT metric, u.season, c.week, posteam, defteam,
        avg(value) OVER (PARTITION BY metric, u.season, c.week) AS league,
        avg(value) OVER (PARTITION BY metric, u.season, c.week, posteam) AS gained,
        avg(value) OVER (PARTITION BY metric, u.season, c.week, defteam) AS allowed
    FROM used u JOIN (SELECT DISTINCT season, week FROM used) c ON u.season = c.season AND u.week < c.week
    WHERE value IS NOT NULL
)
SELECT season, week, team, metric, league_rate, off_rate, def_rate, opp_def_rate, opp_off_rate,
    off_rate - opp_def_rate + league_rate AS adj_off_rate, def_rate - opp_off_rate + league_rate AS adj_def_rate
FROM (SELECT DISTINCT metric, season, week, unnest([posteam, defteam]) AS team FROM used)
LEFT JOIN (SELECT metric, season, week, max(league) AS league_rate FROM past GROUP BY ALL) USING (metric, season, week)
LEFT JOIN (
    SELECT metric, season, week, posteam AS team, max(gained) AS off_rate, avg(allowed) AS opp_def_rate
    FROM past GROUP BY ALL
) USING (metric, season, week, team)
LEFT JOIN (
    SELECT metric, season, week, defteam AS team, max(allowed) AS def_rate, avg(gained) AS opp_off_rate
    FROM past GROUP BY ALL
) USING (metric, season, week, team)
"""
