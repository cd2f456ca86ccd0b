"""Normalize a play feed to the standard schema, label its plays and run data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numeric import nan_to_null
from hashmark.functions.plays import (
    EXCLUSION_FLAGS,
    distance_bin,
    exclusion_reason,
    field_position_bin,
    is_set,
    is_valid_play,
)
from hashmark.settings import MIN_PLAYS
from hashmark.toolkit.joins import null_safe_join

STANDARD_TYPES = {
    "play_id": "bigint",
    "game_id": "string",
    "season": "int",
    "week": "int",
    "season_type": "string",
    "posteam": "string",
    "defteam": "string",
    "down": "int",
    "ydstogo": "double",
    "yardline_100": "double",
    "play_type": "string",
    "pass": "double",
    "rush": "double",
    "epa": "double",
    "xpass": "double",
    **dict.fromkeys(EXCLUSION_FLAGS, "double"),
}

# Fallbacks for a standard column that is missing from a feed: an alias, an attempt count that sets
# the flag when it is exactly 1, or a default value.
COLUMN_ALIASES = {
    "season": "season_year",
    "week": "game_week",
    "posteam": "pos_team",
    "defteam": "def_team",
    "yardline_100": "yardline",
}
ATTEMPT_COUNT_COLUMNS = {"pass": "pass_attempt", "rush": "rush_attempt"}
COLUMN_DEFAULTS = {"epa": "0.0", "down": "NULL", "ydstogo": "NULL"}


def normalize_plays(feed: DataFrame) -> DataFrame:
    """Convert any provider's feed to the standard schema, replacing NaN with null.

    Fallbacks apply only to missing columns; nulls in existing columns are preserved.
    """
    if missing := missing_play_columns(feed):
        raise ValueError(f"The play feed lacks required columns: {', '.join(missing)}.")
    source_exprs = {
        name: _resolve_source_expr(name, dict(feed.dtypes)) for name in STANDARD_TYPES
    }
    return feed.selectExpr(
        *(
            f"cast({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in STANDARD_TYPES.items()
        )
    )


def missing_play_columns(feed: DataFrame) -> list[str]:
    """Return the standard columns that are missing from the feed and have no fallback."""
    return [
        name
        for name in STANDARD_TYPES
        if _resolve_source_expr(name, dict(feed.dtypes)) is None
    ]


def _resolve_source_expr(name: str, dtypes: dict[str, str]) -> str | None:
    for column in (name, COLUMN_ALIASES.get(name)):
        if column in dtypes:
            return (
                f"nanvl({column}, NULL)"
                if dtypes[column] in ("float", "double")
                else column
            )
    if ATTEMPT_COUNT_COLUMNS.get(name) in dtypes:
        return f"double({ATTEMPT_COUNT_COLUMNS[name]}) <=> 1"
    return COLUMN_DEFAULTS.get(name)


def label_plays(plays: DataFrame) -> DataFrame:
    """Add the pass, rush and validity flags and the situation bins used by downstream operators."""
    return plays.withColumns(
        {
            "epa": nan_to_null("epa"),
            "xpass": nan_to_null("xpass"),
            "is_pass": is_set("pass"),
            "is_rush": is_set("rush"),
            "is_valid_model_play": is_valid_play(),
            "ydstogo_bin": distance_bin(),
            "yardline_bin": field_position_bin(),
        }
    )


def audit_exclusions(plays: DataFrame) -> DataFrame:
    """Count each season's plays by the first validation rule they fail."""
    counts = plays.groupBy("season", exclusion_reason().alias("reason")).agg(
        F.expr("count(*) AS n_plays")
    )
    return counts.withColumn(
        "share", F.expr("n_plays / sum(n_plays) OVER (PARTITION BY season)")
    )


def reconcile_with_schedule(
    plays: DataFrame, schedules: DataFrame, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Report, for every game in either table, whether it has plays and whether both teams reach `min_plays`.

    Plays are pre-aggregated to a few counts per game before the join with the schedule. Duplicate plays are
    identical in every column, so distinct play counts can be summed across those groups.
    """
    team_counts = plays.groupBy("game_id", "season", "week", "posteam").agg(
        F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT play_id) AS n_plays")
    )
    games = schedules.selectExpr(
        "game_id",
        "struct(season, week, home_team AS posteam) AS home",
        "struct(season, week, away_team AS posteam) AS away",
        "home_score IS NOT NULL AND away_score IS NOT NULL AS played",
    )
    game_counts = (
        null_safe_join(team_counts, games, ["game_id"], "left")
        .unionByName(games, allowMissingColumns=True)
        .groupBy("game_id", "played")
        .agg(
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            F.expr("coalesce(sum(n_plays), 0) AS n_plays"),
            F.expr(
                "sum(if(struct(season, week, posteam) = home, n_rows, 0)) AS home_rows"
            ),
            F.expr(
                "sum(if(struct(season, week, posteam) = away, n_rows, 0)) AS away_rows"
            ),
        )
    )
    status_sql = f"""
        CASE
            WHEN played IS NULL THEN 'unscheduled'
            WHEN n_rows = 0 THEN if(played, 'missing_plays', 'unplayed')
            WHEN least(home_rows, away_rows) < {min_plays} THEN 'thin'
            ELSE 'ok'
        END AS status
    """
    return game_counts.selectExpr(
        "game_id", status_sql, "n_rows", "n_plays", "home_rows", "away_rows"
    )
