"""Build the game table: one row per regular-season game with both teams' statistics and form features."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.form import (
    DEFENSE_FORM_STATS,
    FORM_NAME_PATTERN,
    OFFENSE_FORM_STATS,
    form_columns,
    with_form,
)
from hashmark.operators.games import (
    SCHEDULE_COLUMNS,
    SCORE_COLUMNS,
    filter_regular_season,
)
from hashmark.operators.imputation import fill_with_season_means
from hashmark.operators.situations import with_expected_pass
from hashmark.operators.team_weeks import (
    SIDE_TEAM_WEEK_KEYS,
    TEAM_WEEK_KEYS,
    WEEKLY_STATS,
    explode_play_sides,
    weeks_over_expected,
)
from hashmark.settings import MIN_PLAYS
from hashmark.toolkit.joins import null_safe_join
from hashmark.toolkit.scratch import materialize

ROLES = ("home", "away")

# Map each team column in the game table (without the role prefix) to its source weekly statistic.
_OFFENSE_COLUMNS = {
    f"off_{stat}": stat
    for stat in (
        *WEEKLY_STATS,
        "exp_pass_rate",
        "proe",
        "rroe",
        *form_columns(OFFENSE_FORM_STATS),
    )
}
_DEFENSE_COLUMNS = {
    f"def_{stat}" if stat in DEFENSE_FORM_STATS else f"def_{stat}_def": stat
    for stat in (*WEEKLY_STATS, *form_columns(DEFENSE_FORM_STATS))
}

TEAM_FEATURES = tuple(
    f"{role}_{name}"
    for role in ROLES
    for name in (*_OFFENSE_COLUMNS, *_DEFENSE_COLUMNS)
)
IMPUTED_COLUMNS = (*SCORE_COLUMNS, *TEAM_FEATURES)

# Exclude the PROE and RROE form features: their expected rates use the whole season and would leak future data.
PREGAME_TEAM_FEATURES = tuple(
    name
    for name in TEAM_FEATURES
    if re.search(FORM_NAME_PATTERN, name) and not name.endswith(("_proe", "_rroe"))
)


def build_team_week_features(
    plays: DataFrame, expectations: DataFrame | None = None, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Return one row per team and week with offense and defense features, null for a side with too few plays."""
    weekly_stats = weeks_over_expected(
        explode_play_sides(with_expected_pass(plays, expectations)),
        SIDE_TEAM_WEEK_KEYS,
        min_plays,
    )
    # Repartition once so the window functions and the offense/defense pivot share a single shuffle.
    form = with_form(
        weekly_stats.repartition("season", "team"),
        OFFENSE_FORM_STATS,
        series=("season", "team", "side"),
    )
    return form.groupBy(*TEAM_WEEK_KEYS).agg(
        *(
            F.expr(f"max(if(side = '{side}', {stat}, NULL)) AS {name}")
            for side, columns in (
                ("offense", _OFFENSE_COLUMNS),
                ("defense", _DEFENSE_COLUMNS),
            )
            for name, stat in columns.items()
        )
    )


def join_both_teams(games: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """Left join both teams' features for the game's week, prefixing the columns with `home_` or `away_`."""
    for role in ROLES:
        prefixed_columns = [
            name if name in ("season", "week") else f"{role}_{name}"
            for name in team_weeks.columns
        ]
        games = null_safe_join(
            games,
            team_weeks.toDF(*prefixed_columns),
            ["season", "week", f"{role}_team"],
            "left",
        )
    return games


def matchups(
    plays: DataFrame,
    schedules: DataFrame,
    expectations: DataFrame | None = None,
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Build the game table from labelled plays, without imputation.

    Team features without `cume_`, `roll3_` or `ewm_` in their name describe the game's own week, so they are
    not known before kickoff.
    """
    games = join_both_teams(
        filter_regular_season(schedules),
        build_team_week_features(plays, expectations, min_plays),
    )
    return games.selectExpr(
        *SCHEDULE_COLUMNS,
        f"* EXCEPT ({', '.join(SCHEDULE_COLUMNS)})",
        "1d AS home_field",
    )


def game_features(
    plays: DataFrame,
    schedules: DataFrame,
    expectations: DataFrame | None = None,
    min_plays: int = MIN_PLAYS,
    impute_scores: bool = True,
) -> DataFrame:
    """Build the game table and impute missing values with season means, including scores if `impute_scores` is true."""
    games = materialize(matchups(plays, schedules, expectations, min_plays), "matchups")
    return fill_with_season_means(
        games, IMPUTED_COLUMNS if impute_scores else TEAM_FEATURES
    )
