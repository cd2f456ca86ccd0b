"""Team statistics: weekly aggregates, form and opponent-adjusted ratings."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators import ridge, team_weeks
from hashmark.operators.form import (
    DEFENSE_FORM_STATS,
    OFFENSE_FORM_STATS,
    form_columns,
    with_form,
)
from hashmark.operators.opponents import (
    adjust_by_play_kind,
    adjust_for_opponents,
    adjust_rates,
)
from hashmark.operators.situations import efficiency_by_situation, with_expected_pass
from hashmark.operators.team_weeks import TEAM_WEEK_KEYS
from hashmark.queries.plays import read_labelled_plays
from hashmark.settings import MIN_PLAYS
from hashmark.sources.tables import read_table


def team_week_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly play counts, efficiency and pass rate for each offense."""
    return team_weeks.offense_weeks(read_labelled_plays(spark, data_dir))


def team_week_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly play counts, efficiency and pass rate allowed by each defense."""
    return team_weeks.defense_weeks(read_labelled_plays(spark, data_dir))


def valid_play_team_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly offense and defense statistics, excluding kicks, penalties, spikes, kneels and duplicates."""
    return team_weeks.clean_side_weeks(read_labelled_plays(spark, data_dir))


def pass_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's weekly pass and rush rates over expected, given its game situations."""
    plays = with_expected_pass(read_labelled_plays(spark, data_dir)).withColumnRenamed(
        "posteam", "team"
    )
    return team_weeks.weeks_over_expected(plays, TEAM_WEEK_KEYS)


def offense_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's season-to-date, rolling three-week and exponentially weighted means over prior weeks."""
    form_df = with_form(pass_over_expected(spark, data_dir), OFFENSE_FORM_STATS)
    return form_df.selectExpr(*TEAM_WEEK_KEYS, *form_columns(OFFENSE_FORM_STATS))


def defense_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defense's season-to-date, rolling three-week and exponentially weighted means over prior weeks."""
    stat_columns = [f"{stat}_def" for stat in DEFENSE_FORM_STATS]
    form_df = with_form(
        team_week_defense(spark, data_dir).filter(f"plays_def >= {MIN_PLAYS}"),
        stat_columns,
    )
    return form_df.selectExpr(*TEAM_WEEK_KEYS, *form_columns(stat_columns))


def situational_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offense's EPA with the league average by down, distance and field position."""
    return efficiency_by_situation(read_labelled_plays(spark, data_dir))


def turnover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly giveaways and takeaways, as counts and per-play rates."""
    return team_weeks.turnover_weeks(read_table(spark, data_dir, "plays"))


def opponent_adjusted_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's EPA per play over prior weeks, adjusted for opponent strength."""
    return adjust_for_opponents(read_table(spark, data_dir, "plays"))


def pass_rush_adjusted_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `opponent_adjusted_epa` separately for passes and rushes, since a defense may be strong against only one."""
    return adjust_by_play_kind(read_labelled_plays(spark, data_dir))


def schedule_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted turnover rate and pass and rush rates over expected, using prior weeks."""
    return adjust_rates(with_expected_pass(read_labelled_plays(spark, data_dir)))


def ridge_team_effects(
    spark: SparkSession, data_dir: str, penalty: float = ridge.PENALTY
) -> DataFrame:
    """Fit each season's offense and defense ratings jointly with ridge regression, so each controls for the others."""
    return ridge.season_effects(read_table(spark, data_dir, "plays"), penalty)


def weekly_ridge_team_effects(
    spark: SparkSession, data_dir: str, penalty: float = ridge.PENALTY
) -> DataFrame:
    """Fit point-in-time ridge ratings from prior weeks only, so they are safe to use as pregame features."""
    return ridge.weekly_effects(read_table(spark, data_dir, "plays"), penalty).drop(
        "off_plays", "def_plays"
    )
