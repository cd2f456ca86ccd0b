"""League-wide expectations by down, distance and field position. Inputs are labelled plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numeric import safe_mean
from hashmark.toolkit.joins import broadcast_if_small, hint_by_size, null_safe_join

SITUATION_KEYS = ("season", "down", "ydstogo_bin", "yardline_bin")


def expected_pass(plays: DataFrame) -> DataFrame:
    """Compute the mean of the provider's pass probability per season and situation."""
    return plays.groupBy(*SITUATION_KEYS).agg(F.expr("avg(xpass) AS exp_pass_prob"))


def with_expected_pass(
    plays: DataFrame, expectations: DataFrame | None = None
) -> DataFrame:
    """Add `exp_pass_prob` to every play, broadcasting the lookup table when it is small to avoid shuffling the plays.

    By default the expectations are computed from `plays`, including later weeks. Pass a stored table built
    from earlier plays to avoid look-ahead bias.
    """
    lookup = (
        broadcast_if_small(expected_pass(plays))
        if expectations is None
        else hint_by_size(expectations)
    )
    return null_safe_join(plays, lookup, SITUATION_KEYS, "left")


def efficiency_by_situation(plays: DataFrame) -> DataFrame:
    """Compare each offense's mean EPA on valid plays with the league mean, per situation."""
    valid_plays = plays.filter(
        "is_valid_model_play AND season IS NOT NULL AND posteam IS NOT NULL AND down IS NOT NULL"
    )
    team_stats = valid_plays.groupBy(*SITUATION_KEYS, "posteam").agg(
        F.expr("count(*) AS plays"), safe_mean("epa").alias("mean_epa")
    )
    league_means = valid_plays.groupBy(*SITUATION_KEYS).agg(
        safe_mean("epa").alias("league_epa")
    )
    return team_stats.join(
        broadcast_if_small(league_means), list(SITUATION_KEYS)
    ).selectExpr(
        "season",
        "posteam AS team",
        *SITUATION_KEYS[1:],
        "plays",
        "mean_epa",
        "league_epa",
        "mean_epa - league_epa AS epa_over_league",
    )
