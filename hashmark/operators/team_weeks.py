"""Weekly offensive and defensive statistics per team, computed from labelled plays.

All statistics support map-side partial aggregation, so a team with a disproportionate share of the plays does not
skew the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numeric import safe_divide
from hashmark.functions.plays import is_turnover
from hashmark.settings import MIN_PLAYS
from hashmark.toolkit.partitions import repartition_by_keys

TEAM_WEEK_KEYS = ("season", "week", "team")
SIDE_TEAM_WEEK_KEYS = ("side", *TEAM_WEEK_KEYS)

WEEKLY_STATS = {
    "plays": "count(*)",
    "epa_per_play": "avg(epa)",
    "pass_plays": "count_if(is_pass)",
    "rush_plays": "count_if(is_rush)",
    "pass_epa": "avg(epa) FILTER (WHERE is_pass)",
    "rush_epa": "avg(epa) FILTER (WHERE is_rush)",
    "pass_rate": "count_if(is_pass) / count(*)",
}


def _weekly_stat_exprs() -> list[Column]:
    return [F.expr(f"{agg_expr} AS {name}") for name, agg_expr in WEEKLY_STATS.items()]


def explode_play_sides(plays: DataFrame) -> DataFrame:
    """Explode each play into an offense row and a defense row, adding `side` and `team` columns."""
    return plays.selectExpr(
        "*", "stack(2, 'offense', posteam, 'defense', defteam) AS (side, team)"
    )


def offense_weeks(plays: DataFrame) -> DataFrame:
    """Aggregate volume, efficiency and pass rate per offense and week."""
    return (
        plays.withColumnRenamed("posteam", "team")
        .groupBy(*TEAM_WEEK_KEYS)
        .agg(*_weekly_stat_exprs())
    )


def defense_weeks(plays: DataFrame) -> DataFrame:
    """Aggregate the statistics allowed per defense and week, in columns suffixed with `_def`."""
    defense_stats = (
        plays.withColumnRenamed("defteam", "team")
        .groupBy(*TEAM_WEEK_KEYS)
        .agg(*_weekly_stat_exprs())
    )
    return defense_stats.withColumnsRenamed(
        {name: f"{name}_def" for name in WEEKLY_STATS}
    )


def side_weeks(plays: DataFrame) -> DataFrame:
    """Aggregate weekly offense and defense statistics in a single pass. Also supports streaming DataFrames."""
    return (
        explode_play_sides(plays)
        .groupBy(*SIDE_TEAM_WEEK_KEYS)
        .agg(*_weekly_stat_exprs())
    )


def clean_side_weeks(plays: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Compute `side_weeks` from valid, deduplicated plays, keeping groups with at least `min_plays` plays."""
    keys = ("play_id", "season", "week", "posteam", "defteam")
    deduplicated = repartition_by_keys(
        plays.filter("is_valid_model_play").select(*keys, "epa", "is_pass", "is_rush"),
        *keys,
    ).distinct()
    return side_weeks(deduplicated).filter(f"plays >= {min_plays}")


def weeks_over_expected(
    plays: DataFrame, keys: tuple[str, ...], min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Aggregate weekly statistics with pass and rush rates over expected. Requires an `exp_pass_prob` column."""
    weekly_stats = plays.groupBy(*keys).agg(
        *_weekly_stat_exprs(), F.expr("avg(exp_pass_prob) AS exp_pass_rate")
    )
    return with_rates_over_expected(weekly_stats.filter(f"plays >= {min_plays}"))


def with_rates_over_expected(weekly_stats: DataFrame) -> DataFrame:
    """Add `proe` and `rroe`. Every non-pass play counts as a rush here, so `rroe` equals `-proe`."""
    return weekly_stats.selectExpr(
        "*", "pass_rate - exp_pass_rate AS proe", "exp_pass_rate - pass_rate AS rroe"
    )


def turnover_weeks(plays: DataFrame) -> DataFrame:
    """Count giveaways and takeaways per team and week. A rate is 0 if the team had no plays on that side."""
    counts = (
        explode_play_sides(plays.withColumn("turnover", is_turnover()))
        .filter("season IS NOT NULL AND week IS NOT NULL AND team IS NOT NULL")
        .groupBy(*TEAM_WEEK_KEYS)
        .agg(
            F.expr("count_if(side = 'offense') AS off_plays"),
            F.expr("count_if(side = 'offense' AND turnover) AS giveaways"),
            F.expr("count_if(side = 'defense') AS def_plays"),
            F.expr("count_if(side = 'defense' AND turnover) AS takeaways"),
        )
    )
    return counts.withColumns(
        {
            "turnover_margin": F.expr("takeaways - giveaways"),
            "giveaway_rate": safe_divide("giveaways", "off_plays"),
            "takeaway_rate": safe_divide("takeaways", "def_plays"),
        }
    )
