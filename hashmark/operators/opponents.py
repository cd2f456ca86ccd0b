"""Efficiency and rate metrics adjusted for the strength of prior opponents.

`within` lists the grouping columns for comparing teams: the season by default, or any finer grouping of its plays.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.plays import is_turnover
from hashmark.operators.cutoffs import batch_cutoff_weeks
from hashmark.operators.team_weeks import explode_play_sides
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join
from hashmark.toolkit.scratch import materialize

OPPOSITE_SIDE = "if(side = 'offense', 'defense', 'offense')"
_MATCHUP_KEYS = ("week", "posteam", "defteam")


def meetings(plays: DataFrame, within: Sequence[str] = ("season",)) -> DataFrame:
    """Aggregate play count and total EPA per weekly offense-defense matchup, the only input the ratings need."""
    complete_plays = plays.dropna(subset=[*within, *_MATCHUP_KEYS, "epa"])
    return complete_plays.groupBy(*within, *_MATCHUP_KEYS).agg(
        F.expr("count(*) AS plays"), F.expr("sum(epa) AS total_epa")
    )


def explode_matchup_sides(matchups: DataFrame) -> DataFrame:
    """Explode each matchup into one row per side, with that side's `team` and `opponent`."""
    return explode_play_sides(matchups).withColumn(
        "opponent", F.expr("if(side = 'offense', defteam, posteam)")
    )


def adjust_for_opponents(
    plays: DataFrame, within: Sequence[str] = ("season",)
) -> DataFrame:
    """Compute each team's opponent-adjusted EPA gained and allowed before each week it plays.

    Opponents are rated as of that same week, whether or not they play in it.
    """
    return _compute_adjusted_means(
        meetings(plays, within).withColumnRenamed("total_epa", "total"), within, "epa"
    )


def adjust_by_play_kind(plays: DataFrame) -> DataFrame:
    """Apply `adjust_for_opponents` to labelled plays per `play_kind` ('pass' or 'rush'). A play may count as both."""
    plays_by_kind = plays.selectExpr(
        "*",
        "stack(2, if(is_pass, 'pass', NULL), if(is_rush, 'rush', NULL)) AS play_kind",
    )
    return adjust_for_opponents(plays_by_kind, within=("play_kind", "season"))


def adjust_rates(plays: DataFrame) -> DataFrame:
    """Compute opponent-adjusted rates per `metric` from labelled plays with an `exp_pass_prob` column.

    The adjustment is the same as in `adjust_for_opponents`. 'proe' and 'rroe' are the pass and rush rates over
    expected, on plays with a non-null `exp_pass_prob`. 'turnover' is the turnover rate over all plays.
    """
    matchups = (
        plays.dropna(subset=["season", *_MATCHUP_KEYS])
        .groupBy("season", *_MATCHUP_KEYS)
        .agg(
            F.expr("count(exp_pass_prob) AS judged"),
            F.expr("sum(int(is_pass) - exp_pass_prob) AS surplus"),
            F.expr("count(*) AS snaps"),
            F.count_if(is_turnover()).cast("double").alias("lost"),
        )
    )
    unpivot_sql = "stack(2, 'proe', judged, surplus, 'turnover', snaps, lost)"
    unpivoted = matchups.selectExpr(
        "season", *_MATCHUP_KEYS, f"{unpivot_sql} AS (metric, plays, total)"
    )
    adjusted = _compute_adjusted_means(unpivoted, ("metric", "season"), "rate")
    # The adjustment is linear and a play's 'rroe' is its negated 'proe', so a single pass computes both.
    exploded_metric = F.expr(
        "explode(if(metric = 'proe', array('proe', 'rroe'), array(metric)))"
    )
    rate_columns = [name for name in adjusted.columns if name.endswith("_rate")]
    return adjusted.withColumn("metric", exploded_metric).selectExpr(
        "season",
        "week",
        "team",
        "metric",
        *(
            f"if(metric = 'rroe', 0 - {name}, {name}) AS {name}"
            for name in rate_columns
        ),
    )


def _compute_adjusted_means(
    matchups: DataFrame, within: Sequence[str], suffix: str
) -> DataFrame:
    """Compute opponent-adjusted means from each matchup's `total` and `plays`. Metric column names end in `suffix`."""
    week_keys = [*within, "week"]
    team_week_keys = [*within, "week", "team"]
    matchups = materialize(matchups, "meetings")
    calendar = _distinct_weeks(matchups, within)
    ratings = materialize(
        _cumulative_team_ratings(matchups, calendar, within), "standings"
    )
    batches = batch_cutoff_weeks(calendar, "later_week")
    opponent_means = reduce(
        DataFrame.union,
        (
            _mean_opponent_ratings(matchups, ratings, within, cutoffs)
            for cutoffs in batches
        ),
    )
    league = matchups.groupBy(*week_keys).agg(
        F.expr("sum(plays) AS plays"), F.expr("sum(total) AS total")
    )
    league = broadcast_if_small(
        league.selectExpr(
            *week_keys, f"{_prior_weeks_mean('total', 'plays', within)} AS league"
        )
    )
    joined = (
        ratings.filter("is_playing")
        .join(opponent_means, team_week_keys, "left")
        .join(league, week_keys)
    )
    return joined.selectExpr(
        *team_week_keys,
        f"league AS league_{suffix}",
        f"gained AS off_{suffix}",
        f"allowed AS def_{suffix}",
        f"defenses AS opp_def_{suffix}",
        f"offenses AS opp_off_{suffix}",
        f"gained - defenses + league AS adj_off_{suffix}",
        f"allowed - offenses + league AS adj_def_{suffix}",
    )


def _mean_opponent_ratings(
    matchups: DataFrame, ratings: DataFrame, within: Sequence[str], cutoffs: list[int]
) -> DataFrame:
    """Compute the play-weighted mean rating of the `defenses` and `offenses` each team faced before each cutoff week.

    Each opponent's ratings are pivoted into arrays on one row, so a matchup is joined once rather than once per cutoff.
    """

    def pivot_by_week_sql(column: str) -> str:
        return f"array({', '.join(f'max(if(week = {week}, {column}, NULL))' for week in cutoffs)}) AS {column}"

    opponent_ratings = ratings.groupBy(*within, F.expr("team AS opponent")).agg(
        F.expr(pivot_by_week_sql("gained")), F.expr(pivot_by_week_sql("allowed"))
    )
    means_sql = ", ".join(
        f"try_divide(sum(if(week < {week}, plays * standing[{i}], NULL)), sum(if(week < {week}, plays, 0)))"
        for i, week in enumerate(cutoffs)
    )
    return (
        null_safe_join(
            explode_matchup_sides(matchups), opponent_ratings, [*within, "opponent"]
        )
        .withColumn("standing", F.expr("if(side = 'offense', allowed, gained)"))
        .groupBy(*within, "team", "side")
        .agg(F.expr(f"array({means_sql}) AS means"))
        .groupBy(*within, "team")
        .agg(
            F.expr("any_value(means) FILTER (WHERE side = 'offense') AS defenses"),
            F.expr("any_value(means) FILTER (WHERE side = 'defense') AS offenses"),
        )
        .select("*", F.posexplode(F.lit(cutoffs)).alias("k", "week"))
        .selectExpr(
            *within,
            "week",
            "team",
            "defenses[k] AS defenses",
            "offenses[k] AS offenses",
        )
    )


def _cumulative_team_ratings(
    matchups: DataFrame, calendar: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Compute each team's per-play `gained` and `allowed` before every week, using running sums."""
    sides = explode_play_sides(matchups)
    team_keys = [*within, "team"]
    week_spine = (
        sides.select(*team_keys)
        .distinct()
        .join(calendar, list(within))
        .withColumnRenamed("later_week", "week")
    )
    sum_exprs = [
        f"{_sum_for_side(side, name)} AS {side}_{name}"
        for side in ("offense", "defense")
        for name in ("total", "plays")
    ]
    weekly_totals = (
        sides.unionByName(week_spine, allowMissingColumns=True)
        .groupBy(*team_keys, "week")
        .agg(F.expr("count(side) > 0 AS is_playing"), *map(F.expr, sum_exprs))
    )
    return weekly_totals.selectExpr(
        *team_keys,
        "week",
        "is_playing",
        f"{_prior_weeks_mean('offense_total', 'offense_plays', team_keys)} AS gained",
        f"{_prior_weeks_mean('defense_total', 'defense_plays', team_keys)} AS allowed",
    )


def _distinct_weeks(df: DataFrame, within: Sequence[str]) -> DataFrame:
    return broadcast_if_small(df.selectExpr(*within, "week AS later_week").distinct())


def _prior_weeks_mean(
    total_column: str, count_column: str, partition_keys: Sequence[str]
) -> str:
    window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"try_divide(sum({total_column}) {window}, sum({count_column}) {window})"


def _sum_for_side(side: str, column: str) -> str:
    return f"sum({column}) FILTER (WHERE side = '{side}')"
