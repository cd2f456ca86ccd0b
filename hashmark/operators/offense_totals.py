"""Weekly offense statistics as additive aggregates that support exact retraction of plays.

Summing doubles would leave rounding error behind after a play is retracted, so EPA is summed as decimals. Outliers
that would overflow the decimal type are scaled down by powers of 1e9 and summed in a separate bucket per scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.plays import label_plays
from hashmark.operators.team_weeks import TEAM_WEEK_KEYS

_BUCKET_KEYS = ("is_pass", "is_rush", "scale")
_SUM_COLUMNS = ("n", "n_epa", "epa_sum")


def play_contributions(plays: DataFrame, sign: int = 1) -> DataFrame:
    """Return each play's contribution to its team-week totals. Pass `sign=-1` to retract the plays."""
    scaled = label_plays(plays).withColumn(
        "scale", F.expr("if(abs(epa) >= 1e9, int(log10(abs(epa)) / 9), 0)")
    )
    return scaled.selectExpr(
        "season",
        "week",
        "posteam AS team",
        *_BUCKET_KEYS,
        f"{sign}L AS n",
        f"if(epa IS NULL, 0L, {sign}L) AS n_epa",
        f"({sign} * epa / pow(1e9, scale))::decimal(28, 18) AS epa_sum",
    )


def weeks_to_contributions(team_weeks: DataFrame) -> DataFrame:
    """Explode the output of `weeks_from` back into contribution rows."""
    return team_weeks.selectExpr(*TEAM_WEEK_KEYS, "inline(totals)")


def weeks_from(contributed: DataFrame) -> DataFrame:
    """Aggregate contributions into the `offense_weeks` columns and their underlying `totals`.

    A team-week whose plays have all been retracted is kept with 0 plays.
    """
    buckets = contributed.groupBy(*TEAM_WEEK_KEYS, *_BUCKET_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )

    def mean_epa_sql(condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        return f"try_divide(sum(double(epa_sum) * pow(1e9, scale)) {filter_clause}, sum(n_epa) {filter_clause})"

    return buckets.groupBy(*TEAM_WEEK_KEYS).agg(
        F.expr("sum(n) AS plays"),
        F.expr(f"{mean_epa_sql('true')} AS epa_per_play"),
        F.expr("sum(if(is_pass, n, 0)) AS pass_plays"),
        F.expr("sum(if(is_rush, n, 0)) AS rush_plays"),
        F.expr(f"{mean_epa_sql('is_pass')} AS pass_epa"),
        F.expr(f"{mean_epa_sql('is_rush')} AS rush_epa"),
        F.expr("try_divide(sum(if(is_pass, n, 0)), sum(n)) AS pass_rate"),
        F.expr(
            f"collect_list(struct({', '.join([*_BUCKET_KEYS, *_SUM_COLUMNS])})) FILTER (WHERE n > 0) AS totals"
        ),
    )
