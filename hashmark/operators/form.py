"""Team form features: moving averages over prior weeks, excluding the current week to avoid leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hashmark.settings import EWM_ALPHA, ROLLING_WEEKS

DEFENSE_FORM_STATS = ("epa_per_play", "pass_epa", "rush_epa", "pass_rate")
OFFENSE_FORM_STATS = (*DEFENSE_FORM_STATS, "proe", "rroe")

# Matches any form column name, with or without a role prefix.
FORM_NAME_PATTERN = r"(^|_)(cume|roll\d+|ewm)_"


def form_columns(stats: Sequence[str], rolling_weeks: int = ROLLING_WEEKS) -> list[str]:
    """Return the names of the columns added by `with_form`, in order."""
    return [
        f"{prefix}_{stat}"
        for stat in stats
        for prefix in ("cume", f"roll{rolling_weeks}", "ewm")
    ]


def with_form(
    weekly_stats: DataFrame,
    stats: Sequence[str],
    series: Sequence[str] = ("season", "team"),
    rolling_weeks: int = ROLLING_WEEKS,
    alpha: float = EWM_ALPHA,
) -> DataFrame:
    """Add the season-to-date, rolling and exponentially weighted mean of each statistic.

    `weekly_stats` has one row per series and week, so the number of weeks bounds each window partition. Frames are
    row-based: a bye week is not counted, but a week with a null statistic is. All columns share one shuffle and one sort.
    """
    if not 0 < alpha < 1:
        raise ValueError(
            "The weight of the newest week must lie strictly between 0 and 1."
        )
    window = f"PARTITION BY {', '.join(series)} ORDER BY week NULLS LAST"
    prior_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    rolling_window = f"{window} ROWS BETWEEN {rolling_weeks} PRECEDING AND 1 PRECEDING"
    cumulative_window = f"{window} ROWS UNBOUNDED PRECEDING"

    # A value k rows after the previous non-null value is combined with the exponential mean in the ratio
    # alpha to (1 - alpha)^k. This equals a weighted mean whose total weight grows by that ratio with each value.
    # At the default alpha, the weights fit in a double for well over a thousand rows.
    growth_exprs = []
    weight_exprs = []
    mean_exprs = []
    for stat in stats:
        row_idx = f"if({stat} IS NULL, NULL, _slot)"
        growth_exprs.append(
            f"{alpha!r}d / pow({1 - alpha!r}d, {row_idx} - max({row_idx}) OVER ({prior_window})) AS _growth_{stat}"
        )
        total_weight = f"exp(sum(log1p(_growth_{stat})) OVER ({cumulative_window}))"
        weight = f"coalesce({total_weight} * _growth_{stat} / (1 + _growth_{stat}), 1)"
        weight_exprs.append(f"if({stat} IS NULL, NULL, {weight}) AS _weight_{stat}")
        cume_col, rolling_col, ewm_col = form_columns([stat], rolling_weeks)
        mean_exprs += [
            f"avg({stat}) OVER ({prior_window}) AS {cume_col}",
            f"avg({stat}) OVER ({rolling_window}) AS {rolling_col}",
            f"sum(_weight_{stat} * {stat}) OVER ({prior_window}) / sum(_weight_{stat}) OVER ({prior_window}) AS {ewm_col}",
        ]
    return (
        weekly_stats.selectExpr("*", f"row_number() OVER ({window}) AS _slot")
        .selectExpr("*", *growth_exprs)
        .selectExpr(*weekly_stats.columns, *weight_exprs)
        .selectExpr(*weekly_stats.columns, *mean_exprs)
    )
