"""Reconcile two providers' feeds play by play, to show the impact of switching to the fallback feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.plays import STANDARD_TYPES, normalize_plays
from hashmark.toolkit.partitions import (
    estimate_num_partitions,
    scanning_in,
    with_min_shuffle_partitions,
)
from hashmark.toolkit.scratch import materialize

FEEDS = ("primary", "fallback")

# The fallback provider has no EPA or yards to go, so those columns are not compared.
COMPARED_COLUMNS = tuple(
    sorted(STANDARD_TYPES.keys() - {"play_id", "game_id", "epa", "ydstogo"})
)

# Providers count attempts differently, so these columns are compared as booleans.
_FLAG_COLUMNS = ("pass", "rush")


def compare_plays(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return one row per game and play in either feed, with `in_primary`, `in_fallback` and, if in both, `differences`.

    The feeds are matched in a single aggregation, which also deduplicates them before the shuffle. Comparisons are
    null-safe, and numbers and strings must match exactly.
    """
    primary_plays, fallback_plays = (
        normalize_plays(feed).select(
            "game_id", "play_id", F.struct(*COMPARED_COLUMNS).alias(f"{name}_play")
        )
        for name, feed in zip(FEEDS, (primary, fallback))
    )
    agg_exprs = (
        F.any_value(f"{name}_play", True).alias(f"{name}_play") for name in FEEDS
    )
    paired = (
        primary_plays.unionByName(fallback_plays, allowMissingColumns=True)
        .groupBy("game_id", "play_id")
        .agg(*agg_exprs)
    )
    in_primary, in_fallback = (F.isnotnull(f"{name}_play") for name in FEEDS)
    differences = F.when(
        in_primary & in_fallback,
        F.array_compact(F.array(*map(_column_diff, COMPARED_COLUMNS))),
    )
    columns = {
        "in_primary": in_primary,
        "in_fallback": in_fallback,
        "differences": differences,
    }
    return paired.withColumns(columns).select("game_id", "play_id", *columns)


def materialize_comparison(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Materialize `compare_plays`, with the partition count scaled to the size of the feeds.

    Partition size matters because the aggregation sorts all of a task's plays, both before and after the shuffle.
    """
    n_partitions = estimate_num_partitions(
        normalize_plays(primary).union(normalize_plays(fallback))
    )
    with scanning_in(primary.sparkSession, n_partitions):
        return materialize(
            with_min_shuffle_partitions(compare_plays(primary, fallback), n_partitions),
            "compared",
        )


def _column_diff(column: str) -> Column:
    values = [F.col(f"{name}_play")[column] for name in FEEDS]
    primary_value, fallback_value = (
        [F.coalesce(value, F.lit(0)) != 0 for value in values]
        if column in _FLAG_COLUMNS
        else values
    )
    string_values = (
        value.cast("string").alias(f"{name}_value")
        for name, value in zip(FEEDS, values)
    )
    return F.when(
        ~primary_value.eqNullSafe(fallback_value),
        F.struct(F.lit(column).alias("column_name"), *string_values),
    )


def disagreements(comparison: DataFrame) -> DataFrame:
    """Return one row per play and mismatched column, with both feeds' values as strings."""
    return comparison.select("game_id", "play_id", F.inline("differences"))


def unmatched_plays(comparison: DataFrame) -> DataFrame:
    """Return the plays present in only one `feed`."""
    unmatched = comparison.filter("in_primary != in_fallback")
    return unmatched.selectExpr(
        "game_id", "play_id", "if(in_primary, 'primary', 'fallback') AS feed"
    )


def summarize_games(comparison: DataFrame) -> DataFrame:
    """Summarize each game: play counts per feed, matched and differing counts, differing columns, and a `status`."""
    diff_exprs = (
        f"if(bool_or(array_contains(differences.column_name, '{name}')), '{name}', NULL)"
        for name in COMPARED_COLUMNS
    )
    games = comparison.groupBy("game_id").agg(
        F.expr("count_if(in_primary) AS n_primary"),
        F.expr("count_if(in_fallback) AS n_fallback"),
        F.expr("count_if(in_primary AND in_fallback) AS n_matched"),
        F.expr("count_if(size(differences) > 0) AS n_differing"),
        F.expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns"),
    )
    status_sql = """
        CASE
            WHEN n_fallback = 0 THEN 'primary_only'
            WHEN n_primary = 0 THEN 'fallback_only'
            WHEN n_matched = greatest(n_primary, n_fallback) AND n_differing = 0 THEN 'equal'
            ELSE 'different'
        END AS status
    """
    return games.selectExpr("game_id", status_sql, "* EXCEPT (game_id)")
