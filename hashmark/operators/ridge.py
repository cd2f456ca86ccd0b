"""Joint offense and defense ratings: a ridge regression of play EPA on the two teams.

A *unit* is one team's offense or defense, and its `weight` is its play count plus the penalty. The normal
equation for each unit is:

    weight * effect + (sum over its matchups of plays * opponent's effect) = its total EPA above the league mean

The system is strictly diagonally dominant with a margin equal to the penalty, so the maximum residual divided by
the penalty bounds the error of every effect.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.cutoffs import batch_cutoff_weeks
from hashmark.operators.opponents import OPPOSITE_SIDE, explode_matchup_sides, meetings
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join
from hashmark.toolkit.linear_systems import solve_sparse
from hashmark.toolkit.nested_systems import solve_nested
from hashmark.toolkit.scratch import materialize

PENALTY = 100.0
TOLERANCE = 1e-8


def season_effects(plays: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Fit team ratings on each full season. A negative `def_effect` indicates a good defense."""
    return fit_team_effects(
        materialize(meetings(plays), "meetings"), ["season"], penalty
    )


def weekly_effects(
    plays: DataFrame, penalty: float = PENALTY, weeks: DataFrame | None = None
) -> DataFrame:
    """Fit team ratings before each week, using the season's prior weeks. Weeks are solved together in batches.

    Ratings are returned for the weeks in `weeks`, or by default for every week that has plays.
    """
    _check_penalty(penalty)
    matchups = materialize(meetings(plays), "meetings")
    calendar = broadcast_if_small(
        (matchups if weeks is None else weeks).select("season", "week").distinct()
    )
    effects = reduce(
        DataFrame.union,
        (
            _fit_effects_by_cutoff(matchups, cutoffs, penalty)
            for cutoffs in batch_cutoff_weeks(calendar)
        ),
    )
    return effects.join(calendar, ["season", "week"], "semi")


def fit_team_effects(
    matchups: DataFrame, keys: Sequence[str], penalty: float = PENALTY
) -> DataFrame:
    """Fit one regression per `keys` group to the matchup totals from `meetings`.

    Non-league opponents connect all of a season's teams, so a regression cannot be split into independent components.
    """
    _check_penalty(penalty)
    keys = list(keys)
    league_means = broadcast_if_small(
        matchups.groupBy(*keys).agg(F.expr("sum(total_epa) / sum(plays) AS league_epa"))
    )
    sides = explode_matchup_sides(matchups)
    nodes = _build_nodes(sides.join(league_means, keys), keys, penalty)
    effects = (
        solve_sparse(
            nodes,
            _build_edge_weights(sides, nodes, keys),
            keys,
            max_residual=TOLERANCE * penalty,
        )
        .groupBy(*keys, "team")
        .agg(
            F.expr("sum(if(side = 'offense', plays, 0)) AS off_plays"),
            F.expr("sum(if(side = 'defense', plays, 0)) AS def_plays"),
            F.expr("sum(if(side = 'offense', solution, 0)) AS off_effect"),
            F.expr("sum(if(side = 'defense', solution, 0)) AS def_effect"),
        )
    )
    return effects.join(league_means, keys).selectExpr(
        *keys,
        "team",
        "off_plays",
        "def_plays",
        "league_epa",
        "off_effect",
        "def_effect",
    )


def _check_penalty(penalty: float) -> None:
    if not penalty > 0:
        raise ValueError("The ridge penalty must be positive.")


def _fit_effects_by_cutoff(
    matchups: DataFrame, cutoffs: list[int], penalty: float
) -> DataFrame:
    """Fit one regression per season and cutoff week. Each matchup is stored once and shared by all later cutoffs."""
    matchups = matchups.filter(f"week < {cutoffs[-1]}")
    teams = _team_totals_by_cutoff(matchups, cutoffs, penalty)
    for team_column, id_column in (("posteam", "x_unit"), ("defteam", "y_unit")):
        matchups = null_safe_join(
            matchups,
            teams.selectExpr(
                "season", f"team AS {team_column}", f"unit AS {id_column}"
            ),
            ["season", team_column],
        )
    first_system_sql = " + ".join(f"int(week >= {week})" for week in cutoffs)
    edges = materialize(
        matchups.selectExpr(
            "x_unit",
            "y_unit",
            "plays AS strength",
            f"{first_system_sql} AS first_system",
        ),
        "links",
    )
    solutions = solve_nested(
        teams, edges, ["season"], len(cutoffs), max_residual=TOLERANCE * penalty
    )
    weekly_solutions = solutions.withColumn("week", F.lit(cutoffs)).selectExpr(
        "season",
        "team",
        "inline(arrays_zip(week, off_plays, def_plays, league_epa, x, y))",
    )
    return weekly_solutions.filter("off_plays + def_plays > 0").selectExpr(
        "season",
        "week",
        "team",
        "off_plays",
        "def_plays",
        "league_epa",
        "x AS off_effect",
        "y AS def_effect",
    )


def _team_totals_by_cutoff(
    matchups: DataFrame, cutoffs: list[int], penalty: float
) -> DataFrame:
    """Return one row per season and team, with arrays indexed by cutoff. The unknowns are x (offense) and y (defense)."""

    def prior_sums_sql(column: str, condition: str = "true") -> str:
        return f"array({', '.join(f'sum(if(week < {week} AND {condition}, {column}, 0))' for week in cutoffs)})"

    means_sql = f"zip_with({prior_sums_sql('total_epa')}, {prior_sums_sql('plays')}, (total, n) -> try_divide(total, n)) AS league_epa"
    league_means = broadcast_if_small(matchups.groupBy("season").agg(F.expr(means_sql)))
    sum_exprs, equation_exprs = [], []
    for side_filter, prefix, variable in (
        ("side = 'offense'", "off", "x"),
        ("side = 'defense'", "def", "y"),
    ):
        sum_exprs += [
            f"{prior_sums_sql('plays', side_filter)} AS {prefix}_plays",
            f"{prior_sums_sql('total_epa', side_filter)} AS {prefix}_epa",
        ]
        equation_exprs += [
            f"transform({prefix}_plays, n -> n + {float(penalty)!r}d) AS {variable}_weight",
            f"transform({prefix}_plays, (n, k) -> {prefix}_epa[k] - n * coalesce(league_epa[k], 0)) AS {variable}_target",
        ]
    totals = (
        explode_matchup_sides(matchups)
        .groupBy("season", "team")
        .agg(*map(F.expr, sum_exprs))
        .join(league_means, "season")
    )
    teams = totals.selectExpr(
        "* EXCEPT (off_epa, def_epa)",
        *equation_exprs,
        "monotonically_increasing_id() AS unit",
    )
    return materialize(teams, "units")


def _build_nodes(sides: DataFrame, keys: list[str], penalty: float) -> DataFrame:
    totals = sides.groupBy(*keys, "side", "team").agg(
        F.expr("sum(plays) AS plays"),
        F.expr(f"sum(plays) + {float(penalty)!r}d AS weight"),
        F.expr("sum(total_epa - plays * league_epa) AS target"),
    )
    # Materialize the non-deterministic IDs before use so that a task retry cannot change them.
    return materialize(
        totals.selectExpr("*", "monotonically_increasing_id() AS unit"), "units"
    )


def _build_edge_weights(
    sides: DataFrame, nodes: DataFrame, keys: list[str]
) -> DataFrame:
    src_nodes = nodes.selectExpr(*keys, "side", "team", "unit")
    dst_nodes = nodes.selectExpr(
        *keys,
        f"{OPPOSITE_SIDE} AS side",
        "team AS opponent",
        "unit AS receiver",
        "weight",
    )
    edges = null_safe_join(
        null_safe_join(sides, src_nodes, [*keys, "side", "team"]),
        dst_nodes,
        [*keys, "side", "opponent"],
    )
    return edges.selectExpr("unit", "receiver", "plays / weight AS share")
