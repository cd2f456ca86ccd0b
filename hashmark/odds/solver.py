"""Solve for a market's parameter with Newton's method: over an array column for small markets, distributed for large ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.odds.methods import RootEquation
from hashmark.toolkit.joins import broadcast_if_small, null_safe_join

# Convergence takes about ten iterations. A market that has not converged by this limit is marked unsolvable, not priced.
MAX_STEPS = 40


def solve_array(equation: RootEquation, probs_column: str) -> str:
    """Return SQL for the root over the array column `probs_column`. It evaluates to null if no root is found in range."""
    term, slope = (
        formula.format(x="state.x") for formula in (equation.term, equation.slope)
    )
    step = equation.step.format(f="sums.f", df="sums.df")
    root_sql = f"""aggregate(
        sequence(1, {MAX_STEPS}),
        struct({equation.low}d AS x, 1d AS step),
        (state, _) -> if(
            {_should_iterate(equation, "state.x", "state.step")},
            aggregate(
                {probs_column},
                struct(0d AS f, 0d AS df),
                (sums, p) -> struct(sums.f + {term} AS f, sums.df + {slope} AS df),
                sums -> struct(state.x + {step} AS x, {step} AS step)
            ),
            state
        ),
        state -> {_root_if_converged(equation, "state.x", "state.step")}
    )"""
    return f"if(m = 0, {equation.neutral}d, {root_sql})"


def solve_rows(equation: RootEquation, outcomes: DataFrame) -> DataFrame:
    """Return the root `x` for each market in a table of outcomes with `market_id`, `p`, `m` and `g`.

    Each iteration is one sum over the outcomes with map-side aggregation, so no market has to fit in a single task.
    """
    is_active = _should_iterate(equation, "x", "step")
    step = equation.step.format(
        f=f"sum({equation.term})", df=f"sum({equation.slope})"
    ).format(x="x")
    initial_state = (
        outcomes.select("market_id", "m", "g")
        .distinct()
        .selectExpr("*", f"{equation.low}d AS x", "1d AS step")
    )
    state = broadcast_if_small(initial_state)
    for _ in range(MAX_STEPS):
        if state.filter(is_active).isEmpty():
            break
        updated = (
            null_safe_join(
                outcomes.select("market_id", "p"),
                state.filter(is_active),
                ["market_id"],
            )
            .groupBy("market_id", "m", "g", "x")
            .agg(F.expr(f"{step} AS step"))
            .selectExpr("market_id", "m", "g", "x + step AS x", "step")
        )
        state = broadcast_if_small(
            updated.unionByName(state.filter(f"NOT {is_active}"))
        )
    return state.selectExpr(
        "market_id",
        f"if(m = 0, {equation.neutral}d, {_root_if_converged(equation, 'x', 'step')}) AS x",
    )


def _should_iterate(equation: RootEquation, x: str, step: str) -> str:
    """Return a SQL predicate that is true while the step exceeds the tolerance and `x` is within the upper bound.

    Convergence is quadratic, so a relative tolerance of 1e-8 gives full double precision.
    """
    return f"coalesce({step} > 1e-8 * abs({x}) AND {x} <= {equation.high}d, false)"


def _root_if_converged(equation: RootEquation, x: str, step: str) -> str:
    low = f"{equation.low}d"
    high = f"{equation.high}d"
    has_converged = f"NOT {_should_iterate(equation, x, step)} AND {x} BETWEEN {low} - 1e-14 AND {high} + 1e-14"
    return f"if({has_converged}, least(greatest({x}, {low}), {high}), NULL)"
