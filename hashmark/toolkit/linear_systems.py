"""Distributed solver for sparse, symmetric positive definite systems that are too large for a single machine.

Uses restarted s-step conjugate gradients (Chronopoulos and Gear, 1989). Each cycle builds a Krylov basis in one
query by repeatedly multiplying the residual by the matrix, with one join and one aggregation per product. A few
inner products per system then determine the linear combination of basis vectors to add to the solution.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.toolkit.joins import collect_summary, null_safe_join, create_local_df
from hashmark.toolkit.scratch import materialize

STEPS_PER_CYCLE = 8
MAX_CYCLES = 100


def solve_sparse(
    unknowns: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    max_residual: float,
    max_cycles: int = MAX_CYCLES,
) -> DataFrame:
    """Solve `weight * (solution + M solution) = target` for each group of `keys` and add `solution` to `unknowns`.

    `unknowns` has one row per unknown, with a unique numeric ID `unit`, a `weight` and a `target`. `entries` holds
    M in coordinate format: `share` is the value at row `receiver` and column `unit`. Every unknown must appear as
    a `receiver` at least once. Raises `ArithmeticError` if a system has not converged after `max_cycles`.
    """
    # Add a self-loop with a null share for each unknown to carry its earlier vector values through each aggregation.
    edges = materialize(
        entries.union(unknowns.selectExpr("unit", "unit", "NULL")), "links"
    )
    # v0 is the residual divided by the weight. The tolerance floor allows for rounding error at very large weights.
    not_converged = f"abs(v0) > greatest({max_residual!r}d / weight, 1e-14d)"
    steps = range(STEPS_PER_CYCLE)
    state = unknowns.selectExpr("*", "0d AS solution", "target / weight AS v0")
    for _ in range(max_cycles):
        vectors = state.select("unit", "v0")
        for step in steps:
            vectors = _multiply_matrix_vector(vectors, edges, step)
        state = materialize(state.drop("v0").join(vectors, "unit"), "vectors")
        state = state.join(
            _compute_step_coefficients(state, keys, not_converged), list(keys)
        ).selectExpr(
            *unknowns.columns,
            f"solution + {' + '.join(f'mix[{k}] * v{k}' for k in steps)} AS solution",
            f"v0 - ({' + '.join(f'mix[{k}] * (v{k} + v{k + 1})' for k in steps)}) AS v0",
        )
        if state.filter(not_converged).isEmpty():
            return state.drop("v0")
    raise ArithmeticError(
        f"The equations were not solved in {max_cycles * STEPS_PER_CYCLE} steps."
    )


def _multiply_matrix_vector(
    vectors: DataFrame, edges: DataFrame, step: int
) -> DataFrame:
    """Add the column `v<step + 1>`, which is M times `v<step>`."""
    passthrough_cols = (
        F.expr(f"max(if(share IS NULL, v{k}, NULL)) AS v{k}") for k in range(step + 1)
    )
    return (
        null_safe_join(edges, vectors, ["unit"])
        .groupBy(F.expr("receiver AS unit"))
        .agg(*passthrough_cols, F.expr(f"sum(share * v{step}) AS v{step + 1}"))
    )


def _compute_step_coefficients(
    state: DataFrame, keys: Sequence[str], not_converged: str
) -> DataFrame:
    """Return each system's error-minimizing coefficients for `v0`, `v1`, ... as `mix`, or zeros once converged."""
    moments = ", ".join(
        f"sum(weight * v{k // 2} * v{(k + 1) // 2})" for k in range(2 * STEPS_PER_CYCLE)
    )
    sums = state.groupBy(*keys).agg(
        F.expr(f"if(bool_or({not_converged}), array({moments}), NULL) AS moments")
    )
    coeffs = [
        (*key, _solve_projected_system(moments))
        for *key, moments in collect_summary(sums, "systems")
    ]
    return F.broadcast(
        create_local_df(state.sparkSession, coeffs, sums.schema).withColumnRenamed(
            "moments", "mix"
        )
    )


def _solve_projected_system(moments: list[float] | None) -> list[float]:
    """Solve the system projected onto the Krylov basis.

    By symmetry, the weighted inner product of vi and vj equals moment i + j.
    """
    if moments is None:
        return [0.0] * STEPS_PER_CYCLE
    moments = np.array(moments)
    steps = np.arange(STEPS_PER_CYCLE)
    projected = (moments[:-1] + moments[1:])[np.add.outer(steps, steps)]
    scale = np.sqrt(np.maximum(projected.diagonal(), 1e-200))
    scaled_coeffs = np.linalg.lstsq(
        projected / np.outer(scale, scale), moments[steps] / scale, rcond=1e-13
    )[0]
    return (scaled_coeffs / scale).tolist()
