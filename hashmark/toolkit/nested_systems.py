"""Solve a sequence of nested sparse linear systems, each of which adds edges to the previous one.

Every node has two unknowns, x and y, and edges only connect an x to a y:

    x_weight * x + (sum over its edges of strength * y) = x_target
    y_weight * y + (sum over its edges of strength * x) = y_target

A node stores its values for all systems in arrays, so each edge is stored and joined once, however many systems
contain it. The second equation is used to eliminate y. The reduced system is solved by conjugate gradients with one
reduction per iteration (Chronopoulos and Gear, 1989). Only those sums, a few per system, are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from hashmark.toolkit.joins import collect_summary, null_safe_join, create_local_df
from hashmark.toolkit.scratch import materialize, superseding

MAX_STEPS = 400

_STEP_SIZES_SCHEMA = (
    StructType()
    .add("carry", ArrayType(DoubleType()))
    .add("length", ArrayType(DoubleType()))
)


def solve_nested(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    keys: Sequence[str],
    n_systems: int,
    max_residual: float,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Solve one sequence of positive definite systems per value of `keys`, adding arrays `x` and `y` to `nodes_df`.

    `nodes_df` has a unique numeric ID `unit`, plus weights and targets as arrays of `n_systems` values. `edges_df` has
    `x_unit`, `y_unit`, `strength` and `first_system`, the index of the first system that contains the edge. Both
    should be materialized. Raises ArithmeticError if any system has not converged after `max_steps` iterations.
    """
    zeros_sql = f"array_repeat(0d, {n_systems})"

    def join_messages(
        df: DataFrame, side: str, senders_df: DataFrame, message_sql: str
    ) -> DataFrame:
        sums_df = _propagate_messages(
            senders_df.selectExpr("unit", f"{message_sql} AS sent"),
            edges_df,
            side,
            n_systems,
        )
        joined_df = df.join(sums_df.hint("merge"), "unit", "left")
        return joined_df.withColumn(
            "received", F.expr(f"coalesce(received, {zeros_sql})")
        )

    # `residual` and `change` (the residual's decrease per unit step) are both stored divided by the weight.
    state_df = join_messages(
        nodes_df, "x", nodes_df, _elementwise_sql("y_target", "/", "y_weight")
    ).selectExpr(
        *keys,
        "unit",
        "x_weight",
        f"{_elementwise_sql(_elementwise_sql('x_target', '-', 'received'), '/', 'x_weight')} AS residual",
        *(f"{zeros_sql} AS {name}" for name in ("x", "direction", "change")),
    )
    matvec_sql = _elementwise_sql(
        "residual", "-", _elementwise_sql("received", "/", "x_weight")
    )
    with superseding("vectors") as materialize_state:
        state_df, step_sizes = materialize_state(state_df), _StepSizes(
            keys, n_systems, max_residual
        )
        for _ in range(max_steps):
            y_side_df = join_messages(
                nodes_df.select("unit", "y_weight"), "y", state_df, "residual"
            )
            state_df = materialize_state(
                join_messages(
                    state_df,
                    "x",
                    y_side_df,
                    _elementwise_sql("received", "/", "y_weight"),
                )
            )
            if (step_df := step_sizes.next(state_df)) is None:
                solved_df = join_messages(
                    nodes_df.join(state_df.select("unit", "x").hint("merge"), "unit"),
                    "y",
                    state_df,
                    "x",
                )
                y_sql = _elementwise_sql(
                    _elementwise_sql("y_target", "-", "received"), "/", "y_weight"
                )
                return materialize(
                    solved_df.selectExpr("* EXCEPT (received)", f"{y_sql} AS y"),
                    "solutions",
                )
            direction_df = state_df.join(step_df, list(keys)).selectExpr(
                "* EXCEPT (direction, change, received, carry)",
                f"{_elementwise_sql('residual', '+', _elementwise_sql('carry', '*', 'direction'))} AS direction",
                f"{_elementwise_sql(matvec_sql, '+', _elementwise_sql('carry', '*', 'change'))} AS change",
            )
            state_df = direction_df.selectExpr(
                "* EXCEPT (x, residual, length)",
                f"{_elementwise_sql('x', '+', _elementwise_sql('length', '*', 'direction'))} AS x",
                f"{_elementwise_sql('residual', '-', _elementwise_sql('length', '*', 'change'))} AS residual",
            )
    raise ArithmeticError(f"The equations were not solved in {max_steps} steps.")


def _elementwise_sql(left: str, operator: str, right: str) -> str:
    """Return SQL that applies a binary operator to two arrays element-wise."""
    return f"zip_with({left}, {right}, (a, b) -> a {operator} b)"


def _propagate_messages(
    senders_df: DataFrame, edges_df: DataFrame, side: str, n_systems: int
) -> DataFrame:
    """Compute `received` for each node on `side`: per system, the sum of `strength * sent` over its edges."""
    sender_col = "y_unit" if side == "x" else "x_unit"
    sums_sql = ", ".join(
        f"sum(if(first_system <= {k}, strength * sent[{k}], 0d))"
        for k in range(n_systems)
    )
    return (
        null_safe_join(
            edges_df,
            senders_df.withColumnRenamed("unit", sender_col).hint("merge"),
            [sender_col],
        )
        .groupBy(F.expr(f"{side}_unit AS unit"))
        .agg(F.expr(f"array({sums_sql}) AS received"))
    )


class _StepSizes:
    """Track conjugate gradient step sizes and convergence per system, so that the systems stay independent."""

    def __init__(
        self, keys: Sequence[str], n_systems: int, max_residual: float
    ) -> None:
        self.keys = list(keys)
        self.n_systems = n_systems
        # The tolerance floor allows for floating-point error on nodes with a very large weight.
        self.unsettled = f"abs(r) > greatest({max_residual!r}d / weight, 1e-14d)"
        self._last: dict[tuple, tuple[float, float]] = {}

    def next(self, state_df: DataFrame) -> DataFrame | None:
        """Return each system's beta (`carry`) and alpha (`length`), or None once all systems have converged."""
        sums_df = (
            state_df.selectExpr(
                *self.keys,
                "posexplode(arrays_zip(residual, x_weight, received)) AS (k, cell)",
            )
            .selectExpr(
                *self.keys,
                "k",
                "cell.residual AS r",
                "cell.x_weight AS weight",
                "cell.received",
            )
            .groupBy(*self.keys, "k")
            .agg(
                F.expr(f"bool_or({self.unsettled}) AS unsettled"),
                F.expr("sum(weight * r * r) AS norm"),
                F.expr("sum((weight * r - received) * r) AS energy"),
            )
        )
        sizes_by_key, active_systems = {}, {}
        for *key, k, unconverged, norm, energy in collect_summary(sums_df, "systems"):
            sizes = sizes_by_key.setdefault(tuple(key), np.zeros((2, self.n_systems)))
            if unconverged:
                prev_norm, prev_alpha = self._last.get((*key, k), (np.inf, 1.0))
                beta = norm / prev_norm
                sizes[:, k] = beta, norm / (energy - beta * norm / prev_alpha)
                active_systems[(*key, k)] = norm, sizes[1, k]
        self._last = active_systems
        if not active_systems:
            return None
        schema = StructType([*sums_df.schema[: len(self.keys)], *_STEP_SIZES_SCHEMA])
        return F.broadcast(
            create_local_df(
                state_df.sparkSession,
                [(*key, *sizes) for key, sizes in sizes_by_key.items()],
                schema,
            )
        )
