"""Shapley values as the exact solution of a weighted least-squares problem (Charnes et al., 1988).

Among all additive attributions that sum to the game's total value, the Shapley values best fit the coalition values
when each coalition is weighted by the Shapley kernel. A coalition is represented as a bitmask with one bit per player.
"""

import math
from fractions import Fraction


def shapley_weights(n_players: int) -> list[list[Fraction]]:
    """Return the coefficient of each coalition's value in each Shapley value, indexed by player and coalition.

    The empty coalition is assumed to have value 0. The normal equations, augmented with the efficiency constraint,
    are the same for every game. Only the right-hand side depends on the game, and it does so linearly, so the system
    is solved once with one right-hand side per coalition.
    """
    players = range(n_players)
    grand_coalition = (1 << n_players) - 1
    coalitions = range(grand_coalition + 1)
    kernel = [
        _shapley_kernel_weight(n_players, coalition.bit_count())
        for coalition in coalitions
    ]
    weighted_design = [
        [kernel[coalition] * (coalition >> player & 1) for coalition in coalitions]
        for player in players
    ]
    normal_matrix = [
        [sum(row[c] * (c >> other & 1) for c in coalitions) for other in players]
        for row in weighted_design
    ]
    equations = [
        [*lhs, Fraction(1), *rhs] for lhs, rhs in zip(normal_matrix, weighted_design)
    ]
    efficiency = [
        *[1] * n_players,
        0,
        *(int(coalition == grand_coalition) for coalition in coalitions),
    ]
    return _solve_linear_system([*equations, list(map(Fraction, efficiency))])[
        :n_players
    ]


def _shapley_kernel_weight(n_players: int, size: int) -> Fraction:
    """Return the kernel weight for a coalition size. The empty and grand coalitions are fitted exactly, so get 0."""
    if size in (0, n_players):
        return Fraction(0)
    return Fraction(
        n_players - 1, math.comb(n_players, size) * size * (n_players - size)
    )


def _solve_linear_system(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a square system, augmented with its right-hand sides, by Gauss-Jordan elimination."""
    for col in range(len(rows)):
        rows.insert(
            col, rows.pop(next(i for i in range(col, len(rows)) if rows[i][col]))
        )
        pivot_row = [value / rows[col][col] for value in rows[col]]
        rows = [
            [
                value - row[col] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[col] = pivot_row
    return [row[len(rows) :] for row in rows]
