"""Fractional odds: the profit per unit staked, approximated by the closest fraction with a small denominator."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DENOMINATOR = 100

# Adjacent fractions are more than one cell apart, so the closest fraction changes at most once within a cell.
_LOOKUP_CELLS = MAX_DENOMINATOR**2
# Very long odds overflow every integer type, so fall back to formatting the double.
_NUMERATOR_STRING_SQL = "coalesce(string(try_cast(_numerator AS bigint)), format_string('%.0f', _numerator))"


def with_fraction(prices: DataFrame, decimal_odds: str) -> DataFrame:
    """Add `fraction`, in lowest terms and formatted like '17/8', from a column or SQL expression of decimal odds.

    The denominator comes from a fixed-size broadcast lookup table, which avoids a per-row search.
    """
    denominator_lookup = F.broadcast(
        prices.sparkSession.createDataFrame(_build_denominator_lookup())
    )
    return (
        prices.selectExpr("*", f"({decimal_odds}) - 1d AS _profit")
        .selectExpr("*", "pmod(_profit, 1) AS _part")
        .join(
            denominator_lookup,
            F.expr(f"_cell = floor(_part * {_LOOKUP_CELLS})"),
            "left",
        )
        .selectExpr("*", "if(_part <= _switch, _below, _above) AS _denominator")
        .selectExpr("*", "rint(_profit * _denominator) AS _numerator")
        .selectExpr(
            *prices.columns,
            f"{_NUMERATOR_STRING_SQL} || '/' || _denominator AS fraction",
        )
    )


def _build_denominator_lookup() -> pa.Table:
    """Map each cell of [0, 1] to the next midpoint between adjacent fractions and the denominators on either side."""
    denominators, numerators = np.tril_indices(MAX_DENOMINATOR + 1)
    in_lowest_terms = np.gcd(numerators, denominators) == 1
    denominators = denominators[in_lowest_terms]
    values, order = np.unique(
        numerators[in_lowest_terms] / denominators, return_index=True
    )
    midpoints = (values[:-1] + values[1:]) / 2
    cells = np.arange(_LOOKUP_CELLS + 1)
    next_midpoint_idx = np.minimum(
        np.searchsorted(midpoints, cells / _LOOKUP_CELLS), len(midpoints) - 1
    )
    return pa.table(
        {
            "_cell": cells,
            "_switch": midpoints[next_midpoint_idx],
            "_below": denominators[order][next_midpoint_idx],
            "_above": denominators[order][next_midpoint_idx + 1],
        }
    )
