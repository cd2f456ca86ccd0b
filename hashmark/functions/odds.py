"""Decimal and American odds conversions. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fair_decimal_odds(prob: str) -> Column:
    """Convert a probability to decimal odds, rounded to two places. Returns null unless 0 < prob < 1."""
    return F.expr(f"if(({prob}) > 0 AND ({prob}) < 1, bround(1 / ({prob}), 2), NULL)")


def fair_american_odds(prob: str) -> Column:
    """Convert a probability to unrounded American odds, which are negative for a favourite."""
    lose_prob = f"(1 - ({prob}))"
    return F.expr(
        f"if(({prob}) > 0.5, try_divide(-100 * ({prob}), {lose_prob}), try_divide(100 * {lose_prob}, {prob}))"
    )


def american_odds(decimal_odds: str) -> Column:
    """Convert decimal odds to whole American odds, rounding half to even. Returns null for odds of 1 (zero profit)."""
    profit = f"(({decimal_odds}) - 1)"
    return F.expr(
        f"rint(if({profit} >= 1, 100 * {profit}, try_divide(-100d, {profit})))"
    )
