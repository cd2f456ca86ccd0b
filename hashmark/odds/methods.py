"""SQL formulas for distributing a bookmaker's margin across a market's outcomes.

The formulas use these variables:

    p      the outcome's probability         m  the margin
    n      the number of outcomes            g  the gross margin: the share of stakes kept for costs
    p_sum  the market's sum of p             x  the method's parameter, one value per market
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class RootEquation:
    """A root-finding problem: find x in [`low`, `high`] where the sum of `term` over the outcomes equals its target.

    `step` is the Newton step, given the sums `f` of `term` and `df` of its derivative `slope`. The curvature of
    every equation here makes iterates starting at `low` increase monotonically to the root. A negative first step,
    or any iterate above `high`, therefore proves that the interval has no root. With zero margin, x is `neutral`.
    """

    term: str
    slope: str
    step: str
    low: float
    high: float
    neutral: float


@dataclass(frozen=True)
class OddsMethod:
    """A pricing method. `booked` is the SQL for the margin-adjusted probability, the reciprocal of the decimal odds."""

    booked: str
    parameter: RootEquation | str | None = None
    # SQL for the method-specific value returned with the odds, and its column name.
    value: str = "double(NULL)"
    value_name: str | None = None


_ODDS_RATIO = RootEquation(
    term="{x} * p / (1 - p + {x} * p)",
    slope="p * (1 - p) / pow(1 - p + {x} * p, 2)",
    step="try_divide(1 + m - {f}, {df})",
    low=0.05,
    high=5.0,
    neutral=1.0,
)
_POWER = RootEquation(
    term="exp({x} * ln(p))",
    slope="exp({x} * ln(p)) * ln(p)",
    # Take the Newton step on the log of the sum, which is nearly linear in x.
    step="try_divide({f} * ln(try_divide(1 + m, {f})), {df})",
    low=0.0001,
    high=1.1,
    neutral=1.0,
)
_SHIN_TARGET_SUM = "sqrt((1 + m) * (1 - g))"
_SHIN = RootEquation(
    term="sqrt(p) * sqrt(p + {x} * (1 - p))",
    slope="sqrt(p) * (1 - p) / (2 * sqrt(p + {x} * (1 - p)))",
    step=f"try_divide({_SHIN_TARGET_SUM} - {{f}}, {{df}})",
    low=0.0,
    high=0.4,
    neutral=0.0,
)

METHODS = {
    "naive": OddsMethod("p"),
    "basic": OddsMethod("p * (1 + m)"),
    "wpo": OddsMethod("p + m / n", value="m / (p * n)", value_name="specific_margin"),
    "odds_ratio": OddsMethod(
        _ODDS_RATIO.term.format(x="x"), _ODDS_RATIO, "x", "odds_ratio"
    ),
    "power": OddsMethod("pow(p, x)", _POWER, "x", "exponent"),
    "additive": OddsMethod("p + m / n"),
    "shin": OddsMethod(
        f"if(m = 0, p * p_sum, {_SHIN.term.format(x='x')} * {_SHIN_TARGET_SUM}) / (1 - g)",
        _SHIN,
        "x",
        "z_value",
    ),
    "balanced_book": OddsMethod(
        "try_divide((1 + m) * (p * (1 - x) + x), (n - 1) * x + 1)",
        "try_divide((1 - g) * (1 + m) - 1, n - 1)",
        "x",
        "z_value",
    ),
}
MARGIN_METHODS = tuple(name for name in METHODS if name != "naive")


def is_probability(value: str) -> str:
    """Return a SQL predicate that is true if `value` is strictly between 0 and 1, and false for null and NaN."""
    return f"coalesce({value} > 0 AND {value} < 1, false)"


# A multi-outcome market is incomplete if its raw probabilities sum to less than 1 minus the margin.
IS_PROB_SUM_TOO_LOW = "n > 1 AND prob_sum < 1 - m - 1e-12"
