"""Null-safe arithmetic that treats NaN as a missing value."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through averages."""
    return F.nanvl(value, F.lit(None))


def safe_mean(value: Column | str) -> Column:
    """Return the mean ignoring nulls and NaNs, or null if no values remain."""
    return F.avg(nan_to_null(value))


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or 0.0 if the divisor is zero, null or NaN."""
    return F.when(
        nan_to_null(divisor) != 0, F.try_divide(numerator, divisor)
    ).otherwise(0.0)


def clip(value: Column | str, low: float, high: float | None = None) -> Column:
    """Clip a value to the given bounds. Unlike `greatest` and `least`, this returns null for a missing value."""
    value = nan_to_null(value)
    clipped = F.greatest(value, F.lit(low))
    if high is not None:
        clipped = F.least(clipped, F.lit(high))
    return F.when(F.isnotnull(value), clipped)


def bin_by_upper_bound(
    column: str,
    bounds: Mapping[str | int, float],
    above: str | int,
    missing: str | int | None = None,
) -> Column:
    """Return the label of the first bin whose inclusive upper bound is at least the value."""
    cases = " ".join(
        f"WHEN `{column}` <= {float(bound)!r}d THEN {label!r}"
        for label, bound in bounds.items()
    )
    missing_sql = "NULL" if missing is None else repr(missing)
    return F.expr(
        f"CASE WHEN `{column}` IS NULL OR isnan(`{column}`) THEN {missing_sql} {cases} ELSE {above!r} END"
    )
