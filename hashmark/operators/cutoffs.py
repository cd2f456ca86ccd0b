"""Cutoff weeks for point-in-time team metrics. A team's row holds one value per cutoff, to avoid duplicating games per week."""

from pyspark.sql import DataFrame

from hashmark.toolkit.joins import collect_summary

# Cutoffs in a batch share the same passes over the data. The batch size bounds row width; batches run sequentially.
CUTOFFS_PER_BATCH = 24


def batch_cutoff_weeks(calendar: DataFrame, column: str = "week") -> list[list[int]]:
    """Return the distinct weeks across all seasons, sorted ascending and split into batches.

    An empty calendar yields one placeholder week, which matches no rows but preserves the output schema.
    """
    weeks = sorted(
        week
        for (week,) in collect_summary(
            calendar.select(column).dropna().distinct(), "weeks"
        )
    ) or [0]
    return [
        weeks[start : start + CUTOFFS_PER_BATCH]
        for start in range(0, len(weeks), CUTOFFS_PER_BATCH)
    ]
