"""Export forecasts joined with game details as sorted files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.forecasts import PREDICTION_COLUMNS, join_games
from hashmark.operators.games import SCORE_COLUMNS
from hashmark.plans.workspace import Workspace
from hashmark.sources.formats import write_csv, write_parquet
from hashmark.toolkit.numbering import number_rows

STAGE = "export"

_DETAIL_COLUMNS = (
    "forecast_id",
    "season",
    "week",
    "game_id",
    "stadium",
    *SCORE_COLUMNS,
    *PREDICTION_COLUMNS,
)
_SORT_COLUMNS = ("season", "week", "game_id", "forecast_id")


def export_forecasts(
    workspace: Workspace, forecasts: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Write each model's forecasts, numbered in schedule order, as Parquet and CSV. Return the CSV rows.

    A model's partition may contain multiple files; reading them in filename order yields rows sorted by `row_no`.
    """
    enriched = join_games(forecasts, schedules, "stadium").withColumn(
        "stadium", F.expr("nullif(stadium, '')")
    )
    numbered = number_rows(
        enriched.selectExpr("model", *_DETAIL_COLUMNS), ["model"], _SORT_COLUMNS
    )
    sorted_rows = numbered.selectExpr(
        "model", "row_no", *_DETAIL_COLUMNS
    ).sortWithinPartitions("model", "row_no")
    with workspace.publishing(STAGE) as staging:
        _, exported = staging.write_together(
            lambda: write_parquet(
                sorted_rows,
                staging.predictions("forecasts.parquet"),
                partition_by=["model"],
            ),
            lambda: write_csv(
                sorted_rows,
                staging.predictions("forecasts.csv"),
                partition_by=["model"],
            ),
        )
    # An empty partition value is read back as null. Model names are never null, so restore the empty string.
    return exported.fillna({"model": ""})
