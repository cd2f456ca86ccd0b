"""Streams that deduplicate raw plays and pricing requests by ID, no matter how late the duplicates arrive.

Records are deduplicated against the output table, which avoids an unbounded state store. Each batch of plays is
repartitioned according to its size before in-batch deduplication, so a backlog creates more tasks, not larger ones.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.odds.requests import RESPONSE_SCHEMA, price_requests
from hashmark.plans.workspace import Workspace
from hashmark.settings import SEASONS
from hashmark.sources.appended_table import AppendedTable
from hashmark.streaming.job import StreamJob
from hashmark.toolkit.partitions import repartition_by_keys


def land_plays(
    workspace: Workspace, plays: DataFrame, seasons: Iterable[int] = SEASONS
) -> StreamJob:
    """Append each play from the given seasons to the raw store exactly once, keeping all columns."""
    table = AppendedTable(workspace.spark, workspace.raw("live_plays"), plays.schema)

    def apply_batch(df: DataFrame, batch_id: int) -> None:
        new_plays = repartition_by_keys(
            table.unseen(df, "play_id", batch_id), "play_id", "game_id", sized_as=df
        )
        table.append(new_plays.distinct(), batch_id)

    return StreamJob(
        workspace,
        "land_plays",
        plays.filter(F.col("season").isin(list(seasons))),
        apply_batch,
        table.read,
    )


def answer_requests(workspace: Workspace, requests: DataFrame) -> StreamJob:
    """Validate and price each odds request, and append its response exactly once."""
    table = AppendedTable(
        workspace.spark,
        workspace.tables("odds_answers"),
        StructType.fromDDL(RESPONSE_SCHEMA),
    )

    def apply_batch(df: DataFrame, batch_id: int) -> None:
        table.append(price_requests(table.unseen(df, "request_id", batch_id)), batch_id)

    return StreamJob(workspace, "answer_requests", requests, apply_batch, table.read)
