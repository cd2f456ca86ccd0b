"""Merge the provider's corrections into the stored plays and incrementally update the weekly offense table.

Both steps scale with the number of corrections rather than the number of plays. They are idempotent and can be
restarted at any point.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.operators.offense_totals import (
    play_contributions,
    weeks_to_contributions,
    weeks_from,
)
from hashmark.operators.team_weeks import TEAM_WEEK_KEYS
from hashmark.plans.workspace import Workspace
from hashmark.sources.bucketed import BucketedTable, default_buckets
from hashmark.sources.tables import SCHEMAS
from hashmark.toolkit.partitions import estimate_num_partitions, repartition_by_keys
from hashmark.toolkit.scratch import materialize, scratch_scope

STAGE = "load-plays"


class PlayStore:
    """A merge-on-read store that exposes the latest version of each play.

    The original plays form an immutable snapshot, bucketed by `play_id`, that is never reshuffled or rewritten. A
    small separate table holds each play's latest correction, which replaces the original on read. Withdrawals are
    kept there as tombstones, so a late-arriving older correction cannot restore a withdrawn play.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.winners = workspace.keyed_table(
            "winning_corrections", ["play_id"], SCHEMAS["play_corrections"]
        )

    def load(self, plays: DataFrame, n_buckets: int | None = None) -> None:
        """Write the initial snapshot of plays. Does nothing if the store is already loaded."""
        if self.workspace.releases(STAGE).current() is None:
            n_buckets = n_buckets or default_buckets(
                self.workspace.spark, at_least=estimate_num_partitions(plays)
            )
            with self.workspace.publishing(STAGE, n_buckets=n_buckets) as staging:
                self._snapshot_in(staging.root, n_buckets).write(plays)

    def version(self) -> int:
        """Return the current version, which is the number of merges so far."""
        if self.workspace.releases(STAGE).current() is None:
            raise FileNotFoundError(
                f"There are no plays in {self.workspace.root}. Load them first."
            )
        return self.winners.latest_version() or 0

    def merge(self, corrections: DataFrame) -> None:
        """Upsert each play's latest correction if it is newer than the one already applied."""
        version = self.version()
        ordering_key = "struct(loaded_at, correction_id)"
        latest = (
            corrections.groupBy("play_id")
            .agg(F.expr(f"max_by(struct(*), {ordering_key}) AS winner"))
            .select("winner.*")
        )
        applied = self.winners.look_up(corrections).selectExpr(
            "play_id", f"{ordering_key} AS applied"
        )
        updates = latest.join(applied, "play_id", "left").filter(
            f"applied IS NULL OR {ordering_key} > applied"
        )
        self.winners.upsert(updates, version + 1)

    def read(self) -> DataFrame:
        """Return all non-withdrawn plays, each with the `correction_id` that last changed it, if any."""
        corrections = self.winners.read()
        return _apply_corrections(
            self._snapshot().read().join(corrections, "play_id", "anti"), corrections
        )

    def changes(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the plays corrected between two versions."""
        corrected = reduce(
            DataFrame.union,
            map(self.winners.written_in, range(from_version + 1, to_version + 1)),
        )
        before, after = (
            self.winners.look_up(corrected, before=version + 1)
            for version in (from_version, to_version)
        )
        original_plays = self._snapshot().look_up(
            corrected.join(before, "play_id", "anti")
        )
        return _apply_corrections(original_plays, before), _apply_corrections(
            original_plays.limit(0), after
        )

    def _snapshot(self) -> BucketedTable:
        release = self.workspace.release(STAGE)
        return self._snapshot_in(release.folder, release.details["n_buckets"])

    def _snapshot_in(self, folder: str, n_buckets: int) -> BucketedTable:
        schema = StructType.fromDDL(SCHEMAS["plays"])
        return BucketedTable(
            self.workspace.spark,
            f"{folder}/plays.parquet",
            schema,
            "play_id",
            n_buckets,
        )


def _apply_corrections(
    uncorrected_plays: DataFrame, corrections: DataFrame
) -> DataFrame:
    return (
        corrections.filter("NOT withdrawn")
        .drop("withdrawn")
        .unionByName(uncorrected_plays, allowMissingColumns=True)
    )


def refresh_offense_weeks(workspace: Workspace) -> DataFrame:
    """Incrementally refresh the weekly offense table from the play store and return it.

    The first call builds the full table. Later calls subtract each newly corrected play from its old team-week and
    add it to its new one, so unchanged plays are not needed. Affected team-weeks are marked as `touched`, or deleted
    if they have no plays left.
    """
    store = PlayStore(workspace)
    store_version = store.version()
    contributions = play_contributions(store.read())
    schema = weeks_from(contributions).withColumn("touched", F.lit(False)).schema
    # Each table version matches the play store version it was computed from.
    table = workspace.keyed_table("offense_weeks", TEAM_WEEK_KEYS, schema)
    table_version = table.latest_version()
    if table_version is None:
        # Repartition first, because bucketing by play_id spreads each team-week's plays across all files.
        table.upsert(
            weeks_from(repartition_by_keys(contributions, *TEAM_WEEK_KEYS)).withColumn(
                "touched", F.lit(False)
            ),
            store_version,
        )
    elif table_version < store_version:
        with scratch_scope():
            old_plays, new_plays = store.changes(table_version, store_version)
            deltas = materialize(
                play_contributions(old_plays, sign=-1).union(
                    play_contributions(new_plays)
                ),
                "moves",
            )
            updated_weeks = weeks_from(
                weeks_to_contributions(table.look_up(deltas)).unionByName(deltas)
            ).withColumn("touched", F.lit(True))
            table.upsert(
                updated_weeks.filter("plays > 0"),
                store_version,
                deleted_keys=updated_weeks.filter("plays = 0"),
            )
    return table.read().drop("totals")
