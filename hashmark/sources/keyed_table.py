"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.toolkit import files
from hashmark.toolkit.joins import hint_by_size, null_safe_join, create_local_df
from hashmark.toolkit.pruning import build_pruning_filter
from hashmark.toolkit.scratch import stored

# Compact after this many change sets to bound read amplification.
CHANGES_PER_SNAPSHOT = 16
# Compaction rewrites the snapshot only once the changes reach this fraction of its size, to amortize the cost.
REWRITE_FRACTION = 0.5

_Folder = tuple[int, str]


class KeyedTable:
    """A table with one row per key, stored as a snapshot folder plus versioned folders of later changes.

    Snapshots are range-partitioned and sorted by the `cluster_by` columns. A lookup therefore scans only the
    ranges that contain its keys, and a full read joins only the ranges that have changed.

    Null is a valid key value. A folder becomes visible only once Spark has marked its write complete, so partial
    writes have no effect and rewriting a version is idempotent. Superseded folders are not cleaned up: any
    version older than the latest snapshot can be deleted once no query is reading it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.cluster_by = list(cluster_by)

    def latest_version(self) -> int | None:
        return max((version for version, _ in self._folders()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before version `before` was written."""
        folders = self._folders(before)
        if len(folders) <= 1 or not self.cluster_by:
            return self._merged(folders, F.lit(True))
        changed_filter = self._ranges_of(
            reduce(DataFrame.union, map(self._read_folder, folders[1:])), self.keys
        )
        unchanged_df = self._read_folder(folders[0]).filter(
            ~changed_filter.eqNullSafe(True)
        )
        return unchanged_df.unionByName(self._merged(folders, changed_filter))

    def look_up(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match `keys_df` on the full key, or on the key columns listed in `on`.

        `keys_df` is read twice, so it should be materialized. If it is small, the lookup needs no shuffle.
        """
        folders = self._folders(before)
        on = list(on or self.keys)
        if not folders:
            return self.read(before)
        pruned_df = self._merged(folders, self._ranges_of(keys_df, on))
        return null_safe_join(
            pruned_df, hint_by_size(keys_df.select(*on).distinct()), on, "semi"
        )

    def upsert(
        self, df: DataFrame, version: int, deleted_keys: DataFrame | None = None
    ) -> None:
        """Atomically upsert `df` and delete `deleted_keys`. Keys must be unique across both inputs."""
        df = df.selectExpr(*self.schema.names)
        if not self._folders(before=version):
            self._write_sorted(df, (version, "snapshot"))
            return
        changes_df = df.withColumn("_deleted", F.lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.selectExpr(*self.keys, "true AS _deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df.write.parquet(self._path_of((version, "changes")), mode="overwrite")
        if len(folders := self._folders(before=version + 1)) > CHANGES_PER_SNAPSHOT:
            self._fold(folders, version)

    def add(self, totals_df: DataFrame, version: int) -> None:
        """Add `totals_df` to the stored totals for each key. Every non-key column must be a count or a sum."""
        sums = [
            F.expr(f"sum({name}) AS {name}")
            for name in self.schema.names
            if name not in self.keys
        ]
        with stored(totals_df.select(*self.schema.names), "totals") as df:
            self.upsert(
                self.look_up(df, before=version)
                .unionByName(df)
                .groupBy(*self.keys)
                .agg(*sums),
                version,
            )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        if files.is_write_complete(self.spark, self._path_of((version, "changes"))):
            return (
                self._read_folder((version, "changes"))
                .filter("NOT _deleted")
                .drop("_deleted")
            )
        return self._read_folder((version, "snapshot"))

    def _path_of(self, folder: _Folder) -> str:
        return "{}/{:010d}-{}".format(self.path, *folder)

    def _folders(self, before: int | None = None) -> list[_Folder]:
        """List the latest complete snapshot, the latest compacted changes after it, and any later changes."""
        folders = []
        for name in reversed(files.list_names(self.spark, self.path)):
            match = re.fullmatch(r"(\d+)-(snapshot|folded|changes)", name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            is_superseded = (
                folders and folders[0][1] == "folded" and match[2] != "snapshot"
            )
            if not is_superseded and files.is_write_complete(
                self.spark, f"{self.path}/{name}"
            ):
                folders.insert(0, (int(match[1]), match[2]))
                if match[2] == "snapshot":
                    break
        return folders

    def _read_folder(self, folder: _Folder) -> DataFrame:
        schema = (
            self.schema
            if folder[1] == "snapshot"
            else StructType(list(self.schema)).add("_deleted", "boolean")
        )
        return self.spark.read.schema(schema).parquet(self._path_of(folder))

    def _ranges_of(self, df: DataFrame, keys: Sequence[str]) -> Column:
        cluster_keys = [name for name in self.cluster_by if name in keys]
        return build_pruning_filter(df, cluster_keys) if cluster_keys else F.lit(True)

    def _merged(self, folders: list[_Folder], key_filter: Column) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        snapshot_df = self._read_folder(folders[0]).filter(key_filter)
        if len(folders) == 1:
            return snapshot_df
        changes_df = self._newest_changes(folders[1:]).filter(key_filter)
        unchanged_df = null_safe_join(snapshot_df, changes_df, self.keys, "anti")
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").drop("_deleted")
        )

    def _newest_changes(self, folders: list[_Folder]) -> DataFrame:
        if len(folders) == 1:
            return self._read_folder(folders[0])
        change_dfs = (
            self._read_folder(folder).selectExpr("*", f"{folder[0]} AS _version")
            for folder in folders
        )
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC) AS _age"
        return (
            reduce(DataFrame.union, change_dfs)
            .selectExpr("*", row_num)
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _fold(self, folders: list[_Folder], version: int) -> None:
        snapshot_bytes, *changed_bytes = (
            files.total_bytes(self.spark, self._path_of(folder)) for folder in folders
        )
        if sum(changed_bytes) >= REWRITE_FRACTION * snapshot_bytes:
            self._write_sorted(
                self._merged(folders, F.lit(True)), (version, "snapshot")
            )
        else:
            self._write_sorted(self._newest_changes(folders[1:]), (version, "folded"))

    def _write_sorted(self, df: DataFrame, folder: _Folder) -> None:
        sorted_df = df.orderBy(*self.cluster_by) if self.cluster_by else df
        sorted_df.write.parquet(self._path_of(folder), mode="overwrite")
