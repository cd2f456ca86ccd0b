"""Output directory layout, and helpers to publish and locate each stage's output."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hashmark.sources.keyed_table import KeyedTable
from hashmark.sources.releases import Release, Releases
from hashmark.sources.tables import table_path
from hashmark.toolkit import files
from hashmark.toolkit.scratch import scratch_path


@dataclass(frozen=True)
class Workspace:
    """An output directory. Each stage publishes its tables atomically as a release, which is itself a workspace."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Workspace":
        """Return the workspace at `root`, defaulting to a new one in the cluster's shared scratch directory."""
        return cls(spark, root or scratch_path(spark, "output"))

    def releases(self, stage: str) -> Releases:
        return Releases(self.spark, f"{self.root}/{stage}")

    @contextmanager
    def publishing(self, stage: str, **metadata: object) -> Iterator["Workspace"]:
        """Yield an empty staging workspace that replaces all of the stage's previous output if the block succeeds."""
        with self.releases(stage).drafting(**metadata) as staging_dir:
            yield Workspace(self.spark, staging_dir)

    def release(self, stage: str) -> Release:
        """Return the release from the stage's last successful run."""
        if current := self.releases(stage).current():
            return current
        raise FileNotFoundError(
            f"{self.root} holds no complete output of the stage '{stage}'. Run that stage first."
        )

    def published(self, stage: str) -> "Workspace":
        """Return the stage's current `release` as a workspace. Later releases do not modify its tables."""
        return Workspace(self.spark, self.release(stage).folder)

    def superseded(self) -> list[str]:
        """List the directories of superseded releases across all stages."""
        return [
            path
            for stage in files.list_names(self.spark, self.root)
            for path in self.releases(stage).superseded()
        ]

    def raw(self, name: str) -> str:
        return table_path(f"{self.root}/raw", name)

    def features(self, name: str) -> str:
        return f"{self.root}/features/{name}"

    def models(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def predictions(self, name: str) -> str:
        return f"{self.root}/predictions/{name}"

    def reports(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def tables(self, name: str) -> str:
        """Return the path of a table that is updated by upserts rather than overwritten."""
        return f"{self.root}/tables/{name}"

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        schema: StructType | str,
        cluster_by: Sequence[str] = (),
    ) -> KeyedTable:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return KeyedTable(
            self.spark, self.tables(name), keys, parsed_schema, cluster_by
        )

    def write_together(self, *write_fns: Callable[[], object]) -> list:
        """Run independent writes as concurrent Spark jobs, so that small ones do not leave the cluster idle."""
        with ThreadPoolExecutor(len(write_fns)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn))
                for write_fn in write_fns
            ]
            return [future.result() for future in futures]
