"""Parquet tables bucketed and sorted by an integer key, so that joins on that key do not shuffle them.

Spark stores bucketing metadata in its catalog. These tables are registered there only while being written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.toolkit import files
from hashmark.toolkit.joins import collect_summary
from hashmark.toolkit.partitions import scanning_in
from hashmark.toolkit.sessions import with_settings

ROWS_PER_PAGE = 1_000
MAX_PAGE_LOOKUPS = 500

# Spark pushes IN lists up to this size down to Parquet as equality filters, so pages between the values are skipped.
_MAX_IN_LIST_SIZE = 10

# Spark sorts each task's rows by bucket before writing, unless concurrent output file writers are enabled.
_NO_BUCKET_SORT = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def default_buckets(spark: SparkSession, at_least: int = 1) -> int:
    """Return the larger of the shuffle partition count and `at_least`, capped at Spark's maximum bucket count."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    shuffle_partitions, max_buckets = (
        int(spark.conf.get(name)) for name in config_keys
    )
    return min(max(shuffle_partitions, at_least), max_buckets)


@dataclass(frozen=True)
class BucketedTable:
    """A write-once table with one file per bucket."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    n_buckets: int

    def write(self, df: DataFrame) -> None:
        """Write one row per key. Deduplication happens within each bucket, so only one shuffle is needed.

        The input is scanned by as many tasks as there are buckets, so each map task shuffles about one bucket of data.
        Each write task handles one bucket, and the sort used for deduplication also orders its output file. Using
        `sortBy` would make Spark sort the bucket again and buffer it twice.
        """
        partitioned_df = df.to(self.schema).repartition(self.n_buckets, self.key)
        ranked_df = partitioned_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY {self.key}) AS _copy",
        )
        deduplicated_df = (
            ranked_df.filter("_copy = 1").drop("_copy").selectExpr("*", self._bucket())
        )
        sorted_df = with_settings(
            deduplicated_df.sortWithinPartitions(self.key), _NO_BUCKET_SORT
        )
        options = {
            "path": files.qualify_path(self.spark, self.path),
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
        }
        with self._listed() as table_name, scanning_in(self.spark, self.n_buckets):
            sorted_df.write.bucketBy(self.n_buckets, self.key).saveAsTable(
                table_name, "parquet", **options
            )

    def read(self, predicate: str = "true") -> DataFrame:
        with self._listed() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}, _bucket int) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.n_buckets} BUCKETS"
                f" LOCATION {files.qualify_path(self.spark, self.path)!r}"
            )
            return self.spark.table(table_name).filter(predicate).drop("_bucket")

    def look_up(
        self, lookup_df: DataFrame, max_page_lookups: int = MAX_PAGE_LOOKUPS
    ) -> DataFrame:
        """Return the rows whose key appears in `lookup_df`, which should be materialized as it is read repeatedly.

        Only the lookup keys are shuffled, and only the buckets they hash to are read. For up to `max_page_lookups`
        keys, the scan is further pruned to the matching Parquet pages.
        """
        keys_df = lookup_df.selectExpr(self.key, self._bucket()).dropna()
        collected_keys = keys_df.limit(max_page_lookups + 1).toArrow()
        if len(collected_keys) <= max_page_lookups:
            keys_by_bucket = (
                collected_keys.group_by("_bucket")
                .aggregate([(self.key, "list")])
                .to_pylist()
            )
            conditions = [
                f"_bucket = {row['_bucket']} AND {self.key} IN ({', '.join(f'{value}L' for value in chunk)})"
                for row in keys_by_bucket
                for chunk in _chunk_values(row[f"{self.key}_list"])
            ]
        else:
            buckets = collect_summary(
                keys_df.select("_bucket").distinct(), "buckets", self.n_buckets
            )
            conditions = [
                f"_bucket IN ({', '.join(str(bucket) for (bucket,) in buckets)})"
            ]
        return self.read(" OR ".join(conditions) or "false").join(
            keys_df, self.key, "semi"
        )

    def _bucket(self) -> str:
        """Return the SQL expression for the bucket ID column.

        Every bucket spans the full key range, so Parquet needs this column's statistics to prune buckets.
        """
        return f"pmod(hash({self.key}::{self.schema[self.key].dataType.simpleString()}), {self.n_buckets}) AS _bucket"

    @contextmanager
    def _listed(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
        table_name = f"hashmark_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _chunk_values(values: list[int]) -> list[list[int]]:
    return [
        values[start : start + _MAX_IN_LIST_SIZE]
        for start in range(0, len(values), _MAX_IN_LIST_SIZE)
    ]
