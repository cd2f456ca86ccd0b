"""An append-only Parquet table partitioned by batch ID."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.toolkit import files
from hashmark.toolkit.joins import null_safe_join, create_local_df


class AppendedTable:
    """A table with one partition per batch. Appends are idempotent: replaying a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self, since: int = 0, before: int = sys.maxsize) -> DataFrame:
        """Read the batches with IDs in the range [`since`, `before`). Reads all batches by default."""
        if before <= 0 or not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        ).parquet(self.path)
        return df.filter(f"batch >= {since} AND batch < {before}").drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def unseen(self, df: DataFrame, id_column: str, batch_id: int) -> DataFrame:
        """Return the rows of `df` whose ID does not appear in an earlier batch.

        Predicate pushdown skips stored row groups outside the ID range of `df`.
        """
        if batch_id == 0:
            return df
        min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
        existing_df = self.read(before=batch_id).filter(
            F.col(id_column).between(min_id, max_id)
        )
        return null_safe_join(df, existing_df.select(id_column), [id_column], "anti")
