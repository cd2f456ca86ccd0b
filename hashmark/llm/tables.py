"""Helpers for reading corpus tables and selecting the columns an operator needs."""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.sources.bucketed import default_buckets
from hashmark.sources.tables import table_path
from hashmark.toolkit import files
from hashmark.toolkit.scratch import create_scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread_by: str | None = None,
    small_file_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Read `<name>.parquet`.

    A single file of up to `small_file_bytes` would run as one task, so it is repartitioned by `spread_by` if given.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if spread_by and status.isFile() and status.getLen() <= small_file_bytes:
        return df.repartition(spark.sparkContext.defaultParallelism, spread_by)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null texts become empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def typed_literal(value: object, ddl: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def is_sample_candidate(hash_col: Column, sample_size: int, n_rows: int) -> Column:
    """Check whether a 64-bit hash is low enough to plausibly be among the `sample_size` lowest of `n_rows`.

    Without this pre-filter, sorting for a sample would send `sample_size` rows from every partition to a single task.
    """
    return hash_col / 2.0**64 + 0.5 <= (2 * sample_size + 100) / max(n_rows, 1)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Materialize `df` as Parquet bucketed by `key`, so that joins on that key do not shuffle it.

    The table is dropped from the catalog once it is resolved. Its files are stored under `create_scratch_folder`.
    """
    spark = df.sparkSession
    table_name = f"hashmark_{uuid.uuid4().hex}"
    path = files.qualify_path(spark, f"{create_scratch_folder(spark, label)}/buckets")
    df.write.bucketBy(default_buckets(spark), key).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")
