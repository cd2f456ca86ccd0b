"""Parquet and CSV I/O. Each writer creates a new directory, fails if it exists, and returns the table read back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting without whitespace trimming, so that any string round-trips. Null is written as an empty field.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Override nullValue, or the reader would also parse quoted empty strings as null.
_READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": "\0",
    "multiLine": True,
    "mode": "FAILFAST",
}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    return read_parquet(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    df.write.save(path, "csv", partitionBy=list(partition_by), **CSV_OPTIONS)
    return _restore_column_order(read_csv(df.sparkSession, path, df.schema), df.columns)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _restore_column_order(spark.read.schema(schema).parquet(path), schema.names)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose columns match `schema` exactly, including their order."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema)


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` by header name. Missing columns are null and extra columns are ignored."""
    raw_df = spark.read.options(**_READ_OPTIONS).csv(path)
    header = set(raw_df.columns)
    col_exprs = {
        name: f"`{name}`" if name in header else "NULL" for name in schema.names
    }
    return raw_df.selectExpr(
        *(
            f"cast({col_exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def _restore_column_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the original column order, since Spark moves partition columns to the end."""
    return (
        df
        if df.columns == columns
        else df.selectExpr(*(f"`{name}`" for name in columns))
    )
