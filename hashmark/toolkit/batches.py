"""Limit the size of the Arrow batches that Spark sends to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES`, unless the session already sets a limit.

    The default batch size is 10,000 rows. For large rows such as documents or packed blocks this uses a lot of
    off-heap memory, because several copies of each batch are held at once.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
