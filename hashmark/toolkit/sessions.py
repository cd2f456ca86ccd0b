"""Per-job config overrides for a session that may be shared with other threads and streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a cloned session, so that it is computed and written with `settings` applied.

    Input file splits still follow the config of the session that opened the files.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for name, value in settings.items():
        cloned_session.conf().set(name, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), spark)
