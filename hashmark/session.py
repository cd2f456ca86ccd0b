"""Default SparkSession configuration. All jobs also work with an externally created session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys from AQE skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one row per team and week, which grows too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The data compresses well and is expensive to process, so even a few megabytes are worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches are aggregated for about 1,000 situations. By default, Spark falls back to sorting above 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # One build generates several hundred classes. With the default cache size, many would be evicted and recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Unix domain sockets avoid a TCP delay in every Python task. They are enabled only in local mode because socket paths
# have a length limit that container directories on a cluster often exceed.
LOCAL_OPTIONS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the value passed to spark-submit is used."""
    local_options = (
        LOCAL_OPTIONS
        if (master or "").partition("[")[0] == "local" and os.name == "posix"
        else {}
    )
    builder = SparkSession.builder.appName("hashmark").config(
        map={**SESSION_OPTIONS, **local_options, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
