"""SparkSession builder and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Timetables compress to a few bytes per row, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # The jobs share most of their stages, far more than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Streaming state is as large as the query results, so store it off-heap in RocksDB on a cluster.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is given, otherwise on the `spark-submit` master."""
    builder = SparkSession.builder.appName("routebeat").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            SHUFFLE_PARTITIONS, local_cores
        )
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for explicit repartitions: the configured value, or at least one per core."""
    if configured := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    # An autoscaling cluster may have very few cores at planning time.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )
