"""SparkSession builder with defaults tuned for these jobs.

Results do not depend on these settings, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keeps streaming state off the JVM heap.
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every Column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let iterative jobs reuse generated code. Isolation is not needed because no job adds session artifacts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Write metrics are reported through this queue, so it must not overflow in jobs with very high task counts.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "fanpulse", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and shuffle partitions via `config` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONFIG, **(config or {})})
        .getOrCreate()
    )
