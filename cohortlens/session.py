"""SparkSession builder with the recommended configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse more compiled stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the input, so keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def bound_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless the user has already configured it.

    Spark's default allows 64 MB per batch, with several copies in both the JVM and Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, f"{ARROW_BATCH_BYTES >> 20}m")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. No job depends on these settings for correctness."""
    builder = SparkSession.builder.appName("cohortlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
