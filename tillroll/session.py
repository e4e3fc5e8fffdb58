"""Spark session configuration for the library."""

from pyspark.sql import SparkSession

# Required for correct results, so these are always applied.
REQUIRED_SETTINGS = {
    # Allow duplicate keys in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory use, so values set by the cluster take precedence.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write to a few output tables in one pass without sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming queries never drop late rows, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session, including one created externally."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        # Streaming queries keep one state store per shuffle partition; the default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Local files are cheap to open, so even small ones are worth splitting across cores.
        defaults["spark.sql.files.openCostInBytes"] = "1m"
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(app_name: str = "tillroll") -> SparkSession:
    """Get or create a configured session; master and resources come from ``spark-submit``."""
    return configure(SparkSession.builder.appName(app_name).getOrCreate())
