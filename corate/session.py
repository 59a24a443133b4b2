"""Spark session configuration."""

from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's stages overflow the default 100-entry cache, and regenerated classes need JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Ratings compress to a few bytes but fan out downstream, so even small files and partitions need their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # Lets the identical stages of an iterative job share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM doesn't JIT-compile larger methods, so stages over this limit run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # User and pair cardinality per task far exceeds the capacity of the first-level aggregation hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Late events are never dropped, so streaming state never expires and must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults for this workload without overriding options already set on the session."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("corate").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())
