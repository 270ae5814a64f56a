"""SparkSession builder with default configuration tuned for the tierwise jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tierwise.runtime import is_local

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Metrics observed during a write arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Iterative and concurrent jobs exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, deferring to ``spark-submit`` if ``master`` is omitted."""
    builder = SparkSession.builder.appName("tierwise").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if is_local(spark) and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark
