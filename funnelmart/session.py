"""Recommended Spark settings. The library works with any session, and these settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load reuses the same few hundred generated classes for every batch, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark's defaults for these settings assume remote storage.
LOCAL_MODE_SETTINGS = {
    # Listing local directories on the driver is faster than launching a Spark job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local files are cheap to open, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}


def _apply_local_defaults(spark: SparkSession) -> SparkSession:
    """Apply any unset ``LOCAL_MODE_SETTINGS`` to a local session. Cluster sessions are left unchanged."""
    if spark.sparkContext.master.startswith("local"):
        for key, value in LOCAL_MODE_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session on ``cores`` local threads, or on the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("funnelmart").config(map=SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return _apply_local_defaults(builder.config(map=dict(settings or {})).getOrCreate())
