"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. Master, memory and partition counts are left to the cluster.
SETTINGS = {
    # Split skewed join partitions. With few partitions, even a third of all rows is below the
    # default threshold of five times the median. With over 2,000 partitions, shuffle block sizes
    # are averaged by default, which hides the skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Raw text compresses well and is expensive to clean, so split even small inputs across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # Reduce per-job overhead, since a load runs about a hundred Spark jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints and display load timestamps in UTC.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}

_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def session_builder() -> SparkSession.Builder:
    """Return a session builder with ``SETTINGS`` applied; later ``config`` calls override them."""
    return SparkSession.builder.appName("saldomart").config(map=SETTINGS)


def enable_shuffled_hash_joins(spark: SparkSession) -> None:
    """Let AQE convert sort-merge joins to shuffled hash joins, unless a threshold is already set.

    Spark converts a join only if no build-side partition exceeds the advisory partition size at
    runtime. Broadcast joins still take precedence, and larger tables still use sort-merge joins,
    which can spill to disk.
    """
    if spark.conf.get(_HASH_JOIN_THRESHOLD_KEY, None) is None:
        spark.conf.set(_HASH_JOIN_THRESHOLD_KEY, spark.conf.get(_PARTITION_SIZE_KEY))


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run a few independent actions concurrently to use idle cores, and return their results.

    All actions finish before the first error is raised, so none is left writing in the background.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]
