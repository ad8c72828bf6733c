"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    # Use the last value of a duplicate JSON key instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # One market can dominate a table, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small cached batches instead of keeping a partition count sized for large tables.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Calendar expansion, windows and tree traversal are expensive per shuffled byte, so keep small stages parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # A daily observation takes about ten bytes in a file or shuffle, and over ten times that in a sort or aggregate.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The JVM does not JIT-compile methods over 8,000 bytes, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams that accept arbitrarily late data never evict state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_DEFAULT_CONF = {
    # In local mode, listing folders on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 4 * 2**20


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding explicitly set values."""
    for key, value in (
        DEFAULT_CONF | LOCAL_DEFAULT_CONF if is_local(spark) else DEFAULT_CONF
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit the input size, since AQE coalescing can only reduce it."""
    required_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    if required_partitions > get_initial_shuffle_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("harvestcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def get_task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the task count for a compute-heavy stage: `per_core` per core, at least the shuffle partition count."""
    return max(
        per_core * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
