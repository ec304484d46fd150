"""Spark session helpers and the settings that the library's results and query plans rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # All dates and times are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions at runtime, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Upper bounds on size settings. Lower session values are preserved.
MAX_SIZE_SETTINGS = {
    # A 128 MB input split holds ten million readings, which take gigabytes of task memory to sort.
    "spark.sql.files.maxPartitionBytes": "16m",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Sensor rows compress to about 12 bytes, so even the default 1 MB partition makes for a long task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Scaled down with maxPartitionBytes, so each partition still fits the same number of small files.
    "spark.sql.files.openCostInBytes": "512k",
}

# Additional defaults for local mode, where keeping all cores busy while writing a large partition
# matters more than minimizing the file count.
SINGLE_NODE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

# Applied only to sessions the library creates, because it affects every query plan in the session.
NEW_SESSION_SETTINGS = {
    # Join keys are parsed from strings. Inferred null checks would be pushed down to the scan and repeat the parsing.
    "spark.sql.constraintPropagation.enabled": "false",
}

LOCAL_SETTINGS = {
    **NEW_SESSION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "12g",
    "spark.driver.extraJavaOptions": (
        "-Xms4g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Local files are cheap to open and list, so split small files and list folders without launching a Spark job.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Share one class loader across queries and tasks so that generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The default checkpoint file manager spawns several processes for each local file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_shuffle_partitions_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    defaults = PREFERRED_SETTINGS | (
        SINGLE_NODE_SETTINGS if is_local_mode(spark) else {}
    )
    missing_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    capped_sizes = {
        key: size
        for key, size in MAX_SIZE_SETTINGS.items()
        if parse_bytes(spark.conf.get(key)) > parse_bytes(size)
    }
    for key, value in (missing_defaults | capped_sizes | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def create_cluster_session(app_name: str = "plumehouse") -> SparkSession:
    """A session whose master, size and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config(map=NEW_SESSION_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    merged_settings = {
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("plumehouse").master(f"local[{cores}]")
    return configure_session(builder.config(map=merged_settings).getOrCreate())


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that fan out rows and must not be coalesced by input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Raise the shuffle partition count to match ``df`` if it has over twice as many partitions; return ``df``.

    Adaptive execution coalesces small partitions but never splits those of a window or aggregation, so with a fixed
    count their tasks would grow with the table. The count is never lowered, because plans run lazily and concurrently.
    """
    spark = df.sparkSession
    num_partitions = df.rdd.getNumPartitions()
    with _shuffle_partitions_lock:
        if num_partitions > 2 * get_shuffle_partitions(spark):
            spark.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    return df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of idle executors, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
