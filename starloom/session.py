"""Spark session setup tuned for the library's jobs. Every job also runs on a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_CONF = {
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep one state row per key with no expiry, so store state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each daily fact task writes a single month, so the writer can skip sorting rows by month.
    MAX_FILE_WRITERS_KEY: "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load plans hundreds of similar stages, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_lock = Lock()
_saved_conf_values: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF``, overridden by ``conf``. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the ``with`` block.

    Blocks that set the same value may overlap across threads. The original value is restored when the last exits.
    """
    with _conf_lock:
        current_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        _saved_conf_values.setdefault((spark, name), []).append(current_value)
    try:
        yield
    finally:
        with _conf_lock:
            saved_value = _saved_conf_values[spark, name].pop()
            if not _saved_conf_values[spark, name]:
                del _saved_conf_values[spark, name]
            if saved_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, saved_value)


def enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output file writers in the ``with`` block, so partitioned writes can skip sorting."""
    current_value = spark.conf.get(MAX_FILE_WRITERS_KEY, None)
    return temporary_setting(
        spark,
        MAX_FILE_WRITERS_KEY,
        (
            RECOMMENDED_CONF[MAX_FILE_WRITERS_KEY]
            if int(current_value or 0) < 2
            else current_value
        ),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold_bytes
    )
