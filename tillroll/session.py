"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

Settings = Mapping[str, str | int | bool]

# Static settings, fixed at session startup.
STARTUP_SETTINGS = {
    # Iterative jobs checkpoint every iteration; each checkpoint can be deleted once the next is written.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations repeat their plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in its own session; artifact isolation would prevent sharing the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Per-order and per-product streaming state outgrows the heap; RocksDB keeps it on disk. Every streaming job
# uses these settings unless the session overrides them.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Applied only if not already set by the cluster or spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting skewed join partitions is worthwhile even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Session settings are shared across threads, so only one thread may change them at a time.
_settings_lock = RLock()


def build_session(app_name: str = "tillroll") -> SparkSession:
    """Return the active session unchanged, or create one with this library's defaults."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    # Streams commit every state partition in every micro-batch; the default of 200 is too many for one machine.
    local_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    for name, value in get_unset_defaults(spark, DEFAULT_SETTINGS | local_conf).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(spark: SparkSession, defaults: Settings) -> Settings:
    """Return the defaults whose keys are not explicitly set in the session."""
    with _settings_lock:
        return {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(spark: SparkSession, values: Settings) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the block keeps them for its lifetime."""
    with _settings_lock:
        previous_values = {name: spark.conf.get(name, None) for name in values}
        for name, value in values.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
