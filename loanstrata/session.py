"""Spark session configuration. Results do not depend on these settings, the session time zone or ANSI mode."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A lower bound is needed because a cluster reports very few cores during startup.
_MIN_LISTING_PARALLELISM = 32


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this library's jobs, with the web UI disabled. ``settings`` override defaults."""
    builder = (
        SparkSession.builder.appName("loanstrata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording a Python call site for every expression triples the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_missing_configs(spark, {})
    return spark


@contextmanager
def preferred_settings(
    spark: SparkSession, further: dict[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the library defaults and ``further`` configs, skipping any the session has already set."""
    added_keys = _set_missing_configs(spark, further or {})
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism for the rest of the session, unless it is already configured.

    By default Spark runs one listing task per file in a micro-batch, and each task result takes about 3 kB.
    A file stream reads this config from its reader's session before every batch, so the setting must outlive
    a :func:`preferred_settings` block.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, _get_listing_parallelism(spark))


def _get_listing_parallelism(spark: SparkSession) -> str:
    cores = spark.sparkContext.defaultParallelism
    return str(cores if is_local(spark) else max(cores, _MIN_LISTING_PARALLELISM))


def _set_missing_configs(spark: SparkSession, further: dict[str, str]) -> list[str]:
    defaults = further | {
        # The JVM does not JIT-compile larger methods, and cleaning a wide table would generate one.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Late events are always accepted, so streaming state never expires and must be stored off-heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        _LISTING_PARALLELISM_KEY: _get_listing_parallelism(spark),
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run an independent job for each item concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
