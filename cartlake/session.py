"""Spark settings that the jobs depend on, and a session builder for the command line."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_TIME_ZONE_KEY = "spark.sql.session.timeZone"
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")

# Accept duplicate keys in a JSON object instead of failing to parse it; the last value is kept.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

PREFERRED_SETTINGS = {
    **JSON_SETTINGS,
    _TIME_ZONE_KEY: "UTC",
    # Split joins skewed by a hot user or product at runtime, even if that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default timestamp encoding (INT96) has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM's case mappings are sufficient for lower(), and skipping ICU saves each executor seconds at startup.
    "spark.sql.icu.caseMappings.enabled": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming micro-batch or a report run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8

_settings_override_lock = Lock()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings to a session created outside `build_session`. Explicit settings are preserved."""
    apply_default_settings(spark, PREFERRED_SETTINGS)
    return spark


def get_utc_session(spark: SparkSession) -> SparkSession:
    """Return the session if its time zone is UTC, as the jobs require, or else a copy with the time zone set to UTC."""
    if spark.conf.get(_TIME_ZONE_KEY) in _UTC_NAMES:
        return spark
    utc_session = spark.newSession()
    for name, value in (spark.conf.getAll | {_TIME_ZONE_KEY: "UTC"}).items():
        if utc_session.conf.get(name, None) != value:
            utc_session.conf.set(name, value)
    return utc_session


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def with_settings(
    spark: SparkSession, required: Mapping[str, str], preferred: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, e.g. while starting a streaming query, which takes a copy of them.

    The block holds a global lock, so keep it short.
    """
    with _settings_override_lock:
        original_settings = {
            name: spark.conf.get(name, None) for name in (*required, *preferred)
        }
        try:
            for name in required:
                spark.conf.unset(name)
            apply_default_settings(spark, {**preferred, **required})
            yield
        finally:
            for name in original_settings:
                spark.conf.unset(name)
            apply_default_settings(
                spark,
                {
                    name: value
                    for name, value in original_settings.items()
                    if value is not None
                },
            )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    If an action fails, pending actions are cancelled and the error is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
