"""Spark session setup for the CLI, and helpers for running the library in any session."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Applied unless already set by the cluster or spark-submit. Skewed joins rely on AQE to split
# hot partitions, even at the cost of an extra shuffle. Per-line processing is expensive enough
# that even a 1 MB split justifies its own task.
RECOMMENDED_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Static settings that must be set before the session starts. Both reduce query planning time.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(app_name: str = "strandwork") -> SparkSession:
    """Get or create a session on the environment's master and apply the recommended settings."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=STARTUP_SETTINGS)
            .getOrCreate()
        )
    for key, value in RECOMMENDED_SETTINGS.items():
        set_if_unset(spark, key, value)
    return spark


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any settings that are not already set, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def submit_in_background[Result](
    spark: SparkSession, func: Callable[[], Result]
) -> Future[Result]:
    """Run ``func`` in a background thread to overlap Spark jobs that each leave most cores idle."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(func))
    pool.shutdown(wait=False)
    return future


def register_pickle_by_value() -> None:
    """Pickle the library's Arrow functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
