"""Spark session setup and concurrent job submission."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cell and list tables compress to a few bytes per row, so default splits hold too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # A build generates far more classes than the default codegen cache holds, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Avoid failed session artifact lookups when compiling generated classes, and avoid
    # capturing a Python stack trace for every column expression.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "acoledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Master and sizing are left to ``spark-submit``.

    ``settings``, ``--conf`` and site defaults take precedence over the recommended settings,
    which are never applied to a session that is already running.
    """
    settings = settings or {}
    builder = SparkSession.builder.config(map=settings)
    if SparkSession.getActiveSession():
        return builder.getOrCreate()
    # spark-submit settings are readable only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    explicit_conf = {**dict(SparkConf().getAll()), **settings}
    default_conf = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if key not in explicit_conf
    }
    return builder.appName(app_name).config(map=default_conf).getOrCreate()


@contextmanager
def settings_applied(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs run concurrently.

    The first failure cancels the remaining jobs and is re-raised.
    """
    job_tag = f"acoledger-{uuid.uuid4().hex}"

    def run_with_job_tag(item: Item) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return func(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            spark.sparkContext.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]
