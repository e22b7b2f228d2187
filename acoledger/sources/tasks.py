"""Partition sizing that keeps each task's rows in memory, regardless of table size.

Spark sizes tasks by compressed bytes. Cell-level and monthly data is up to 100x larger in
memory than on disk, and 20x larger than in a shuffle, so default-sized tasks sort gigabytes
of data and spill to disk.
"""

import threading
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from acoledger.session import settings_applied

_MB = 1024 * 1024
FILE_BYTES_PER_PARTITION = 2 * _MB

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CONF_UPPER_BOUNDS = {
    "spark.sql.files.maxPartitionBytes": 16 * _MB,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * _MB,
}
# Concurrent writers let a task skip sorting by the partition column when it has few values.
_CONF_LOWER_BOUNDS = {"spark.sql.maxConcurrentOutputFileWriters": 8}

_lock = threading.Lock()
_active_counts: Counter = Counter()
_conf_overrides: dict[object, ExitStack] = defaultdict(ExitStack)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's shuffle partition count, scaled up if ``frame`` reads large files."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaf.computeStats().sizeInBytes()))
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return max(
        _get_shuffle_partitions(frame.sparkSession),
        input_bytes // FILE_BYTES_PER_PARTITION,
    )


@contextmanager
def bounded_tasks(frame: DataFrame) -> Iterator[None]:
    """Temporarily override the session config to bound task sizes while computing ``frame``.

    Settings that are already stricter are kept. Contexts may overlap across threads; the
    original config is restored when the last one exits.
    """
    spark = frame.sparkSession
    num_partitions = estimate_shuffle_partitions(frame)
    jvm_session = spark._jsparkSession
    with _lock:
        overrides = {
            key: upper
            for key, upper in _CONF_UPPER_BOUNDS.items()
            if _get_conf_bytes(spark, key) > upper
        }
        overrides |= {
            key: lower
            for key, lower in _CONF_LOWER_BOUNDS.items()
            if _get_conf_bytes(spark, key) < lower
        }
        if num_partitions > _get_shuffle_partitions(spark):
            overrides[_INITIAL_PARTITIONS_KEY] = num_partitions
        settings = {key: str(value) for key, value in overrides.items()}
        _conf_overrides[jvm_session].enter_context(settings_applied(spark, settings))
        _active_counts[jvm_session] += 1
    try:
        yield
    finally:
        with _lock:
            _active_counts[jvm_session] -= 1
            if not _active_counts[jvm_session]:
                del _active_counts[jvm_session]
                _conf_overrides.pop(jvm_session).close()
