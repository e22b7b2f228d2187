"""DataFrame size estimation and broadcast threshold checks."""

import time

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from acoledger.sources.scratch import materialize

_ROW_BYTES = 16
_FIELD_BYTES = 8
_METRICS_TIMEOUT_SECONDS = 10
_SCAN_NODES = ("LogicalRelation", "LocalRelation")
_NARROW_NODES = ("Project", "Filter", "SubqueryAlias")


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which assumes filters and groupings drop no rows."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only scans, filters and projects, making it cheap to recompute."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _NARROW_NODES:
        plan = plan.child()
    return plan.nodeName() in _SCAN_NODES


def _estimate_variable_bytes(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType):
        if not isinstance(field.dataType, StringType | BinaryType):
            return "0"
    return f"coalesce(octet_length(string(`{field.name}`)), 0)"


def _estimate_memory_bytes(df: DataFrame) -> Column:
    fixed_bytes = _ROW_BYTES + _FIELD_BYTES * len(df.columns)
    row_size_expr = " + ".join(
        [f"{fixed_bytes}L", *map(_estimate_variable_bytes, df.schema)]
    )
    return F.expr(f"coalesce(sum({row_size_expr}), 0) AS in_memory")


def _has_arrived(observation: Observation) -> bool:
    """Poll for observed metrics with a timeout, since a busy application may drop the event."""
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.005)
    return future.isCompleted()


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df``, materialized unless already a scan, and whether it is small enough to broadcast.

    Files can be 40x smaller than their rows in memory, so the in-memory size is compared with
    Spark's threshold. It is observed during the write; task retries can only overestimate it.
    """
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if not is_scan(df):
        observation = Observation()
        df = materialize(df.observe(observation, _estimate_memory_bytes(df)), "lookup")
        if _has_arrived(observation):
            return df, observation.get["in_memory"] <= broadcast_threshold
    if estimated_bytes(df) > broadcast_threshold:
        return df, False
    [(memory_bytes,)] = df.coalesce(1).select(_estimate_memory_bytes(df)).collect()
    return df, memory_bytes <= broadcast_threshold
