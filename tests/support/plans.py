"""Helpers for inspecting shuffles in the physical plans of queries and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from acoledger.session import settings_applied


class CapturedWrite(NamedTuple):
    path: str
    plan: str


def get_executed_plan(df: DataFrame) -> str:
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def find_exchanges(plan: str) -> list[str]:
    """Return the plan's hash-partitioning Exchange lines, in reverse execution order."""
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` with AQE and auto-broadcast joins disabled, and count the shuffled rows."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = map(node.children().apply, range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(df.sparkSession, static_plan_conf):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def bounded_writes() -> Iterator[list[CapturedWrite]]:
    """Capture the path and plan of each write that runs with ``maxPartitionBytes`` at 16 MiB."""
    writes, original_save = [], DataFrameWriter.save

    def capture_and_save(writer, path, *args, **kwargs):
        if writer._spark.conf.get("spark.sql.files.maxPartitionBytes") == str(16 << 20):
            writes.append(CapturedWrite(path, get_executed_plan(writer._df)))
        original_save(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "save", capture_and_save):
        yield writes
