"""Tests for shuffle volume, storage size and per-task data volume. All data is synthetic."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from acoledger import Ledger
from acoledger.analytics.membership import build_assignment_spells
from acoledger.analytics.spending import build_quarter_scorecard
from acoledger.audits import gate
from acoledger.operators import month_runs
from acoledger.operators.constraints import (
    UniqueKey,
    count_violations,
    find_duplicate_keys,
)
from acoledger.operators.ranking import rank_versions
from acoledger.plans.incremental import SavingsTable
from acoledger.session import settings_applied
from acoledger.sources import tasks
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.tables import create_local_relation, write_table
from acoledger.streaming.assignments import upsert_assignments
from acoledger.streaming.landing import LandingZone
from acoledger.streaming.spending import track_spending
from acoledger.streaming.workbooks import ingest_workbook_cells
from tests.support.plans import (
    bounded_writes,
    find_exchanges,
    get_executed_plan,
    count_shuffled_rows,
)
from tests.support.rows import (
    make_benchmark_workbook,
    make_ledger,
    make_default_aco_cells,
    make_quarterly_workbook,
    write_raw_layer,
    make_raw_table,
    collect_sorted_tuples,
)
from tests.support.session import without_broadcasts


def get_compression_codecs(df) -> set[str]:
    files = (pq.ParquetFile(Path(urlparse(uri).path)) for uri in df.inputFiles())
    footers = [file.metadata for file in files if file.metadata.num_row_groups]
    return {footer.row_group(0).column(0).compression for footer in footers}


def test_bounded_tasks_scales_partitions_with_file_size_and_restores_conf(
    spark, tmp_path, monkeypatch
):
    df = write_table(
        spark.range(5000).selectExpr("sha1(string(id))"), str(tmp_path / "table")
    )
    assert get_compression_codecs(df) == {"ZSTD"}
    monkeypatch.setattr(tasks, "FILE_BYTES_PER_PARTITION", 1000)
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), tasks.bounded_tasks(spark.range(1)):
        with tasks.bounded_tasks(df):
            pass
        assert (
            int(
                spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
                )
            )
            > 99
        )
        raise OSError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("BIGINT", [None, 0, 1, 15, 16, -1, -16, -17, 2**63 - 1, -(2**63)]),
        (
            "STRING",
            [None, "", "01", "1", "2025", "202501", "202512", "202513", "é|01", "0101"],
        ),
        ("INT", [None, 0, 1]),
    ],
)
def test_duplicate_key_counts_are_exact(spark, sql_type, values):
    rows = [
        (value,)
        for repeat_count, value in enumerate(values, 2)
        for _ in range(repeat_count)
    ]
    duplicates_df = find_duplicate_keys(
        create_local_relation(spark, rows, f"id {sql_type}"), UniqueKey(("id",))
    )
    assert dict(duplicates_df.collect()) == Counter(value for (value,) in rows)


@pytest.mark.parametrize("key", ["id", "concat(id DIV 12, lpad(id % 12 + 1, 2, '0'))"])
def test_adjacent_keys_are_packed_into_one_shuffle_row(spark, key):
    df = spark.range(12_000).selectExpr(f"{key} AS key")
    assert count_shuffled_rows(find_duplicate_keys(df, UniqueKey(("key",)))) < 1200


def test_unique_key_check_avoids_full_shuffle(spark):
    df = spark.range(12_000).union(spark.range(3))
    report_df = count_violations(df, [UniqueKey(("id",))])
    assert collect_sorted_tuples(report_df, "failing_rows") == [(6,)]
    assert count_shuffled_rows(report_df) < 1200


def test_ranks_long_version_strings_without_shuffle(spark):
    version_expr = "concat(repeat('x', 200), id % 2) AS version"
    df = spark.range(4000).selectExpr("id", "nullif(id DIV 20, 0) AS key", version_expr)
    expected = collect_sorted_tuples(df.selectExpr("*", "2 - id % 2"))
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        ranked_df = rank_versions(df, ["key"], ["version"])
    assert count_shuffled_rows(ranked_df) == 0
    assert collect_sorted_tuples(ranked_df) == expected
    with without_broadcasts(spark):
        assert (
            collect_sorted_tuples(rank_versions(df, ["key"], ["version"])) == expected
        )


def test_deduplicates_months_in_one_shuffle(spark):
    base_month_expr = "concat(2024 + id % 2, '01') AS base_month"
    runs_df = spark.range(100).selectExpr(
        "id % 9 AS key", base_month_expr, "int(id) AS months"
    )
    assert (
        len(
            find_exchanges(
                get_executed_plan(
                    month_runs.deduplicate_months(runs_df, ["key"], ["months"])
                )
            )
        )
        == 1
    )


def make_landing_zone(spark, base_dir: Path, feed: str, rows) -> LandingZone:
    make_raw_table(spark, feed, rows).coalesce(1).write.parquet(
        str(base_dir / "landing")
    )
    return LandingZone(
        spark, str(base_dir / "landing"), str(base_dir / "state"), state_partitions=2
    )


def test_upserted_assignments_are_exploded_after_last_shuffle(spark, tmp_path):
    row = {"aco_id": "A1", "current_bene_mbi_id": "p", "file_name": ".QALR.2025Q1.D25"}
    landing = make_landing_zone(
        spark, tmp_path, "assignment_months", [{**row, "bene_member_month": "202502"}]
    )
    schema = "person_id STRING, bene_mbi_id STRING, route INT"
    person_lookup_df = create_local_relation(spark, [("p", "p", 0)], schema)
    table = MergedTable(spark, str(tmp_path / "table"), buckets=2)
    with bounded_writes() as writes:
        upsert_assignments(landing, person_lookup_df, table).awaitTermination()
    plan = writes[-1].plan
    assert find_exchanges(plan[: plan.index("Generate posexplode")]) == []
    assert collect_sorted_tuples(table.read(), "year_month", "is_assigned") == [
        ("202502", True)
    ]


def test_release_audits_and_writes_in_bounded_tasks(spark, tmp_path):
    raw = write_raw_layer(
        spark, tmp_path / "raw", workbook_cells=make_default_aco_cells("A1")
    )
    with bounded_writes() as writes:
        gate.publish_release(Ledger.over(spark, raw), str(tmp_path / "release"))
    output_names = {
        Path(write.path).name.removeprefix("audit_name=") for write in writes
    }
    assert output_names >= {gate.SAVINGS, gate.MEMBERS, *gate.GATING_AUDITS}


def test_refresh_recomputes_savings_in_bounded_tasks(spark, tmp_path):
    savings_table = SavingsTable(
        MergedTable(spark, str(tmp_path / "table"), buckets=2), make_ledger(spark)
    )
    workbooks = (make_default_aco_cells("A1"), make_quarterly_workbook("A1", "D251101"))
    with bounded_writes() as writes:
        savings_table.refresh(
            *(make_raw_table(spark, "workbook_cells", cells) for cells in workbooks)
        )
    assert {Path(write.path).name.split("-")[0] for write in writes} >= {
        "affected",
        "savings",
    }


def test_ingested_cells_use_zstd_compression(spark, tmp_path):
    landing = make_landing_zone(
        spark, tmp_path, "workbook_cells", make_benchmark_workbook("A1")
    )
    staged_path = tmp_path / "cells"
    ingest_workbook_cells(landing, str(staged_path)).awaitTermination()
    assert get_compression_codecs(spark.read.parquet(str(staged_path))) == {"ZSTD"}


def test_ranking_few_resubmissions_avoids_sorting_historical_cells(spark):
    cells = [cell for i in range(50) for cell in make_benchmark_workbook(f"A{i}")]
    ledger = make_ledger(
        spark, workbook_cells=cells + make_benchmark_workbook("A1", "D250101")
    )
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        ranked_df = ledger.benchmark_historical
    assert "Sort" not in get_executed_plan(ranked_df)
    assert collect_sorted_tuples(ranked_df.groupBy("submission_rank").count()) == [
        (1, 200),
        (2, 4),
    ]
