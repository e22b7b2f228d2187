"""Tests for streaming jobs and incremental refresh with late data, duplicates and restarts."""

import os
from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from acoledger.plans.incremental import SavingsTable
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.tables import create_local_relation
from acoledger.streaming.assignments import upsert_assignments
from acoledger.streaming.landing import LandingZone
from acoledger.streaming.spending import track_spending
from acoledger.streaming.workbooks import ingest_workbook_cells, track_latest_deliveries
from tests.support.rows import (
    make_benchmark_workbook,
    make_ledger,
    make_default_aco_cells,
    make_quarterly_workbook,
    make_raw_table,
    collect_sorted_tuples,
)


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    paths = (str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    return LandingZone(spark, *paths, files_per_batch=1, state_partitions=2)


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "table"), buckets=2)


def write_landing_file(landing, feed, rows):
    path = f"{landing.path}/{len(os.listdir(landing.path))}.parquet"
    pq.write_table(make_raw_table(landing.spark, feed, rows).toArrow(), path)
    return path


def fail_after_merge(start_query, monkeypatch, method_name="merge"):
    """Fail a micro-batch after its merge but before the checkpoint commit, forcing a replay."""
    original_merge = getattr(MergedTable, method_name)

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, method_name, merge_then_fail)
        start_query().awaitTermination()


def test_deduplicates_cells_regardless_of_arrival_time(landing, tmp_path):
    initial_cells = make_benchmark_workbook("A1")
    older_cells = make_benchmark_workbook("A1", "D190101")
    staged_path = str(tmp_path / "staged")
    write_landing_file(landing, "workbook_cells", initial_cells[:5] * 2)
    ingest_workbook_cells(landing, staged_path).awaitTermination()
    old_timestamps = (1e9, 1e9)
    os.utime(
        write_landing_file(landing, "workbook_cells", initial_cells + older_cells),
        old_timestamps,
    )
    ingest_workbook_cells(landing, staged_path).awaitTermination()

    actual = collect_sorted_tuples(
        landing.spark.read.parquet(staged_path), "file_path", "row_num", "value_numeric"
    )
    expected = [
        (c["file_path"], c["row_num"], int(c["value_text"]))
        for c in initial_cells + older_cells
    ]
    assert actual == sorted(expected)


def test_late_older_workbook_is_counted_but_does_not_replace_latest(
    landing, table, monkeypatch
):
    latest_cells = make_benchmark_workbook("A1", trend=None)
    invalid_year_cells = make_benchmark_workbook(
        "A2", trend=None, performance_year="PY"
    )
    write_landing_file(landing, "workbook_cells", latest_cells[:2] + invalid_year_cells)
    start_query = partial(track_latest_deliveries, landing, table)
    fail_after_merge(start_query, monkeypatch, "replace_parts")
    settlement_cells = make_benchmark_workbook(
        "A1", "D260801", trend=None, submission_id="STLMT.D260801"
    )
    write_landing_file(
        landing,
        "workbook_cells",
        latest_cells[2:]
        + make_benchmark_workbook("A1", "D250101", trend=None)
        + settlement_cells,
    )
    track_latest_deliveries(landing, table).awaitTermination()

    columns = ("aco_id", "performance_year", "file_date", "workbook_count")
    assert collect_sorted_tuples(table.read(), *columns) == [
        ("A1", 2025, date(2025, 6, 1), 2),
        ("A2", None, date(2025, 6, 1), 1),
    ]


def test_late_arriving_earlier_package_takes_precedence_for_its_year(
    spark, landing, table
):
    def make_assignment(mbi, file_name, file_date, month="202403"):
        row = {
            "current_bene_mbi_id": mbi,
            "bene_member_month": month,
            "file_name": file_name,
        }
        return {"aco_id": "A1", "file_date": file_date, **row}

    restated_file = ".AALR.Y2024.D25"
    rolling_file = ".QALR.2025Q1.D25"
    same_year_file = ".QALR.2024Q4.D24"
    person_rows = [(person_id, person_id, 0) for person_id in ("p", "q")]
    person_lookup_df = create_local_relation(
        spark, person_rows, "person_id STRING, bene_mbi_id STRING, route INT"
    )
    columns = ("person_id", "year_month", "alr_file_name", "is_assigned")

    initial_rows = [
        make_assignment("p", rolling_file, date(2025, 3, 31), month)
        for month in ("202403", "202501")
    ]
    write_landing_file(
        landing,
        "assignment_months",
        [*initial_rows, make_assignment("p", restated_file, date(2024, 12, 31))],
    )
    upsert_assignments(landing, person_lookup_df, table).awaitTermination()
    unchanged_row = ("p", "202501", rolling_file, True)
    assert collect_sorted_tuples(table.read(), *columns) == [
        ("p", "202403", restated_file, True),
        unchanged_row,
    ]

    write_landing_file(
        landing,
        "assignment_months",
        [make_assignment("stranger", same_year_file, None, month=None)],
    )
    upsert_assignments(landing, person_lookup_df, table).awaitTermination()
    assert collect_sorted_tuples(table.read(), *columns) == [
        ("p", "202403", rolling_file, False),
        unchanged_row,
    ]


def test_spending_totals_are_idempotent_on_batch_replay(
    spark, landing, table, monkeypatch
):
    def make_paid_rows(month, *amounts):
        return [
            {"aco_id": "A1", "year_month": month, "medical_paid": a} for a in amounts
        ]

    projections_df = create_local_relation(
        spark,
        [("A1", 2025, 1, "2025Q1", 999.0), ("A1", 2025, 2, "2025Q2", 10.0)],
        "aco_id STRING, performance_year INT, quarter_num INT, period STRING,"
        " mean_projected_updated_benchmark_pmpm DOUBLE",
    )
    write_landing_file(
        landing,
        "member_months",
        make_paid_rows("202501", Decimal(100), None) + make_paid_rows("202301", None),
    )
    fail_after_merge(
        lambda: track_spending(landing, projections_df, table), monkeypatch
    )
    write_landing_file(
        landing, "member_months", make_paid_rows("202501", Decimal("-0.50"))
    )
    track_spending(landing, projections_df, table).awaitTermination()
    assert collect_sorted_tuples(table.read()) == [
        ("A1", "202301", 1, 0, 0, None, None),
        ("A1", "202501", 3, 2, Decimal("99.50"), 10.0, 79.5),
    ]


def test_refresh_upserts_and_deletes_idempotently(spark, table):
    existing_cells = [
        cell
        for aco_id in ("quiet", "reissued", "superseded")
        for cell in make_default_aco_cells(aco_id)
    ]
    new_cells = [
        *make_quarterly_workbook("reissued", "D251101", spending=3300),
        *make_quarterly_workbook("reissued", "D251101", quarter=2),
        *make_benchmark_workbook("superseded", "D251101", trend=None),
    ]
    existing_df, new_df = (
        make_raw_table(spark, "workbook_cells", rows)
        for rows in (existing_cells, new_cells)
    )
    savings_table = SavingsTable(table, make_ledger(spark))
    savings_table.publish(existing_df)

    columns = ("aco_id", "period", "merge_action", "savings_status")
    assert collect_sorted_tuples(
        savings_table.refresh(existing_df, new_df), *columns
    ) == [
        ("quiet", "2025Q1", "kept", "above_msr"),
        ("reissued", "2025Q1", "updated", "no_savings"),
        ("reissued", "2025Q2", "inserted", "above_msr"),
        ("superseded", "2025Q1", "deleted", None),
    ]
    merged_rows = collect_sorted_tuples(table.read())
    assert (
        collect_sorted_tuples(
            savings_table.refresh(existing_df, new_df), "merge_action"
        )
        == [("kept",)] * 3
    )
    assert collect_sorted_tuples(table.read()) == merged_rows
