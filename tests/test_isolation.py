"""Tests that one ACO's files never affect another ACO's rows. All data is synthetic."""

from acoledger.plans.incremental import SavingsTable
from acoledger.plans.projection.queries import minimum_savings_rate
from acoledger.sources.merged_table import MergedTable
from tests.support.rows import (
    make_annual_workbook,
    make_benchmark_workbook,
    make_ledger,
    make_default_aco_cells,
    make_quarterly_workbook,
    make_raw_table,
    collect_sorted_tuples,
)


def make_other_aco_with_same_paths():
    cells = (
        make_benchmark_workbook("A", historical=(9000,) * 4)
        + make_annual_workbook("A")
        + make_quarterly_workbook("A", head_count=7)
    )
    return [
        {**cell, "aco_id": "B", "row_num": cell["row_num"] + 1000} for cell in cells
    ]


def test_acos_with_same_file_paths_are_isolated(spark):
    ledger = make_ledger(
        spark,
        workbook_cells=make_default_aco_cells("A") + make_other_aco_with_same_paths(),
    )
    columns = ("aco_id", "mean_projected_updated_benchmark", "assigned_beneficiaries")
    assert collect_sorted_tuples(ledger.current_projections, *columns) == [
        ("A", 3000, 1000),
        ("B", 9000, 7),
    ]


def test_minimum_savings_rate_uses_per_aco_beneficiary_count(spark):
    def make_cells_with_same_path(aco, row_offset, head_count):
        cells = make_quarterly_workbook("A", head_count=head_count)
        return [
            {**cell, "aco_id": aco, "row_num": cell["row_num"] + row_offset}
            for cell in cells
        ]

    cells = [
        *make_quarterly_workbook("A", head_count=2999),
        *make_quarterly_workbook("A", stamp="D250101", head_count=500),
        *make_cells_with_same_path("B", 1000, head_count=60_000),
        *make_cells_with_same_path("C", 2000, head_count="N/A"),
    ]
    rates = minimum_savings_rate(spark, make_ledger(spark, workbook_cells=cells))
    columns = ("aco_id", "assigned_beneficiaries", "msr_basis_applied", "estimated_msr")
    assert collect_sorted_tuples(rates, *columns) == [
        ("A", 2999, "variable", 0.05),
        ("B", 60_000, "variable", 0.02),
        ("C", None, None, None),
    ]


def test_incremental_refresh_isolates_acos_with_same_file_paths(spark, tmp_path):
    existing_cells = make_raw_table(
        spark, "workbook_cells", make_default_aco_cells("A")
    )
    new_cells = make_raw_table(
        spark, "workbook_cells", make_other_aco_with_same_paths()
    )
    savings = SavingsTable(
        MergedTable(spark, str(tmp_path), buckets=2), make_ledger(spark)
    )
    savings.publish(existing_cells)
    columns = ("aco_id", "merge_action", "mean_projected_updated_benchmark")
    report = collect_sorted_tuples(savings.refresh(existing_cells, new_cells), *columns)
    assert report == [("A", "kept", 3000), ("B", "inserted", 9000)]
