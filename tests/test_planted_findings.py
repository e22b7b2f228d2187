"""Test the exact findings of each audit on synthetic raw rows with valid and invalid cases."""

import pytest
from pyspark.sql import functions as F
from pytest import approx
from acoledger.plans.projection.queries import serving_projection_by_year
from tests.support.rows import (
    make_annual_workbook,
    make_benchmark_workbook,
    make_ledger,
    make_default_aco_cells,
    make_quarterly_workbook,
    collect_sorted_tuples,
)

ASSIGNMENT_LIST_FILE = "P.QALR.2025Q1.D250401.csv"


def make_member_month_rows(aco, person_ids):
    base_row = {
        "aco_id": aco,
        "data_source": "claims",
        "year_month": "202501",
        "year_nbr": "2025",
    }
    return [
        {**base_row, "member_month_id": i, "person_id": person_id}
        for i, person_id in enumerate(person_ids)
    ]


def make_assignment_row(person_id, enroll_flag, **overrides):
    row = {
        "aco_id": "A",
        "bene_member_month": "202501",
        "file_name": ASSIGNMENT_LIST_FILE,
    }
    return {
        **row,
        "current_bene_mbi_id": person_id,
        "enroll_flag": enroll_flag,
        **overrides,
    }


def collect_findings_by_aco(findings_df, *columns):
    return collect_sorted_tuples(
        findings_df.withColumn("aco", F.split("file_path", "/")[1]), "aco", *columns
    )


@pytest.fixture(scope="module")
def capped(spark):
    """Return a ledger with rates of 100 PMPM and an aggregate risk ratio of 1.25 (cohort means 2, 1, 1, 1)."""
    workbook = make_benchmark_workbook("A", historical=(1200,) * 4)
    workbook.cohorts("bnmrk_table_1", "Score", "BY3", (1,) * 4, section_code="C")
    members = dict(
        p=(1, 1.5), q=(1, 2.5), r=(2, 1.0), s=(3, 1.0), t=(4, 1.0), u=(4, None)
    )
    ledger = make_ledger(
        spark,
        workbook_cells=workbook
        + make_annual_workbook("A")
        + make_quarterly_workbook("A", person_years=(25,) * 4),
        member_months=make_member_month_rows("A", members),
        assignment_months=[
            make_assignment_row(person_id, flag, esrd_score=score)
            for person_id, (flag, score) in members.items()
        ],
    )
    ledger.store("member_rates", "risk_adjusted_quarters")
    return ledger


def test_serving_projection_warns_on_multiple_acos_and_uses_latest_quarter_of_lowest_id(
    spark,
):
    selected_cells = (
        make_benchmark_workbook("B", historical=(2400,) * 4)
        + make_annual_workbook("B")
        + make_quarterly_workbook("B", quarter=2)
    )
    other_cells = (
        make_default_aco_cells("A")
        + make_quarterly_workbook("B")
        + make_default_aco_cells("C", quarter=2)
    )
    single_aco_cells = [
        {**cell, "performance_year": "2024"} for cell in make_default_aco_cells("D")
    ]
    ledger = make_ledger(
        spark,
        workbook_cells=selected_cells + other_cells + single_aco_cells,
        member_months=make_member_month_rows("A", "pq")
        + make_member_month_rows("Z", "r"),
    )
    assert collect_sorted_tuples(serving_projection_by_year(spark, ledger)) == [
        (2024, "D", "2025Q1", "D250601", 250, 1, None, 0, 0),
        (2025, "B", "2025Q2", "D250601", approx(200), 3, "warn", 3, approx(600)),
    ]
