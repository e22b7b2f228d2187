"""Tests for the release quality gate, using synthetic ACOs with at most one data issue each."""

import json

import pytest
from acoledger.audits import gate
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    make_annual_workbook,
    make_benchmark_workbook,
    make_ledger,
    make_quarterly_workbook,
)

COMPONENTS_SECTION = "Component Expenditures per Assigned Beneficiary"
ACOS = ("sound", "warned", "rateless", "swapped")


def make_workbooks(aco, is_swapped):
    """Build workbooks that match every sheet's signature and give each member a rate of 100 PMPM."""
    benchmark_workbook = make_benchmark_workbook(aco, historical=(1200,) * 4)
    for year in ("BY1", "BY3"):
        benchmark_workbook.cohorts(
            "bnmrk_table_1", "CMS-HCC Risk Ratio", year, (1,) * 4, section_code="C"
        )
    benchmark_workbook.cohorts(
        "bnmrk_table_4", None, "BY1", (9000 if is_swapped else 1,) * 4
    )
    return [
        *benchmark_workbook,
        *make_annual_workbook(aco).cell(
            "aexpu_table_1", COMPONENTS_SECTION, "Hospice", "ACO-Specific", 1
        ),
        *make_quarterly_workbook(aco).cell(
            "qexpu_table_1", COMPONENTS_SECTION, "Hospice", "ACO-Specific", 1
        ),
    ]


def make_raw_rows(is_corrected=False):
    def make_agreement(aco):
        msr_type = "Fixed" if aco == "rateless" and not is_corrected else "Variable"
        return {"aco_id": aco, "performance_year": 2025, "msr_type": msr_type}

    member_months = [
        {
            "aco_id": aco,
            "person_id": f"{aco} {n}",
            "year_month": month,
            "year_nbr": month[:4],
        }
        for aco in ACOS
        for n, month in enumerate([*["202501"] * 4, "202401", "??"], start=1)
    ]
    assignment_defaults = {
        "bene_member_month": "202501",
        "esrd_score": 1.0,
        "file_name": "P.QALR.2025Q1.D25",
    }
    return {
        "workbook_cells": [
            cell
            for aco in ACOS
            for cell in make_workbooks(aco, aco == "swapped" and not is_corrected)
        ],
        "aco_agreements": [make_agreement(aco) for aco in ACOS if aco != "warned"],
        "member_months": [
            {**month, "member_month_id": i, "data_source": "claims"}
            for i, month in enumerate(member_months)
        ],
        "assignment_months": [
            {
                **assignment_defaults,
                "aco_id": aco,
                "current_bene_mbi_id": f"{aco} {n}",
                "enroll_flag": n,
            }
            for aco in ACOS
            for n in (1, 2, 3, 4)
        ],
    }


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    ledger = make_ledger(spark, **make_raw_rows())
    output_dir = str(tmp_path_factory.mktemp("release"))
    return ledger, gate.publish_release(ledger, output_dir)


@pytest.mark.parametrize("fact", [gate.SAVINGS, gate.MEMBERS])
def test_union_of_published_and_quarantined_rows_equals_fact_table(released, fact):
    ledger, version = released
    published_df, quarantined_df = (
        version.read(f"{destination}_{fact}") for destination in gate.PLACES
    )
    assert published_df.dtypes == quarantined_df.dtypes == ledger[fact].dtypes
    assert_same_rows(
        published_df.union(quarantined_df).toArrow(), ledger[fact].toArrow()
    )
