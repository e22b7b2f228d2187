"""Tests for member assignment, cohort and risk score, with one synthetic person per case."""

from datetime import date

import pytest

from tests.support.rows import collect_by_key, make_ledger

CURRENT_YEAR_LIST_FILE = "P.A1.ACO.QALR.2025Q4.D251001.csv"
NEXT_YEAR_LIST_FILE = "P.A1.ACO.QALR.2026Q1.D260301.csv"
INITIAL_LIST_FILE = "P.A1.ACO.AALR.D259999.csv"

FLAG = "assignment_list_enroll_flag"
COLUMN = "assignment_list_score_column"
CODES_SOURCE = "eligibility_codes"
DUAL_CODES = ("01", "02", "04", "08", "0.5", " 1e0")
NON_DUAL_CODES = ("03", "09", "00", "NA", "0.25", "2", None)

# person_id -> (year_month, is_assigned, enrollment_type, enrollment_type_source, risk_score)
EXPECTED = {
    "flag_beats_column": ("202503", True, "disabled", FLAG, 1.1),
    "column_types": ("202503", True, "disabled", COLUMN, 0.9),
    "monthly_score": ("202503", True, "esrd", CODES_SOURCE, 0.3),
    "off_year": ("202503", False, "aged_dual", FLAG, None),
    "off_year_unflagged": ("202503", False, None, None, None),
    "two_packages": ("202303", True, "esrd", FLAG, 1.0),
    "lookback": ("202403", False, "aged_non_dual", FLAG, None),
    "reissued_list": ("202503", True, "esrd", FLAG, None),
    "direct": ("202503", True, "esrd", FLAG, None),
    "by_claims": ("202503", True, "disabled", FLAG, None),
    "by_exclusions": ("202503", True, "aged_dual", FLAG, None),
    "passed_over": ("202503", False, None, None, None),
    "later_span": ("202503", False, "disabled", CODES_SOURCE, None),
    "entitled": ("202503", False, "esrd", CODES_SOURCE, None),
    **{
        f"dual {code}": ("202503", False, "aged_dual", CODES_SOURCE, None)
        for code in DUAL_CODES
    },
    **{
        f"dual {code}": ("202503", False, "aged_non_dual", CODES_SOURCE, None)
        for code in NON_DUAL_CODES
    },
}


def make_assignment_row(
    mbi, enroll_flag, file_name=CURRENT_YEAR_LIST_FILE, month="202503", **overrides
):
    row = {
        "current_bene_mbi_id": mbi,
        "bene_member_month": month,
        "file_name": file_name,
    }
    return {"aco_id": "A1", "enroll_flag": enroll_flag, **row, **overrides}


def span(person_id, status_code, start_date=date(2020, 1, 1), **overrides):
    row = {
        "person_id": person_id,
        "medicare_status_code": status_code,
        "enrollment_start_date": start_date,
    }
    return {"data_source": "claims", **row, **overrides}


def make_mbi_xref_row(previous_mbi, current_mbi, month="01"):
    return {
        "previous_bene_mbi": previous_mbi,
        "current_bene_mbi": current_mbi,
        "report_month": month,
    }


@pytest.fixture(scope="module")
def resolved(spark):
    ledger = make_ledger(
        spark,
        member_months=[
            {
                "aco_id": "A1",
                "person_id": person,
                "data_source": "claims",
                "year_month": case[0],
            }
            for person, case in [*EXPECTED.items()] * 2
        ],
        assignment_months=[
            make_assignment_row("flag_beats_column", 2, agdu_score=1.1, new_enrollee=1),
            make_assignment_row(
                "column_types", 0, dis_score=0.9, agnd_score=5.0, new_enrollee=7
            ),
            make_assignment_row(
                "monthly_score", 9, bene_rsk_r_scre_02=0.2, bene_rsk_r_scre_03=0.3
            ),
            make_assignment_row("off_year", 3, NEXT_YEAR_LIST_FILE, agdu_score=2.0),
            make_assignment_row(
                "off_year_unflagged", None, NEXT_YEAR_LIST_FILE, agdu_score=2.0
            ),
            make_assignment_row(
                "two_packages",
                1,
                "P.A1.ACO.AALR.Y2023.D251001.csv",
                "202303",
                esrd_score=1.0,
            ),
            make_assignment_row(
                "two_packages",
                2,
                "P.A1.ACO.AALR.Y2023.D261001.csv",
                "202303",
                dis_score=2.0,
            ),
            make_assignment_row(
                "lookback", 4, INITIAL_LIST_FILE, "202403", agnd_score=2.0
            ),
            make_assignment_row("reissued_list", 1, file_date=date(2025, 12, 31)),
            make_assignment_row(
                "reissued_list",
                4,
                INITIAL_LIST_FILE,
                file_date=date(2025, 1, 1),
                agnd_score=2.0,
            ),
            make_assignment_row("direct", 1),
            make_assignment_row("retired_direct", 4),
            make_assignment_row("in_both_crosswalks", 2),
            make_assignment_row("corrected", 3),
            make_assignment_row("passed_over", 1, aco_id="A2"),
            make_assignment_row("stranger", 1),
            make_assignment_row(None, 1, "P.A1.ACO.QALR.2025Q1.D241001.csv"),
        ],
        claims_mbi_xref=[
            {"prvs_num": "direct", "crnt_num": "passed_over"},
            {"prvs_num": "retired_direct", "crnt_num": "direct"},
            {"prvs_num": "in_both_crosswalks", "crnt_num": "by_claims"},
            {"prvs_num": "corrected", "crnt_num": "stranger"},
        ],
        exclusion_mbi_xref=[
            make_mbi_xref_row("in_both_crosswalks", "passed_over"),
            make_mbi_xref_row("corrected", "passed_over"),
            make_mbi_xref_row("corrected", "by_exclusions", "02"),
        ],
        eligibility_spans=[
            span("monthly_score", "31"),
            span("passed_over", "10", data_source="another"),
            span("later_span", "11"),
            span("later_span", "20", date(2025, 3, 31)),
            span("later_span", "10", date(2025, 4, 1)),
            span("entitled", "00", original_reason_entitlement_code="2"),
            *(
                span(f"dual {code}", "10", dual_status_code=code)
                for code in DUAL_CODES + NON_DUAL_CODES
            ),
        ],
    )
    return collect_by_key(ledger.member_month_risk, "person_id")


@pytest.mark.parametrize("person", EXPECTED)
def test_member_month_uses_highest_priority_source(resolved, person):
    row = resolved[person]
    actual = (
        row.is_assigned,
        row.enrollment_type,
        row.enrollment_type_source,
        row.risk_score,
    )
    assert (row.year_month, *actual) == EXPECTED[person]
    assert (row.alr_file_name is not None) is row.is_assigned


def test_output_keys_match_member_month_spine(resolved):
    assert set(resolved) == set(EXPECTED)


def test_rows_include_match_provenance(resolved):
    assert [
        resolved[p].mbi_crosswalk_source
        for p in ("direct", "by_claims", "by_exclusions")
    ] == [
        "direct",
        "cclf_beneficiary_xref",
        "excluded_beneficiary_mbi_xref",
    ]
    multi_package_row = resolved["two_packages"]
    assert (
        multi_package_row.alr_delivery_performance_year,
        multi_package_row.alr_report_year,
    ) == (2025, 2023)
    assert resolved["flag_beats_column"].is_new_enrollee is True
    assert resolved["column_types"].is_new_enrollee is None
