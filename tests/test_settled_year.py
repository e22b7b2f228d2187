"""Test a settled year end to end for one synthetic ACO, against hand-computed results.

Each cohort has a historical benchmark of 12,000, a quarter of the person years and one member.
In-year risk scores equal the base year's. Settlement risk scores and demographic scores are
both 25% higher, so the cap is not binding and the settled benchmark is 15,000.
"""

from decimal import Decimal

import pytest
from pytest import approx

from acoledger.analytics import queries as reports
from acoledger.plans.projection.queries import serving_projection_by_year
from acoledger.plans.settlement.fields import FIELDS
from acoledger.sources.schemas import DEMOGRAPHIC_SCORE_COLUMNS
from tests.support.rows import (
    WorkbookBuilder,
    make_annual_workbook,
    make_benchmark_workbook,
    collect_by_key,
    make_ledger,
    make_quarterly_workbook,
    collect_sorted_tuples,
)

UNIFORM_BENCHMARKS = (12000,) * 4


def workbook_cells():
    final_cells = make_benchmark_workbook("A", "D250601", UNIFORM_BENCHMARKS)
    final_cells.cohorts("bnmrk_table_1", "Score", "BY3", (1,) * 4, section_code="C")
    preliminary_cells = make_benchmark_workbook(
        "A", "D250301", (4000, *UNIFORM_BENCHMARKS[1:])
    ) + make_annual_workbook("A", "D250301")
    equal_person_years = {"person_years": (25,) * 4}
    q1_cells = make_quarterly_workbook("A", spending=12600, **equal_person_years)
    q2_cells = make_quarterly_workbook(
        "A", "D250815", quarter=2, spending=10800, **equal_person_years
    )
    return (
        preliminary_cells
        + final_cells
        + make_annual_workbook("A")
        + q1_cells
        + q2_cells
        + make_quarterly_workbook("B", spending=9000)
    )


def settlement_cells():
    workbook = WorkbookBuilder("A", "settlement", "STLMT.D1", row_kind="DETAIL")
    workbook.cohorts(
        "stlmt_table_1", None, "Benchmark", UNIFORM_BENCHMARKS, section_code="L"
    )
    workbook.cohorts(
        "stlmt_table_2", None, "Benchmark Period", UNIFORM_BENCHMARKS, section_code="A"
    )
    for code, value in {"C": 1.25, "F": 1, "G": 15000, "H": 0.25}.items():
        workbook.cohorts("stlmt_table_2", None, "PY", (value,) * 4, section_code=code)
    for code, value in {"A": 0.25, "B": 1, "C": 1.25, "D": 1.25, "E": 1}.items():
        workbook.cohorts("stlmt_table_a1", None, code, (value,) * 4, column_code=code)
    # Injected errors: a wrong final ratio, weighted average and net payment, and two unparseable lines.
    workbook.cohorts(
        "stlmt_table_a1", None, "I", (1.5, 1.25, 1.25, 1.25), column_code="I"
    )
    workbook.cell("stlmt_table_a1", None, "Weighted Average", "D", 1.3, column_code="D")
    workbook.cell(
        "stlmt_table_2",
        None,
        "Benchmark",
        "PY",
        15000,
        section_code="I",
        row_kind="CODE",
    )
    line_items = {
        "E": 12000,
        "F": "15,000",
        "HH": 90,
        "KK": "–",
        "MM": 80,
        "Y": "high",
        "ZZ": 1,
    }
    for code, value in line_items.items():
        workbook.cell(
            "stlmt_table_3",
            None,
            "Line",
            "PY",
            value,
            section_code=code,
            row_kind="CODE",
        )
    return workbook


@pytest.fixture(scope="module")
def year(spark):
    # Person ID, month, enrollment flag on the assignment list, and paid amount.
    month_specs = [
        *[
            ("p1", "202501", 1, 3000),
            ("p2", "202501", 2, 1500),
            ("p3", "202501", 3, 500),
        ],
        *[
            ("p4", "202501", 4, 1000),
            ("p4", "202502", 3, 1000),
            ("p4", "202504", 3, 2000),
        ],
        ("p5", "202501", None, 700),
    ]
    member_months = [
        {
            "member_month_id": i,
            "aco_id": "A",
            "person_id": person_id,
            "data_source": "claims",
        }
        | {"year_month": month, "year_nbr": "2025", "medical_paid": Decimal(amount)}
        for i, (person_id, month, _, amount) in enumerate(month_specs)
    ]
    assignments = [
        {"aco_id": "A", "current_bene_mbi_id": person_id, "bene_member_month": month}
        | {"enroll_flag": flag, "esrd_score": 1.0, "file_name": "P.QALR.2025Q2.D250701"}
        for person_id, month, flag, _ in month_specs
        if flag
    ]
    population = [
        {"aco_id": "A", "performance_year": "2025", "is_latest_delivery": True}
        | {"bene_mbi_id": person_id, "enrollflag1": flag, "bene_rsk_r_scre_01": 1.25}
        | dict.fromkeys(DEMOGRAPHIC_SCORE_COLUMNS, 1.25)
        for flag, person_id in enumerate(["p1", "p3", "p5", "stranger"], start=1)
    ]
    ledger = make_ledger(
        spark,
        workbook_cells=workbook_cells(),
        settlement_cells=settlement_cells(),
        member_months=member_months,
        assignment_months=assignments,
        settlement_population=population,
        non_claims_payments=[
            {
                "mbi": "p4",
                "pymtfinal": final_flag,
                "payamt": "1,200.50",
                "pymtstdt": "03/01/2025",
            }
            for final_flag in "YYN"
        ],
        beneficiary_exclusions=[{"mbi": "p4", "performanceyear": "2025"}],
    )
    ledger.store("settlement_values", *ledger.SHARED_STEPS, "member_rates")
    return ledger


def test_field_mapping_uses_cms_section_and_column_codes():
    codes = {(f.table_code, f.name): f.section_key or f.column_key for f in FIELDS}
    expected = {
        ("1", "person_years_by1"): "A2",
        ("1", "historical_benchmark"): "L",
        ("2", "capped_risk_ratio_esrd"): "C",
        ("2", "updated_benchmark"): "I",
        ("3", "total_savings"): "J",
        ("3", "minimum_savings_rate"): "L",
        ("3", "final_sharing_rate"): "CC",
        ("3", "shared_savings"): "EE",
        ("3", "payment_due_to_cms"): "UU",
        ("A1", "aggregate_cap"): "H",
    }
    assert {key: codes[key] for key in expected} == expected


def test_member_settlement_uses_settled_cohort(year):
    rows_by_id = collect_by_key(
        year.member_settlement.drop("aco_id", "performance_year"), "member_month_id"
    )
    assert rows_by_id[2][1:] == (
        True,
        "STLMT.D1",
        "disabled",
        1.25,
        1.25,
        1.25,
        1250,
        1250,
    )
    assert rows_by_id[1][1:] == (True, "STLMT.D1", None, None, None, None, 1250, None)


def test_settlement_risk_is_joined_to_each_quarter(year):
    columns = (
        *("period", "is_current_projection", "py_risk_score_basis"),
        *("settlement_risk_score_weight_esrd", "settlement_aggregate_cap"),
        *(
            "settlement_is_cap_binding",
            "settlement_uncapped_risk_ratio_difference_disabled",
        ),
        "settlement_weighted_uncapped_risk_ratio_difference",
    )
    expected_risk = ("by3_year_scores", 0.25, approx(1.28), False, 0.25, 0.25)
    assert collect_sorted_tuples(year.quarters_beside_settlement, *columns) == [
        ("2025Q1", False, *expected_risk),
        ("2025Q2", True, *expected_risk),
    ]


def test_savings_bridge_reconciles_projected_to_settled_savings(spark, year):
    bridge_df = reports.settlement_savings_bridge(spark, year).filter(
        "period = '2025Q2'"
    )
    assert collect_sorted_tuples(
        bridge_df, "step_number", "step_name", "benchmark_per_capita", "effect"
    ) == [
        (0, "projected", 12000, None),
        (1, "history", 12000, 0),
        (2, "risk", 15000, 0.18),
        (3, "update_factor", 15000, 0),
        (4, "cohort_mix", 15000, 0),
        (5, "spending", 15000, -0.08),
        (6, "residual", 15000, 0),
    ]


def test_projection_accuracy_drift_and_serving_reports(spark, year):
    error_columns = ("quarter_num", "mean_error", "median_absolute_error", "sign_flips")
    assert collect_sorted_tuples(
        reports.projection_accuracy(spark, year), *error_columns
    ) == [
        (1, approx(0.25), approx(0.25), 1),
        (2, approx(0.1), approx(0.1), 0),
    ]
    drift_columns = (
        "period",
        "previous_submission_id",
        "benchmark_change",
        "status_changed",
    )
    assert collect_sorted_tuples(
        reports.benchmark_delivery_drift(spark, year), *drift_columns
    ) == [
        ("2025Q1", "D250301", 2000, False),
        ("2025Q2", "D250301", 2000, True),
    ]
    changes_df = reports.redelivery_cell_changes(spark, year).filter(
        "row_label = 'ESRD'"
    )
    assert collect_sorted_tuples(
        changes_df, "change_kind", "old_value", "new_value"
    ) == [
        ("added", None, 1),
        ("changed", 4000, 12000),
    ]
    assert collect_sorted_tuples(serving_projection_by_year(spark, year)) == [
        (2025, "A", "2025Q2", "D250601", 1000, 1, None, 7, 7000)
    ]


def test_population_shift_counts_added_dropped_and_reclassified_members(spark, year):
    columns = (
        "listed_type",
        "settled_type",
        "person_month_count",
        "person_count",
        "score_ratio",
    )
    assert collect_sorted_tuples(
        reports.settled_population_shift(spark, year), *columns
    ) == [
        ("absent", "aged_dual", 1, 1, None),
        ("aged_dual", "absent", 2, 1, None),
        ("aged_dual", "disabled", 1, 1, 1.25),
        ("aged_non_dual", "absent", 1, 1, None),
        ("disabled", "absent", 1, 1, None),
        ("esrd", "esrd", 1, 1, 1.25),
    ]


def test_member_variance_reports_against_1000_pmpm_benchmark(spark, year):
    aco_total_df = reports.member_variance_rollup(spark, year).filter("grain = 'aco'")
    columns = ("member_month_count", "person_count", "medical_pmpm", "variance_to_flat")
    assert collect_sorted_tuples(aco_total_df, *columns) == [(6, 4, 1500, 3000)]
    top_members_df = reports.top_variance_members(spark, year)
    assert collect_sorted_tuples(
        top_members_df, "member_rank", "person_id", "variance_total"
    ) == [
        (1, "p1", 2000),
        (2, "p4", 1000),
        (3, "p2", 500),
        (4, "p3", -500),
    ]


def test_assignment_spells_member_profile_and_cohort_coverage(spark, year):
    spells_df = reports.assignment_spells(spark, year).filter("person_id = 'p4'")
    assert collect_sorted_tuples(
        spells_df, "first_month", "month_count", "start_reason"
    ) == [
        ("202501", 1, "first"),
        ("202502", 1, "cohort_change"),
        ("202504", 1, "return"),
    ]
    profile_df = reports.member_year_profile(spark, year).filter("person_id = 'p4'")
    assert collect_sorted_tuples(profile_df) == [
        ("p4", "2025", 3, 4000, 1, Decimal("1200.50"), True, False)
    ]
    coverage_df = reports.cohort_source_coverage(spark, year)
    assert collect_sorted_tuples(
        coverage_df, "list_status", "person_count", "share"
    ) == [
        ("assigned", 4, approx(6 / 7)),
        ("unlisted", 1, approx(1 / 7)),
    ]


def test_peers_are_ranked_within_each_quarter(spark, year):
    totals_df = reports.expenditure_peer_comparison(spark, year).filter(
        "line_item = 'total'"
    )
    assert collect_sorted_tuples(
        totals_df, "aco_id", "period", "aco_value", "peer_count", "peer_rank"
    ) == [
        ("A", "2025Q1", 12600, 2, 2),
        ("A", "2025Q2", 10800, 1, 1),
        ("B", "2025Q1", 9000, 2, 1),
    ]
