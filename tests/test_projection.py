"""Test the benchmark and savings projection, using one synthetic ACO per case."""

from decimal import Decimal

import pytest

from tests.support.rows import (
    NATIONAL_COLUMN,
    PER_CAPITA_SECTION,
    WorkbookBuilder,
    make_annual_workbook,
    make_benchmark_workbook,
    collect_by_key,
    make_ledger,
    make_default_aco_cells,
    make_quarterly_workbook,
)

# Per capita spending and beneficiary count, then the expected savings rate, minimum savings
# rate (MSR) and status against a benchmark of 3000.
SAVINGS_STATUS_CASES = {
    "saves": (2700, 1000, 0.1, 0.087, "above_msr"),
    "loses": (3300, 1500, -0.1, 0.07774537268634317, "no_savings"),
    "narrow": (2970, 1000, 0.01, 0.087, "below_msr"),
    "even": (3000, 499, 0.0, 0.122, "no_savings"),
    "band_end": (2700, 2999.9, 0.1, 0.05, "above_msr"),
    "largest": (2700, 60000, 0.1, 0.02, "above_msr"),
    "fixed_too_small": (2940, 4999, 0.02, 0.039, "below_msr"),
    "fixed": (2940, 5000, 0.02, 0.015, "above_msr"),
    "uncounted": (3300, "-", -0.1, None, None),
    "unspent": ("N/A", 1000, None, 0.087, None),
}


def make_blended_cells():
    quarterly_workbook = make_quarterly_workbook(
        "blend",
        national=(125, 440),
        regional_base=(200, 50),
        regional=(220, 45),
        national_weight=(0.25, 0.5),
        regional_weight=(0.75, 0.5),
        person_years=(30, 50),
        total_person_years=200,
    )
    return (
        quarterly_workbook
        + make_benchmark_workbook("blend", trend=(1.0625, 1.25))
        + make_annual_workbook("blend", national=(100, 400))
    )


def make_cells_with_distractors():
    """Build valid cells alongside distractors that an overly broad filter would select."""
    quarterly_workbook = make_quarterly_workbook(
        "decoy", "D250815", quarter=2, national=(901, 902, 100, 100)
    )
    quarterly_workbook.cohorts(
        "qexpu_table_1", PER_CAPITA_SECTION, f"{NATIONAL_COLUMN} 12-Month", (100, "-")
    )
    quarterly_workbook.cohorts(
        "qexpu_table_2", "Regional Expenditures ($)", "Q1", (903,) * 4
    )
    quarterly_workbook.cohorts(
        "qexpu_table_2", "Regional Expenditures ($)", "Q3", ("-",) * 4
    )
    quarterly_workbook.cohorts("qexpu_table_2", "National Weight", "Q3", (904,) * 4)
    final_benchmark = make_benchmark_workbook("decoy", trend=(905,) * 4)
    final_benchmark.cohorts(
        "bnmrk_table_6", "ACPT", " py2 ", (1,) * 4, section_code="F"
    )
    return [
        *quarterly_workbook * 2,
        *final_benchmark,
        *make_quarterly_workbook(
            "decoy", "D250801", quarter=2, person_years=(906,) * 4
        ),
        *make_benchmark_workbook(
            "decoy", historical=(9070,) * 4, file_path="/decoy/a_draft.xlsx"
        ),
        *make_annual_workbook("decoy"),
        *make_annual_workbook("decoy", year=2022, national=(908,) * 4),
        *make_annual_workbook("decoy", "D250301", national=(909,) * 4),
    ]


@pytest.fixture(scope="module")
def cases(spark):
    cells = (
        make_blended_cells()
        + make_cells_with_distractors()
        + make_quarterly_workbook("unpaired")
    )
    cells += make_default_aco_cells("superseded") + make_benchmark_workbook(
        "superseded", "D251001", trend=None
    )
    cells += make_default_aco_cells("zero_base", regional_base=(0, 100, 100, 100))
    for aco, (spending, head_count, *_) in SAVINGS_STATUS_CASES.items():
        cells += make_default_aco_cells(aco, spending=spending, head_count=head_count)
    fixed_msr_terms = {
        "performance_year": 2025,
        "msr_type": "Fixed",
        "fixed_msr_rate": Decimal("0.015"),
    }
    settlement = WorkbookBuilder(
        "saves", "settlement", "STLMT.D260801", row_kind="CODE"
    )
    settlement.cell(
        "stlmt_table_2", "", "Benchmark", "Performance Year", "3,200", section_code="I"
    )
    settlement.cell("stlmt_table_3", "", "Spending", "PY", "2.8E3", section_code="E")
    ledger = make_ledger(
        spark,
        workbook_cells=cells,
        settlement_cells=settlement,
        aco_agreements=[
            {"aco_id": "fixed", **fixed_msr_terms},
            {"aco_id": "fixed_too_small", **fixed_msr_terms},
            {
                "aco_id": "decoy",
                "performance_year": 2025,
                "acpt_performance_year_label": "PY2",
            },
        ],
    )
    ledger.store("cohort_projections", "settled_figures")
    return ledger


@pytest.fixture(scope="module")
def cohorts(cases):
    latest_df = cases.projected_benchmark_by_type.filter(
        "is_latest_benchmark_submission"
    )
    return collect_by_key(latest_df, "aco_id", "enrollment_type")


@pytest.fixture(scope="module")
def current(cases):
    return collect_by_key(cases.projected_savings_current, "aco_id")


@pytest.mark.parametrize(
    "cohort, expected",
    [
        ("esrd", (1.1375000000000002, 1.1125, 1112.5, 0.15)),
        ("disabled", (1.0, 1.0833333333333333, 2166.6666666666665, 0.25)),
        ("aged_dual", (None, None, None, None)),
    ],
)
def test_blended_update_factors_match_exactly(cohorts, cohort, expected):
    row = cohorts["blend", cohort]
    assert expected == (
        row.national_regional_blended_update_factor,
        row.three_way_blended_update_factor,
        row.projected_updated_benchmark_expenditure,
        row.enrollment_proportion,
    )
    assert row.is_calculable is (expected[0] is not None)


@pytest.mark.parametrize("aco", SAVINGS_STATUS_CASES)
def test_savings_status_compares_savings_rate_to_msr(current, aco):
    row, (*_, savings_rate, msr, status) = current[aco], SAVINGS_STATUS_CASES[aco]
    assert row.mean_projected_updated_benchmark == 3000
    assert row.mean_projected_updated_benchmark_pmpm == 250
    assert (row.projected_savings_percentage, row.estimated_msr) == (savings_rate, msr)
    assert row.savings_status == status
    assert row.savings_exceeds_msr == (status and status == "above_msr")
    assert row.is_agreement_defaulted is not aco.startswith("fixed")


def test_distractor_cells_are_ignored(cohorts):
    row = cohorts["decoy", "esrd"]
    assert (row.projected_updated_benchmark_expenditure, row.enrollment_proportion) == (
        1000,
        0.1,
    )
    assert (row.quarterly_submission_id, row.annual_expenditure_benchmark_year) == (
        "D250815",
        2023,
    )


def test_twelve_month_column_falls_back_when_missing_but_not_when_blank(cohorts):
    assert cohorts["decoy", "disabled"].national_current_expenditure_per_capita is None
    assert cohorts["decoy", "aged_dual"].national_current_expenditure_per_capita == 100


def test_current_projection_requires_latest_delivery_to_be_calculable(
    cases, cohorts, current
):
    assert set(current) == set(SAVINGS_STATUS_CASES)
    assert not cohorts["zero_base", "esrd"].is_calculable
    superseded_df = cases.projected_savings.filter("aco_id = 'superseded'")
    deliveries = collect_by_key(superseded_df, "benchmark_submission_id")
    assert (
        deliveries["D250601"].is_calculable and not deliveries["D251001"].is_calculable
    )


def test_settlement_results_are_joined_to_projection(current):
    settled_row = current["saves"]
    unsettled_row = current["loses"]
    assert (settled_row.is_settled, settled_row.settlement_savings_percentage) == (
        True,
        0.125,
    )
    assert settled_row.settlement_savings_percentage_difference == pytest.approx(0.025)
    assert (unsettled_row.is_settled, unsettled_row.settlement_submission_id) == (
        False,
        None,
    )
