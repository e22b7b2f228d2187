"""Test the in-year risk score cap and the resulting member rates, using one synthetic ACO per case."""

from decimal import Decimal

import pytest

from acoledger.functions.cohorts import COHORTS
from acoledger.plans.rates.projected import VARIANCES
from tests.support.rows import (
    make_annual_workbook,
    make_benchmark_workbook,
    collect_by_key,
    make_ledger,
    make_quarterly_workbook,
)

BASE_SCORE = 2.0
UNIFORM_BENCHMARKS = (12000,) * 4
EQUAL_PERSON_YEARS = (25, 25, 25, 25)

# Each cohort's risk ratio, projected benchmark and person years.
ACO_SCENARIOS = {
    "binding": (
        (1.5, 1.25, 1.25, 1.25),
        (96000, 24000, 48000, 12000),
        EQUAL_PERSON_YEARS,
    ),
    "falling": ((1, 0.5, 1, 1), UNIFORM_BENCHMARKS, EQUAL_PERSON_YEARS),
    "on_the_bound": ((1, 1, 1, 1.03), UNIFORM_BENCHMARKS, (0, 0, 0, 100)),
    "straddling": ((1.5, 1.5, 1, 1), UNIFORM_BENCHMARKS, EQUAL_PERSON_YEARS),
    "one_high": ((1.2, 0.9, 0.9, 0.9), UNIFORM_BENCHMARKS, EQUAL_PERSON_YEARS),
    "unscored": ((None, 1.5, 1, 1), UNIFORM_BENCHMARKS, (0, 50, 25, 25)),
}


def make_workbooks(aco, projected_benchmarks, person_years):
    """Build workbooks in which the trend alone moves each cohort from 12000 to its projected benchmark."""
    workbook = make_benchmark_workbook(
        aco,
        historical=UNIFORM_BENCHMARKS,
        trend=[3 * value / 12000 - 2 for value in projected_benchmarks],
    )
    workbook.cohorts(
        "bnmrk_table_1", "Score", "BY3", (BASE_SCORE,) * 4, section_code="C"
    )
    workbook.cohorts("bnmrk_table_4", None, "BY1", (1,) * 4)
    workbook.cohorts(
        "bnmrk_table_4", None, "BY3", (-1 if aco == "falling" else 1.21,) * 4
    )
    period_cell = ("Benchmark Year 3 (BY3)", "VALUE", "01/01/2022 - 12/31/2022 ")
    workbook.cell(
        "bnmrk_parameters",
        None,
        *period_cell,
        group_label="Expenditure & Risk Score Period",
    )
    return (
        workbook
        + make_annual_workbook(aco)
        + make_quarterly_workbook(aco, person_years=person_years)
    )


@pytest.fixture(scope="module")
def cases(spark):
    cells, member_months, assignments = [], [], []

    def add_member(aco, person_id, enroll_flag=None, risk_ratio=None, month="202501"):
        claim_fields = {
            "medical_paid": Decimal(5000),
            "total_paid": Decimal(9000),
            "data_source": "claims",
        }
        key_fields = {
            "aco_id": aco,
            "person_id": person_id,
            "year_month": month,
            "year_nbr": month[:4],
        }
        member_months.append(
            {"member_month_id": len(member_months), **key_fields, **claim_fields}
        )
        if enroll_flag:
            row = {
                "aco_id": aco,
                "current_bene_mbi_id": person_id,
                "bene_member_month": month,
            }
            score_fields = {
                "enroll_flag": enroll_flag,
                "esrd_score": risk_ratio and risk_ratio * BASE_SCORE,
            }
            assignments.append(
                {**row, **score_fields, "file_name": "P.QALR.2025Q1.D250401.csv"}
            )

    for aco, (risk_ratios, projected_benchmarks, person_years) in ACO_SCENARIOS.items():
        cells += make_workbooks(aco, projected_benchmarks, person_years)
        for enroll_flag, risk_ratio in enumerate(risk_ratios, start=1):
            add_member(aco, f"{aco} {enroll_flag}", enroll_flag, risk_ratio)
    add_member("binding", "no score", 3)
    add_member("binding", "no cohort")
    add_member("binding", "no projection", month="202301")
    add_member("binding", "misdated", month="202301")
    member_months[-1]["year_nbr"] = "2025"
    ledger = make_ledger(
        spark,
        workbook_cells=cells,
        member_months=member_months,
        assignment_months=assignments,
    )
    ledger.plan_storing("member_runs")
    return ledger


@pytest.fixture(scope="module")
def quarters(cases):
    return collect_by_key(cases.risk_adjusted_quarters, "aco_id")


@pytest.mark.parametrize(
    "aco, binds, expected",
    [
        (
            "binding",
            True,
            (1.3125, 0.7847619047619048, 62250, 48851.42857142857, 46350),
        ),
        ("falling", False, (0.875, 1, 10500, 10500, 10500)),
        ("on_the_bound", False, (1.03, 1, 12360, 12360, 12360)),
        ("straddling", True, (1.25, 0.824, 15000, 12360, 12180)),
        ("one_high", False, (0.975, 1, 11700, 11700, 11700)),
        ("unscored", None, (None,) * 5),
    ],
)
def test_risk_adjusted_benchmark_under_both_cap_methods(quarters, aco, binds, expected):
    row = quarters[aco]
    assert row.is_cap_binding is binds
    assert tuple(value and pytest.approx(value, rel=1e-12) for value in expected) == (
        row.aggregate_risk_ratio,
        row.cap_factor,
        row.risk_adjusted_benchmark_uncapped,
        row.risk_adjusted_benchmark,
        row.risk_adjusted_benchmark_cms,
    )


def test_cohort_risk_ratio_is_clipped_only_when_cap_is_binding(quarters):
    def get_clipped_ratios(aco):
        return [quarters[aco][f"risk_ratio_clipped_{cohort}"] for cohort in COHORTS]

    assert get_clipped_ratios("straddling") == [1.03, 1.03, 1, 1]
    assert get_clipped_ratios("one_high") == [1.2, 0.9, 0.9, 0.9]
    assert get_clipped_ratios("unscored") == [None] * 4
    assert quarters["one_high"].risk_adjusted_benchmark_method_difference == 0


def test_cap_scenario_compounds_national_growth(quarters):
    row = quarters["binding"]
    assert (row.by3_calendar_year, row.py_risk_score_basis) == (2022, "by3_year_scores")
    assert row.national_growth_projected == pytest.approx(1.1**3)
    assert (row.is_cap_binding_scenario, row.cap_factor_scenario) == (False, 1)
    assert quarters["falling"].national_growth_projected is None
    assert quarters["unscored"].national_growth_projected is None


def test_member_rates_are_null_only_when_inputs_are_missing(cases):
    rows_by_person = collect_by_key(cases.member_rates, "person_id")
    expected = {
        "binding 3": [3750, 4000, 5000, 5000 * 1.03 / 1.3125],
        "unscored 2": [1000, 1000, 1500, None],
        "no score": [3750, 4000, None, None],
        "no cohort": [3750, None, None, None],
        "no projection": [None] * 4,
    }
    for person_id, rates in expected.items():
        row = rows_by_person[person_id]
        assert [
            row[rate_column] for rate_column in VARIANCES.values()
        ] == pytest.approx(rates)
        variances = [rate and 5000 - rate for rate in rates]
        assert [row[variance_column] for variance_column in VARIANCES] == pytest.approx(
            variances, abs=1e-9
        )
        assert row.has_benchmark is (rates[0] is not None)


def test_projection_is_joined_on_year_nbr_not_year_month(cases):
    row = cases.member_rates.filter("person_id = 'misdated'").first()
    assert (row.year_month, row.performance_year) == ("202301", 2025)
    assert row.flat_benchmark_pmpm == pytest.approx(45_000 / 12)
