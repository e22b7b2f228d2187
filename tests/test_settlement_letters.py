"""Tests that each settlement line code maps to its output column, using distinct synthetic values."""

import pytest

from acoledger.plans.settlement import printed
from tests.support.rows import (
    WorkbookBuilder,
    collect_by_key,
    make_ledger,
    collect_sorted_tuples,
)

# Letter codes used in the payer's tables, mapped to the metrics they identify.
HISTORY_SECTIONS = {
    "A2": "person_years",
    "B": "per_capita_expenditures",
    "C": "cms_hcc_risk_score",
    "D": "cms_hcc_risk_ratio",
    "E": "national_regional_trend_factor",
    "F": "trended_per_capita_expenditures",
    "G": "historical_benchmark_before_adjustment",
    "H": "assigned_beneficiary_proportion",
}
UPDATE_SECTIONS = {
    ("A", "Benchmark Period"): "historical_benchmark",
    ("B", "Benchmark Period"): "by3_cms_hcc_risk_score",
    ("B", "Performance Year"): "py_cms_hcc_risk_score",
    ("C", "Performance Year"): "capped_risk_ratio",
    ("D", "Performance Year"): "risk_adjusted_historical_benchmark",
    ("E", "Performance Year"): "national_regional_update_factor",
    ("F", "Performance Year"): "three_way_update_factor",
    ("G", "Performance Year"): "updated_benchmark",
    ("H", "Performance Year"): "updated_benchmark_beneficiary_proportion",
}
SAVINGS_LINES = {
    "A": "assigned_beneficiaries",
    "B": "person_years",
    "E": "per_capita_expenditure",
    "F": "benchmark_per_capita",
    "G": "total_expenditures",
    "H": "total_benchmark_expenditures",
    "I": "benchmark_minus_expenditures",
    "J": "total_savings",
    "K": "total_losses",
    "L": "minimum_savings_rate",
    "M": "minimum_loss_rate",
    "N": "minimum_savings_amount",
    "O": "minimum_loss_amount",
    "P": "savings_or_losses_realized",
    "Q": "two_way_blend_benchmark_per_capita",
    "R": "two_way_blend_total_benchmark",
    "S": "two_way_blend_benchmark_minus_expenditures",
    "T": "guardrail_applies",
    "U": "total_losses_with_guardrail",
    "V": "minimum_loss_amount_with_guardrail",
    "W": "losses_realized_with_guardrail",
    "X": "maximum_sharing_rate",
    "Y": "quality_score",
    "Z": "met_quality_standard",
    "AA": "met_alternative_quality_standard",
    "BB": "met_low_revenue_sharing_criteria",
    "CC": "final_sharing_rate",
    "DD": "shared_loss_rate",
    "EE": "shared_savings",
    "FF": "shared_savings_cap",
    "GG": "sequestration_adjustment",
    "HH": "earned_performance_payment",
    "II": "applicable_payment",
    "JJ": "maximum_aip_recoupment",
    "KK": "aip_recoupment",
    "LL": "aip_still_owed",
    "MM": "net_earned_performance_payment",
    "NN": "shared_losses",
    "OO": "participant_ffs_revenue",
    "PP": "shared_losses_cap",
    "QQ": "shared_losses_after_cap",
    "RR": "euc_beneficiary_share",
    "SS": "euc_year_share",
    "TT": "euc_adjustment",
    "UU": "payment_due_to_cms",
}
RISK_COLUMNS = {
    "A": "risk_score_weight",
    "B": "by3_cms_hcc_risk_score",
    "C": "py_cms_hcc_risk_score",
    "D": "uncapped_risk_ratio",
    "E": "by3_demographic_risk_score",
    "F": "py_demographic_risk_score",
    "G": "demographic_risk_ratio",
    "H": "aggregate_cap",
    "I": "final_risk_ratio",
}
COHORTS = ("esrd", "disabled", "aged_dual", "aged_non_dual")


def enumerate_fields(fields_by_code):
    return {name: index for index, name in enumerate(fields_by_code.values())}


@pytest.fixture(scope="module")
def lettered(spark):
    workbook = WorkbookBuilder("A", "settlement", "STLMT.D1", row_kind="DETAIL")
    for index, code in enumerate(HISTORY_SECTIONS):
        for year in (1, 2, 3):
            workbook.cell(
                "stlmt_table_1",
                None,
                "ESRD",
                f"BY{year}",
                100 * year + index,
                section_code=code,
            )
    for code, value in {"G": 71, "K": 72, "L": 73}.items():
        workbook.cell(
            "stlmt_table_1", None, "ESRD", "Benchmark", value, section_code=code
        )
    workbook.cell("stlmt_table_1", None, "Disabled", "Benchmark", 74, section_code="L")
    for index, (code, column) in enumerate(UPDATE_SECTIONS):
        values = [
            10 * index + cohort_offset for cohort_offset in (1001, 1002, 1003, 1004)
        ]
        workbook.cohorts("stlmt_table_2", None, column, values, section_code=code)
    # These cells have a valid section code but the wrong column, so they must be ignored.
    workbook.cohorts(
        "stlmt_table_2", None, "Performance Year", (9999,) * 4, section_code="A"
    )
    workbook.cohorts(
        "stlmt_table_2", None, "Benchmark Period", (9999,) * 4, section_code="G"
    )
    total_attrs = {"section_code": "A", "row_kind": "TOTAL"}
    workbook.cell("stlmt_table_2", None, "Total", "Benchmark Period", 61, **total_attrs)
    workbook.cell(
        "stlmt_table_2", None, "Line", "PY", 62, section_code="I", row_kind="CODE"
    )
    for block, block_offset in {
        "CMS-HCC": 100,
        "Demographic": 200,
        "Frailty": 900,
    }.items():
        title = f"National Assignable FFS Mean {block} Risk Scores"
        for year_offset, column in {10: "BY1", 20: "BY2", 30: "BY3", 40: "PY"}.items():
            values = [
                block_offset + year_offset + cohort_offset
                for cohort_offset in (1, 2, 3, 4)
            ]
            workbook.cohorts("stlmt_table_a2", None, column, values, block_label=title)
    for index, code in enumerate(SAVINGS_LINES):
        workbook.cell(
            "stlmt_table_3",
            None,
            "Line",
            "PY",
            index,
            section_code=code,
            row_kind="CODE",
        )
    workbook.cohorts("stlmt_table_3", None, "PY", (81, 82, 83, 84), section_code="C")
    workbook.cohorts("stlmt_table_3", None, "PY", (91, 92, 93, 94), section_code="D")
    for index, code in enumerate(RISK_COLUMNS):
        workbook.cell("stlmt_table_a1", None, "ESRD", code, index, column_code=code)
    ledger = make_ledger(spark, settlement_cells=workbook)
    ledger.store("settlement_values")
    return ledger


def test_maps_historical_benchmark_codes_to_columns(lettered):
    row = collect_by_key(lettered.settlement_historical_benchmark, "enrollment_type")[
        "esrd"
    ]
    for name, index in enumerate_fields(HISTORY_SECTIONS).items():
        assert [row[f"{name}_by{year}"] - index for year in (1, 2, 3)] == [
            100,
            200,
            300,
        ]
    final_values = (
        row.historical_benchmark_before_adjustment,
        row.adjustment,
        row.historical_benchmark,
    )
    assert final_values == (71, 72, 73)


def test_maps_updated_benchmark_codes_to_columns(lettered):
    (row,) = lettered.settlement_outcome.collect()
    for name, index in enumerate_fields(UPDATE_SECTIONS).items():
        assert [row[f"{name}_{cohort}"] - 10 * index for cohort in COHORTS] == [
            1001,
            1002,
            1003,
            1004,
        ]
    assert (row.historical_benchmark, row.updated_benchmark) == (61, 62)


def test_reads_cms_hcc_and_demographic_national_means(lettered):
    columns = [
        f"{model}_national_mean_{year}"
        for model in ("cms_hcc", "demographic")
        for year in ("by1", "by2", "by3", "py")
    ]
    assert collect_sorted_tuples(
        lettered.settlement_renormalization, "enrollment_type", *columns
    ) == [
        ("aged_dual", 113, 123, 133, 143, 213, 223, 233, 243),
        ("aged_non_dual", 114, 124, 134, 144, 214, 224, 234, 244),
        ("disabled", 112, 122, 132, 142, 212, 222, 232, 242),
        ("esrd", 111, 121, 131, 141, 211, 221, 231, 241),
    ]


def test_maps_savings_and_losses_codes_to_columns(lettered):
    (row,) = lettered.settled_figures.collect()
    assert {
        name: int(row[name]) for name in SAVINGS_LINES.values()
    } == enumerate_fields(SAVINGS_LINES)
    assert [row[f"per_capita_expenditure_{cohort}"] for cohort in COHORTS] == [
        81,
        82,
        83,
        84,
    ]
    assert [row[f"assigned_beneficiary_proportion_{cohort}"] for cohort in COHORTS] == [
        91,
        92,
        93,
        94,
    ]


def test_maps_risk_table_codes_to_columns(lettered):
    (row,) = lettered.settlement_risk.collect()
    assert {name: row[name] for name in RISK_COLUMNS.values()} == enumerate_fields(
        RISK_COLUMNS
    )


def test_base_metrics_flag_cohort_missing_from_risk_table(lettered):
    assert collect_sorted_tuples(
        printed.extract_base_metrics(lettered.settlement_values)
    ) == [
        ("A", 2025, "disabled", False, None, None, 74),
        ("A", 2025, "esrd", True, 1, 4, 73),
    ]
