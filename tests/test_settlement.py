"""Tests for settlement parsing and risk ratio recomputation, with one synthetic ACO per case."""

from collections import Counter

import pytest

from acoledger.functions.cohorts import COHORTS
from acoledger.plans.settlement.fields import FIELDS, TABLE_A2_BLOCKS
from acoledger.sources.schemas import DEMOGRAPHIC_SCORE_COLUMNS
from tests.support.rows import ROW_LABELS, WorkbookBuilder, collect_by_key, make_ledger

LABEL_BY_COHORT = {
    **dict(zip(COHORTS, ROW_LABELS)),
    "weighted_average": "Weighted Average",
}
RATIOS = (0.75, 1.046875, 1.25, 1.125)

# Test case -> (reported historical benchmark per cohort, member count per cohort).
POPULATIONS = {
    "capped": ((100,) * 4, (1, 1, 2, 4)),
    "no_benchmark": (("–", 100, 100, 100), (1, 1, 2, 4)),
    "empty_cohort": (("–", 100, 100, 100), (0, 1, 0, 0)),
}


def make_numbered_settlement(
    aco_id, date_stamp, start_value, fields=FIELDS, **delivery_attrs
):
    """Build a settlement workbook with a unique sequential value in each field's cell."""
    workbook = WorkbookBuilder(
        aco_id, "settlement", f"STLMT.{date_stamp}", **delivery_attrs
    )
    for value, field in enumerate(fields, start_value):
        workbook.cell(
            f"stlmt_table_{field.table_code.lower()}",
            None,
            LABEL_BY_COHORT.get(field.enrollment_type, "A line"),
            field.column_key.replace("_", " ").title(),
            value,
            row_kind=field.row_kind,
            section_code=field.section_key,
            block_label=f"National {TABLE_A2_BLOCKS.get(field.section_key, '')}".title(),
            column_code=field.column_key if field.table_code == "A1" else None,
        )
    return workbook


def make_risk_tables(aco_id, benchmarks):
    workbook = WorkbookBuilder(aco_id, "settlement", "STLMT.D260801", row_kind="DETAIL")
    workbook.cohorts("stlmt_table_1", None, "Benchmark", benchmarks, section_code="L")
    for base_score_column in "BE":
        workbook.cohorts(
            "stlmt_table_a1", None, "BY3", (1,) * 4, column_code=base_score_column
        )
    return workbook


def make_population_records(aco_id, member_counts):
    """Yield members who are eligible in months 1-2, scored in month 1 and ineligible in month 3."""
    for flag, (count, ratio) in enumerate(zip(member_counts, RATIOS), start=1):
        record = {
            **{
                "aco_id": aco_id,
                "performance_year": "2025",
                "bene_mbi_id": f"id {flag}",
            },
            **{"enrollflag1": flag, "enrollflag2": flag, "enrollflag3": 0},
            **{"bene_rsk_r_scre_01": ratio, "bene_rsk_r_scre_03": 99.0},
            **dict.fromkeys(DEMOGRAPHIC_SCORE_COLUMNS, 99.0),
            DEMOGRAPHIC_SCORE_COLUMNS[flag - 1]: 1.03125,
        }
        yield from [{**record, "is_latest_delivery": True}] * count
        yield {**record, "is_latest_delivery": False}


@pytest.fixture(scope="module")
def cases(spark):
    cells = [
        *make_numbered_settlement("whole", "D260801", 0, is_embargoed=False),
        *make_numbered_settlement("whole", "D260901", 1000, is_embargoed=None),
        *make_numbered_settlement(
            "partial", "D260801", 0, FIELDS[:1], is_embargoed=None
        ),
        *make_numbered_settlement("partial", "D260901", 1000, is_embargoed=True),
    ]
    population = []
    for aco_id, (benchmarks, member_counts) in POPULATIONS.items():
        cells += make_risk_tables(aco_id, benchmarks)
        population += make_population_records(aco_id, member_counts)
    ledger = make_ledger(
        spark, settlement_cells=cells, settlement_population=population
    )
    ledger.store("settlement_values")
    return ledger


@pytest.fixture(scope="module")
def outcomes(cases):
    return collect_by_key(cases.settlement_outcome, "aco_id")


@pytest.fixture(scope="module")
def recomputed(cases):
    rows = collect_by_key(cases.settlement_risk_ratio, "aco_id", "enrollment_type")
    assert {aco_id for aco_id, _ in rows} == set(POPULATIONS)
    return lambda aco_id, column: [rows[aco_id, cohort][column] for cohort in COHORTS]


def test_field_map_has_unique_cell_addresses():
    expected_counts = {
        "settlement": 91,
        "risk": 45,
        "historical_benchmark": 108,
        "renormalization": 32,
    }
    assert Counter(field.fact for field in FIELDS) == expected_counts
    assert len({field._replace(fact="", name="", kind="") for field in FIELDS}) == len(
        FIELDS
    )


def test_reads_each_field_from_its_cell_in_released_delivery(cases, outcomes):
    rows_by_fact = {
        fact: collect_by_key(
            cases[f"settlement_{fact}"].filter("aco_id = 'whole'"), "enrollment_type"
        )
        for fact in ("risk", "historical_benchmark", "renormalization")
    }
    for expected, field in enumerate(FIELDS):
        is_wide = field.fact not in rows_by_fact
        row = (
            outcomes["whole"]
            if is_wide
            else rows_by_fact[field.fact][field.enrollment_type]
        )
        assert row[field.name] == (str(expected) if field.kind == "text" else expected)


def test_missing_fields_are_not_filled_from_other_deliveries(outcomes):
    partial_row = outcomes["partial"]
    assert (partial_row.submission_id, partial_row.settlement_delivery_count) == (
        "STLMT.D260801",
        2,
    )
    assert (partial_row[FIELDS[0].name], partial_row.updated_benchmark) == (0, None)


def test_caps_only_cohorts_above_demographic_growth_plus_cap(recomputed):
    assert recomputed("capped", "eligible_member_months") == [2, 2, 4, 8]
    assert recomputed("capped", "risk_score_weight") == pytest.approx(
        [0.125, 0.125, 0.25, 0.5]
    )
    assert recomputed("capped", "aggregate_uncapped_risk_ratio") == pytest.approx(
        [1.099609375] * 4
    )
    expected_ratios = [0.75, 1.046875, 1.06125, 1.06125]
    assert recomputed("capped", "final_risk_ratio") == pytest.approx(expected_ratios)


def test_missing_benchmark_nulls_all_ratios_only_if_cohort_has_members(recomputed):
    assert recomputed("no_benchmark", "risk_score_weight") == [None] * 4
    assert recomputed("no_benchmark", "final_risk_ratio") == [None] * 4
    assert recomputed("empty_cohort", "final_risk_ratio") == [
        None,
        1.046875,
        None,
        None,
    ]
