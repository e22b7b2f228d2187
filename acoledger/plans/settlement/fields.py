"""Mapping from named fields to cell addresses in the settlement workbook.

The 276 addresses are generated from the payer's letter codes on each sheet,
expanded across cohorts and years.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acoledger.functions.cohorts import COHORTS
from acoledger.plans.workbooks.labels import BENCHMARK_YEARS
from acoledger.sources.tables import create_local_relation

ADDRESS_COLUMNS = (
    "table_code",
    "section_key",
    "row_kind",
    "enrollment_type",
    "column_key",
)
WEIGHTED_AVERAGE = "weighted_average"

# Table 1, the restated historical benchmark: sections reported per benchmark year, and
# sections reported in the final column.
_TABLE_1_YEARLY = {
    "A2": "person_years",
    "B": "per_capita_expenditures",
    "C": "cms_hcc_risk_score",
    "D": "cms_hcc_risk_ratio",
    "E": "national_regional_trend_factor",
    "F": "trended_per_capita_expenditures",
    "G": "historical_benchmark_before_adjustment",
    "H": "assigned_beneficiary_proportion",
}
_TABLE_1_FINAL = {
    "G": "historical_benchmark_before_adjustment",
    "K": "adjustment",
    "L": "historical_benchmark",
}

# Table 2, the updated benchmark: sections reported per cohort for the performance year.
_TABLE_2 = {
    "B": "py_cms_hcc_risk_score",
    "C": "capped_risk_ratio",
    "D": "risk_adjusted_historical_benchmark",
    "E": "national_regional_update_factor",
    "F": "three_way_update_factor",
    "G": "updated_benchmark",
    "H": "updated_benchmark_beneficiary_proportion",
}

# Table 3, savings and losses: all line items, followed by the per-cohort and text subsets.
_TABLE_3 = {
    "A": "assigned_beneficiaries",
    "B": "person_years",
    "C": "per_capita_expenditure",
    "D": "assigned_beneficiary_proportion",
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
_TABLE_3_PER_COHORT = ("C", "D")
_TABLE_3_TEXT = ("P", "T", "W", "Z", "AA", "BB", "II")

# Table A1, risk adjustment: the letter codes identify columns rather than sections.
_TABLE_A1 = {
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

# Table A2, national means: it has no letter codes, so blocks are matched by title substring.
TABLE_A2_BLOCKS = {
    "CMS_HCC": "MEAN CMS-HCC RISK SCORES",
    "DEMOGRAPHIC": "MEAN DEMOGRAPHIC RISK SCORES",
}


class FieldMapping(NamedTuple):
    """Maps column ``name`` of table ``fact`` to the address of its source cell."""

    fact: str
    name: str
    table_code: str
    section_key: str | None
    row_kind: str
    enrollment_type: str
    column_key: str
    kind: str = "numeric"


def _detail_row_fields(
    fact: str,
    name: str,
    table_code: str,
    section_key: str | None,
    column_key: str,
    cohorts: Sequence[str] = COHORTS,
) -> Iterator[FieldMapping]:
    for cohort in cohorts:
        yield FieldMapping(
            fact, name, table_code, section_key, "DETAIL", cohort, column_key
        )


def _detail_column_fields(
    name: str, table_code: str, section_key: str, column_key: str
) -> Iterator[FieldMapping]:
    for field in _detail_row_fields(
        "settlement", name, table_code, section_key, column_key
    ):
        yield field._replace(name=f"{name}_{field.enrollment_type}")


def _outcome_fields() -> Iterator[FieldMapping]:
    period_key = "BENCHMARK_PERIOD"
    yield from _detail_column_fields("historical_benchmark", "2", "A", period_key)
    yield FieldMapping(
        "settlement", "historical_benchmark", "2", "A", "TOTAL", "total", period_key
    )
    yield from _detail_column_fields("by3_cms_hcc_risk_score", "2", "B", period_key)
    for code, name in _TABLE_2.items():
        yield from _detail_column_fields(name, "2", code, "PY")
    yield FieldMapping(
        "settlement", "updated_benchmark", "2", "I", "CODE", "total", "PY"
    )
    for code, name in _TABLE_3.items():
        if code in _TABLE_3_PER_COHORT:
            yield from _detail_column_fields(name, "3", code, "PY")
        else:
            kind = "text" if code in _TABLE_3_TEXT else "numeric"
            yield FieldMapping(
                "settlement", name, "3", code, "CODE", "total", "PY", kind
            )


def _cohort_fields() -> Iterator[FieldMapping]:
    for code, name in _TABLE_A1.items():
        yield from _detail_row_fields(
            "risk", name, "A1", None, code, (*COHORTS, WEIGHTED_AVERAGE)
        )
    for code, name in _TABLE_1_YEARLY.items():
        for year in BENCHMARK_YEARS:
            field_name = f"{name}_{year}".lower()
            yield from _detail_row_fields(
                "historical_benchmark", field_name, "1", code, year
            )
    for code, name in _TABLE_1_FINAL.items():
        yield from _detail_row_fields(
            "historical_benchmark", name, "1", code, "BENCHMARK"
        )
    for block in TABLE_A2_BLOCKS:
        for year in (*BENCHMARK_YEARS, "PY"):
            field_name = f"{block}_national_mean_{year}".lower()
            yield from _detail_row_fields(
                "renormalization", field_name, "A2", block, year
            )


FIELDS = (*_outcome_fields(), *_cohort_fields())
FACT_TABLES = tuple(dict.fromkeys(field.fact for field in FIELDS))
FIELD_COLUMNS = ("fact", "field_name", "field_kind")


def build_field_mapping(spark: SparkSession) -> DataFrame:
    """Build a lookup table with ``field_number``, ``ADDRESS_COLUMNS`` and ``FIELD_COLUMNS``."""
    column_defs = (
        f"{column} STRING"
        for column in ("fact", "field_name", *ADDRESS_COLUMNS, "field_kind")
    )
    rows = (
        (index, *field._replace(name=field.name.upper()))
        for index, field in enumerate(FIELDS)
    )
    return create_local_relation(
        spark, rows, f"field_number INT, {', '.join(column_defs)}"
    )
