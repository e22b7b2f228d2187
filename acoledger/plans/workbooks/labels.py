"""Classify workbook cells by their labels.

Cells are identified by label, never by position, because the payer moves rows and
columns between years. Each ``*_cells`` function filters the output of
``with_listed_cohort`` to the relevant sheet and adds row-level derived columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.text import normalized, is_in, map_literal
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import SaltSpec, join_lookup
from acoledger.sources.lookups import CohortLabel

Labels = Sequence[CohortLabel] | DataFrame

COHORT_COLUMNS = ("enrollment_type", "enrollment_type_label", "enrollment_type_sort")
UNMAPPED = "unmapped"
BENCHMARK_YEARS = ("BY1", "BY2", "BY3")
AGREEMENT_YEARS = {f"PY{number}": number for number in range(1, 6)}
QUARTERS = {f"Q{number}": number for number in range(1, 5)}

# The settlement bundle also includes an annual workbook, but it covers the performance year.
IS_IN_SETTLEMENT_BUNDLE = "startswith(submission_id, 'STLMT.')"

IS_HISTORICAL = "sheet = 'bnmrk_table_1'"
IS_TREND = "sheet = 'bnmrk_table_2'"
IS_ACPT = "sheet = 'bnmrk_table_6'"
IS_ANNUAL = f"sheet = 'aexpu_table_1' AND NOT {IS_IN_SETTLEMENT_BUNDLE}"
IS_QUARTERLY = "sheet = 'qexpu_table_1'"
IS_REGIONAL = "sheet = 'qexpu_table_2'"

# Table 1 has the ACO's risk scores in section C and their ratios to BY3 in section D, where
# only the benchmark-year columns are populated. Table 4 has the national means.
IS_RISK_SECTION = "section_code IN ('C', 'D')"
_IS_ACO_RISK = f"{IS_HISTORICAL} AND {IS_RISK_SECTION}"
IS_NATIONAL_RISK = "sheet = 'bnmrk_table_4'"
IS_RISK_SCORE = f"({_IS_ACO_RISK} AND {is_in('column_label', BENCHMARK_YEARS)}) OR {IS_NATIONAL_RISK}"

# Label mappings for the annual and quarterly expenditure sheets: section titles, the rows
# above the first section, and column headers.
SECTION_METRICS = {
    "TOTAL EXPENDITURES BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE": (
        "total_expenditures_per_capita"
    ),
    "PERSON YEARS BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE": "person_years",
    "COMPONENT EXPENDITURES PER ASSIGNED BENEFICIARY": "component_expenditures_per_beneficiary",
    "ADDITIONAL UTILIZATION RATES (PER 1,000 PERSON YEARS)": "additional_utilization_rates",
    "ASSIGNED BENEFICIARIES WITH NON-CLAIMS BASED PAYMENTS": "non_claims_based_payments",
    "ASSIGNED BENEFICIARIES WHO DECLINED DATA SHARING": "declined_data_sharing",
}
HEADLINE_METRICS = {
    "TOTAL ASSIGNED BENEFICIARIES": "total_assigned_beneficiaries",
    "NUMBER OF ACOS": "number_of_acos",
}
ACO_SPECIFIC_COLUMN = "ACO-SPECIFIC"
COLUMN_VARIANTS = {
    ACO_SPECIFIC_COLUMN: "aco_specific",
    "ALL MSSP ACOS": "all_mssp_acos",
}
NATIONAL_COLUMN_PREFIX = "NATIONAL ASSIGNABLE FFS"
NATIONAL_VARIANT = "national_assignable_ffs"

# Section titles and column headers of the regional sheet.
REGIONAL_METRICS = {
    "REGIONAL EXPENDITURES ($)": "regional_expenditure",
    "NATIONAL WEIGHT": "national_weight",
    "REGIONAL WEIGHT": "regional_weight",
}
BASE_YEAR_COLUMN = "BENCHMARK YEAR 3"
PERIOD_TYPES = {
    BASE_YEAR_COLUMN: "benchmark_year_3",
    **dict.fromkeys(QUARTERS, "quarter"),
}

_FALLBACK_LABELS = (
    CohortLabel("", "total", "Total", 9),
    CohortLabel("", UNMAPPED, "Unmapped", 99),
)
_SECTION, _ROW, HEADING = map(
    normalized, ("section_label", "row_label", "column_label")
)
_ACO_SALT = SaltSpec("aco_id", 64)

LISTED_COHORT_EXPR = f"coalesce(listed_cohort, '{UNMAPPED}')"
# A single-row section repeats its title as the row label and holds an ACO-level total.
_COHORT_OR_TOTAL_EXPR = (
    f"coalesce(listed_cohort, if(row_label = section_label, 'total', '{UNMAPPED}'))"
)

REGIONAL_METRIC_EXPR = map_literal(_SECTION, REGIONAL_METRICS, UNMAPPED)
EXPENDITURE_METRIC_EXPR = (
    f"if(trim(section_label) != '', {map_literal(_SECTION, SECTION_METRICS, UNMAPPED)}, "
    f"{map_literal(_ROW, HEADLINE_METRICS, UNMAPPED)})"
)


def quarter_number_expr(period_column: str = "period") -> str:
    """Build SQL for the quarter number of a period such as ``2025Q1``; null for other formats."""
    return map_literal(f"substr({period_column}, 5)", QUARTERS)


def with_listed_cohort(cells_df: DataFrame, labels: Labels) -> DataFrame:
    """Add ``listed_cohort`` by looking up the normalized row label; null if there is no match."""
    if not isinstance(labels, DataFrame):
        cohort_by_label = {
            label.row_label_upper: label.enrollment_type for label in labels
        }
        return derive_columns(
            cells_df, listed_cohort=map_literal(_ROW, cohort_by_label)
        )
    lookup_df = project(labels, "row_label_upper", listed_cohort="enrollment_type")
    keyed_df = derive_columns(cells_df, row_label_upper=_ROW)
    return join_lookup(keyed_df, lookup_df, ["row_label_upper"], salt=_ACO_SALT).drop(
        "row_label_upper"
    )


def with_cohort_display(df: DataFrame, labels: Labels) -> DataFrame:
    """Add the display label and sort order for each ``enrollment_type``."""
    static_labels = () if isinstance(labels, DataFrame) else labels
    label_by_cohort = {
        label.enrollment_type: label for label in (*_FALLBACK_LABELS, *static_labels)
    }
    display_exprs = {
        column: map_literal(
            "enrollment_type",
            {k: getattr(v, column) for k, v in label_by_cohort.items()},
        )
        for column in ("enrollment_type_label", "enrollment_type_sort")
    }
    if static_labels:
        return derive_columns(df, **display_exprs)
    lookup_df = aggregate(
        labels, ["enrollment_type"], shown=f"min(struct({', '.join(display_exprs)}))"
    )
    return project(
        join_lookup(df, lookup_df, ["enrollment_type"], salt=_ACO_SALT),
        *df.columns,
        **{
            column: f"coalesce(shown.{column}, {fallback})"
            for column, fallback in display_exprs.items()
        },
    )


def _expenditure_column_exprs() -> dict[str, str]:
    is_national = f"startswith({HEADING}, '{NATIONAL_COLUMN_PREFIX}')"
    other_variant = map_literal(HEADING, COLUMN_VARIANTS, UNMAPPED)
    return {
        "metric": EXPENDITURE_METRIC_EXPR,
        "column_variant": f"if({is_national}, '{NATIONAL_VARIANT}', {other_variant})",
        "enrollment_type": (
            f"CASE WHEN contains({_SECTION}, 'ENROLLMENT TYPE') THEN {LISTED_COHORT_EXPR} END"
        ),
    }


def historical_cells(staged_df: DataFrame) -> DataFrame:
    """Select benchmark Table 1: the derivation of the historical benchmark."""
    sheet_df = staged_df.filter(IS_HISTORICAL)
    return derive_columns(
        sheet_df, enrollment_type=_COHORT_OR_TOTAL_EXPR, by_label="column_label"
    )


def trend_cells(staged_df: DataFrame) -> DataFrame:
    """Select benchmark Table 2: the trend factors."""
    sheet_df = staged_df.filter(IS_TREND)
    return derive_columns(
        sheet_df, enrollment_type=_COHORT_OR_TOTAL_EXPR, by_label="column_label"
    )


def risk_cells(staged_df: DataFrame) -> DataFrame:
    """Select the risk sections of benchmark Table 1 (flagged ``is_own``) and all of Table 4."""
    return derive_columns(
        staged_df.filter(f"({_IS_ACO_RISK}) OR {IS_NATIONAL_RISK}"),
        is_own=IS_HISTORICAL,
        enrollment_type=f"if({IS_HISTORICAL}, {_COHORT_OR_TOTAL_EXPR}, {LISTED_COHORT_EXPR})",
        by_label="column_label",
    )


def acpt_cells(staged_df: DataFrame) -> DataFrame:
    """Select benchmark Table 6: the prospective trend (ACPT) for each agreement year."""
    return derive_columns(
        staged_df.filter(IS_ACPT),
        enrollment_type=_COHORT_OR_TOTAL_EXPR,
        py_label=map_literal(HEADING, {label: label for label in AGREEMENT_YEARS}),
        py_number=map_literal(HEADING, AGREEMENT_YEARS),
    )


def select_annual_cells(staged_df: DataFrame) -> DataFrame:
    """Select annual Table 1: benchmark-year expenditures."""
    sheet_df = staged_df.filter(IS_ANNUAL)
    return derive_columns(sheet_df, **_expenditure_column_exprs())


def quarterly_cells(staged_df: DataFrame) -> DataFrame:
    """Select quarterly Table 1: year-to-date expenditures for the performance year."""
    sheet_df = staged_df.filter(IS_QUARTERLY)
    return derive_columns(
        sheet_df, quarter_num=quarter_number_expr(), **_expenditure_column_exprs()
    )


def regional_cells(staged_df: DataFrame) -> DataFrame:
    """Select quarterly Table 2: regional expenditures and the national-regional blend weights."""
    return derive_columns(
        staged_df.filter(IS_REGIONAL),
        enrollment_type=_COHORT_OR_TOTAL_EXPR,
        metric=REGIONAL_METRIC_EXPR,
        period_type=map_literal(HEADING, PERIOD_TYPES, UNMAPPED),
        quarter_num=map_literal(HEADING, QUARTERS),
    )
