"""Pivot the reported settlement metrics into wide tables.

Values come from the preferred submission and are never recomputed or filled in from another.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.text import is_in
from acoledger.operators.frames import aggregate, project, union_by_name
from acoledger.operators.joins import join_null_safe
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.settlement.fields import FIELDS

_SUBMISSION_COLUMNS = ("submission_id", "is_embargoed", "file_path")
_COHORT_YEAR_KEYS = (*ACO_YEAR_KEY, "enrollment_type")
_BASE_SCORE_COLUMNS = ("by3_cms_hcc_risk_score", "by3_demographic_risk_score")


def _filter_preferred_cells(
    values_df: DataFrame, table_codes: Sequence[str]
) -> DataFrame:
    condition = f"{is_in('table_code', table_codes)} AND field_name IS NOT NULL"
    return values_df.filter(f"is_preferred_submission AND {condition}")


def pivot_sheets(
    values_df: DataFrame, table_codes: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Pivot the given sheets to one row per ``keys`` and one column per field.

    Missing or blank cells become null. If several cells match, the maximum value is used.
    """
    value_exprs = {
        "numeric": "value_numeric",
        "text": "if(is_placeholder, NULL, value_text)",
    }
    agg_exprs = {
        field.name: f"max({value_exprs[field.kind]}) FILTER (WHERE field_name = '{field.name.upper()}')"
        for field in FIELDS
        if field.table_code in table_codes
    }
    return aggregate(_filter_preferred_cells(values_df, table_codes), keys, **agg_exprs)


def settled_figures(values_df: DataFrame) -> DataFrame:
    """Pivot Tables 2 and 3 to one row per settled ACO and year."""
    return pivot_sheets(
        values_df, ("2", "3"), (*ACO_YEAR_KEY, *_SUBMISSION_COLUMNS, "file_date")
    )


def settlement_outcome(settlement_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return the settlement metrics with the number of workbooks delivered per ACO and year."""
    counts_df = aggregate(
        cells_df, ACO_YEAR_KEY, settlement_delivery_count="count(DISTINCT file_path)"
    )
    leading_columns = (
        *ACO_YEAR_KEY,
        *_SUBMISSION_COLUMNS,
        "file_date",
        "settlement_delivery_count",
    )
    metric_columns = (
        column for column in settlement_df.columns if column not in leading_columns
    )
    return project(
        join_null_safe(settlement_df, counts_df, ACO_YEAR_KEY),
        *leading_columns,
        *metric_columns,
    )


def build_cohort_table(values_df: DataFrame, table_code: str) -> DataFrame:
    """Pivot a cohort-level sheet (1, A1 or A2) to one row per ACO, year and cohort."""
    return pivot_sheets(
        values_df, [table_code], (*_COHORT_YEAR_KEYS, *_SUBMISSION_COLUMNS)
    )


def extract_base_metrics(values_df: DataFrame) -> DataFrame:
    """Extract base-year scores (Table A1) and historical benchmark (Table 1) per cohort in one pass.

    ``is_on_risk_sheet`` is true for cohorts in Table A1 and false for those only in Table 1.
    """

    def metric_expr(table_code: str, name: str) -> str:
        condition = f"table_code = '{table_code}' AND field_name = '{name.upper()}'"
        return f"max(value_numeric) FILTER (WHERE {condition})"

    return aggregate(
        _filter_preferred_cells(values_df, ("A1", "1")),
        _COHORT_YEAR_KEYS,
        is_on_risk_sheet="bool_or(table_code = 'A1')",
        **{name: metric_expr("A1", name) for name in _BASE_SCORE_COLUMNS},
        historical_benchmark=metric_expr("1", "historical_benchmark"),
    )


def union_base_metrics(risk_df: DataFrame, historical_df: DataFrame) -> DataFrame:
    """Union the base metrics from the two wide tables, keeping a separate row from each."""
    scores_df = project(
        risk_df, *_COHORT_YEAR_KEYS, *_BASE_SCORE_COLUMNS, is_on_risk_sheet="true"
    )
    benchmarks_df = project(
        historical_df,
        *_COHORT_YEAR_KEYS,
        "historical_benchmark",
        is_on_risk_sheet="false",
    )
    return union_by_name([scores_df, benchmarks_df])
