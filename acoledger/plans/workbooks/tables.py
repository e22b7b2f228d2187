"""Builders for the seven published workbook tables: classified cells with their delivery rank.

The payer reissues workbooks with revised values. All versions are retained here; consumers
filter on ``is_latest_submission``.
"""

from pyspark.sql import DataFrame

from acoledger.operators.casting import cast_columns
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import join_sparse_lookup
from acoledger.operators.ranking import descending, list_versions, over, rank_versions
from acoledger.plans.keys import ACO_YEAR_KEY, SHEET_ROW_SALT, DELIVERY_KEY, QUARTER_KEY
from acoledger.plans.staging.feeds import WORKBOOK_VALUE_TYPES
from acoledger.plans.workbooks.labels import (
    COHORT_COLUMNS,
    IS_ANNUAL,
    IS_RISK_SCORE,
    Labels,
    select_annual_cells,
    quarter_number_expr,
    with_cohort_display,
    with_listed_cohort,
)

# Aggregate over a regional sheet's cells: the latest quarter with a non-null expenditure.
_LATEST_REPORTED_QUARTER_EXPR = "max(quarter_num) FILTER (WHERE metric = 'regional_expenditure' AND value_numeric IS NOT NULL)"

# An agreement's first year immediately follows its three benchmark years.
_FIRST_YEAR_LABEL_EXPR = "concat('BY', 4 - (performance_year - benchmark_year))"

_FILE_COLUMNS = ("file_path", "directory_name", "file_name")
_CELL_COLUMNS = (
    "section_label",
    "row_label",
    "value_text",
    "value_numeric",
    *_FILE_COLUMNS,
    "row_num",
)
_EXPENDITURE_CELL_COLUMNS = (
    "metric",
    *COHORT_COLUMNS,
    "column_label",
    "column_variant",
    *_CELL_COLUMNS,
)


def _select_output_columns(
    ranked: DataFrame, labels: Labels, *columns: str
) -> DataFrame:
    return project(
        with_cohort_display(ranked, labels),
        *ACO_YEAR_KEY,
        "submission_id",
        "file_date",
        "submission_rank",
        "submission_rank = 1 AS is_latest_submission",
        *columns,
    )


def benchmark_historical(cells: DataFrame, labels: Labels) -> DataFrame:
    """Rank historical benchmark cells by delivery within each ACO and year."""
    ranked = rank_versions(cells, ACO_YEAR_KEY, DELIVERY_KEY, SHEET_ROW_SALT)
    columns = (
        "group_label",
        "section_code",
        *COHORT_COLUMNS,
        "by_label",
        *_CELL_COLUMNS,
    )
    return _select_output_columns(ranked, labels, *columns)


def build_benchmark_trend(cells: DataFrame, labels: Labels) -> DataFrame:
    """Rank trend factor cells by delivery within each ACO and year."""
    ranked = rank_versions(cells, ACO_YEAR_KEY, DELIVERY_KEY, SHEET_ROW_SALT)
    return _select_output_columns(
        ranked, labels, "section_code", *COHORT_COLUMNS, "by_label", *_CELL_COLUMNS
    )


def build_benchmark_acpt(cells: DataFrame, labels: Labels) -> DataFrame:
    """Rank prospective trend (ACPT) cells by delivery within each ACO and year.

    Preliminary benchmarks have no ACPT cells, so they are not ranked in this table.
    """
    ranked = rank_versions(cells, ACO_YEAR_KEY, DELIVERY_KEY, SHEET_ROW_SALT)
    columns = (
        "section_code",
        *COHORT_COLUMNS,
        "column_label",
        "py_label",
        "py_number",
        *_CELL_COLUMNS,
    )
    return _select_output_columns(ranked, labels, *columns)


def expenditures_quarterly(cells: DataFrame, labels: Labels) -> DataFrame:
    """Rank the versions of each quarterly report."""
    ranked = rank_versions(cells, QUARTER_KEY, DELIVERY_KEY, SHEET_ROW_SALT)
    return _select_output_columns(
        ranked, labels, "period", "quarter_num", *_EXPENDITURE_CELL_COLUMNS
    )


def build_expenditures_annual(staged_cells: DataFrame, labels: Labels) -> DataFrame:
    """Rank annual workbooks per benchmark year and label each delivery's years down from BY3.

    Most workbooks need a rank or label lookup, so the join shuffles the cells of a large table.
    Values are shuffled as raw text, then parsed and classified after the join.
    """
    cells = staged_cells.filter(IS_ANNUAL).drop(*WORKBOOK_VALUE_TYPES)
    partition_keys = (*ACO_YEAR_KEY, "benchmark_year")
    year_rank_expr = over(
        "dense_rank()", (*ACO_YEAR_KEY, "submission_id"), descending("benchmark_year")
    )
    workbooks = derive_columns(
        list_versions(cells, partition_keys, DELIVERY_KEY),
        benchmark_year_label=f"if(benchmark_year IS NULL, NULL, concat('BY', 4 - {year_rank_expr}))",
    )
    defaults = {"submission_rank": "1", "benchmark_year_label": _FIRST_YEAR_LABEL_EXPR}
    ranked = join_sparse_lookup(
        cells, workbooks, (*partition_keys, *DELIVERY_KEY), SHEET_ROW_SALT, **defaults
    )
    classified = select_annual_cells(
        with_listed_cohort(cast_columns(ranked, WORKBOOK_VALUE_TYPES), labels)
    )
    return _select_output_columns(
        classified,
        labels,
        "benchmark_year",
        "benchmark_year_label",
        *_EXPENDITURE_CELL_COLUMNS,
    )


def build_expenditures_regional(cells: DataFrame, labels: Labels) -> DataFrame:
    """Rank regional sheets and flag each sheet's latest reported quarter in every section."""
    workbooks = derive_columns(
        list_versions(
            cells,
            QUARTER_KEY,
            DELIVERY_KEY,
            reported_quarter=_LATEST_REPORTED_QUARTER_EXPR,
        ),
        latest_quarter=over("max(reported_quarter)", ["file_path"]),
    )
    defaults = {"submission_rank": "1", "latest_quarter": quarter_number_expr()}
    return _select_output_columns(
        join_sparse_lookup(
            cells, workbooks, (*QUARTER_KEY, *DELIVERY_KEY), SHEET_ROW_SALT, **defaults
        ),
        labels,
        "period",
        "metric",
        *COHORT_COLUMNS,
        "column_label",
        "period_type",
        "quarter_num",
        "coalesce(quarter_num = latest_quarter, false) AS is_latest_quarter",
        *_CELL_COLUMNS,
    )


def risk_score_grid(risk_cells: DataFrame) -> DataFrame:
    """Pivot ACO and national risk scores to one row per workbook, cohort and benchmark year.

    Uses conditional aggregation rather than a join, so keys present in only one of the
    two sheets are retained.
    """
    aco_filter = "FILTER (WHERE is_own)"
    national_filter = "FILTER (WHERE NOT is_own)"
    return aggregate(
        risk_cells.filter(IS_RISK_SCORE),
        (*ACO_YEAR_KEY, *DELIVERY_KEY, "enrollment_type", "by_label"),
        directory_name="max(directory_name)",
        file_name="max(file_name)",
        aco_row_label=f"max(row_label) {aco_filter}",
        aco_risk_score=f"max(if(section_code = 'C', value_numeric, NULL)) {aco_filter}",
        risk_ratio_to_by3=f"max(if(section_code = 'D', value_numeric, NULL)) {aco_filter}",
        national_row_label=f"max(row_label) {national_filter}",
        national_mean_risk_score=f"max(value_numeric) {national_filter}",
    )


def benchmark_risk_scores(risk_scores: DataFrame, labels: Labels) -> DataFrame:
    """Rank the output of ``risk_score_grid`` by delivery within each ACO and year."""
    return _select_output_columns(
        rank_versions(risk_scores, ACO_YEAR_KEY, DELIVERY_KEY),
        labels,
        *COHORT_COLUMNS,
        "by_label",
        "aco_row_label",
        "aco_risk_score",
        "risk_ratio_to_by3",
        "national_row_label",
        "national_mean_risk_score",
        *_FILE_COLUMNS,
    )
