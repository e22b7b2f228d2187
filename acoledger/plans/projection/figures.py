"""Extract projection inputs from workbook cells.

A projection reads ten figures per cohort from five sheets across three workbooks. A single scan
aggregates each workbook to one row, and a single join attaches all three to each pairing.
Duplicate cells for a figure resolve to the maximum, so loading a workbook twice is harmless.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from acoledger.functions.cohorts import COHORTS
from acoledger.functions.parsing import to_double
from acoledger.functions.text import to_sql_literals, is_in, map_literal
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import join_null_safe
from acoledger.plans.projection.pairing import PATH_COLUMNS
from acoledger.plans.workbooks import labels as sheets
from acoledger.plans.workbooks.labels import AGREEMENT_YEARS, QUARTERS

# File paths are not unique across ACOs, so the key includes aco_id to keep their cells separate.
WORKBOOK_KEY = ("aco_id", "file_path")

_PER_CAPITA_METRIC = "total_expenditures_per_capita"
_BENEFICIARY_COUNT_METRIC = "total_assigned_beneficiaries"
_AGREEMENT_YEAR = map_literal("acpt_performance_year_label", AGREEMENT_YEARS)


def _latest_quarter_value(metric: str) -> str:
    return f"get(quarterly.cohorts[enrollment_type].{metric}, quarterly.latest_quarter - 1)"


COHORT_INPUTS = {
    "national_base_expenditure_per_capita": "annual.annual_national[enrollment_type]",
    "national_current_expenditure_per_capita": "quarterly.quarterly_national[enrollment_type]",
    "regional_base_expenditure_per_capita": "quarterly.cohorts[enrollment_type].regional_base",
    "regional_current_expenditure_per_capita": _latest_quarter_value(
        "regional_expenditure"
    ),
    "national_weight": _latest_quarter_value("national_weight"),
    "regional_weight": _latest_quarter_value("regional_weight"),
    "accountable_care_prospective_trend": (
        f"get(benchmark.cohorts[enrollment_type].trend, {_AGREEMENT_YEAR} - 1)"
    ),
    "historical_benchmark_expenditure": "benchmark.cohorts[enrollment_type].historical",
    "person_years": "quarterly.cohorts[enrollment_type].person_years",
    "total_person_years": "quarterly.cohorts['total'].person_years",
}
QUARTER_INPUTS = {
    "aco_expenditure_per_capita": "quarterly.cohorts['total'].spending",
    "assigned_beneficiaries": "quarterly.head_count",
}


def _filter_figure_cells(staged_df: DataFrame) -> DataFrame:
    """Keep cells that can hold a projection input. Benchmark sheets use only their final section."""
    is_historical = (
        f"{sheets.IS_HISTORICAL} AND section_code = 'L' AND column_label = 'Benchmark'"
    )
    is_trend = f"{sheets.IS_ACPT} AND section_code = 'F'"
    is_national = f"startswith(heading, '{sheets.NATIONAL_COLUMN_PREFIX}')"
    predicates = (
        is_historical,
        is_trend,
        sheets.IS_ANNUAL,
        sheets.IS_QUARTERLY,
        sheets.IS_REGIONAL,
    )
    cells_df = project(
        staged_df.filter(" OR ".join(f"({predicate})" for predicate in predicates)),
        *WORKBOOK_KEY,
        metric=(
            f"CASE WHEN {sheets.IS_REGIONAL} THEN {sheets.REGIONAL_METRIC_EXPR}"
            f" WHEN {sheets.IS_HISTORICAL} THEN 'historical' WHEN {sheets.IS_ACPT} THEN 'trend'"
            f" ELSE {sheets.EXPENDITURE_METRIC_EXPR} END"
        ),
        is_annual=sheets.IS_ANNUAL,
        heading=sheets.HEADING,
        enrollment_type=sheets.LISTED_COHORT_EXPR,
        national_label=f"if(metric = '{_PER_CAPITA_METRIC}' AND {is_national}, column_label, NULL)",
        figure=to_double("value_text"),
    )
    regional_metrics = sheets.REGIONAL_METRICS.values()
    required_metrics = (
        *regional_metrics,
        _PER_CAPITA_METRIC,
        "person_years",
        _BENEFICIARY_COUNT_METRIC,
        "historical",
        "trend",
    )
    return cells_df.filter(
        f"if(is_annual, national_label IS NOT NULL, {is_in('metric', required_metrics)})"
    )


def _max_figure(metric: str, heading: str | None = None) -> str:
    heading_filter = f" AND heading = '{heading}'" if heading else ""
    return f"max(figure) FILTER (WHERE metric = '{metric}'{heading_filter})"


def _figures_by_heading(metric: str, headings: Iterable[str]) -> str:
    return f"array({', '.join(_max_figure(metric, heading) for heading in headings)})"


def _national_spending_map(sheet_filter: str) -> str:
    """Return SQL for a map from cohort to national spending per capita.

    Some reports include the column under two headings. The 12-month column takes priority, even
    if it is blank; otherwise the heading that sorts first is used.
    """
    entries = (
        f"'{cohort}', min_by(national, preference) "
        f"FILTER (WHERE {sheet_filter} AND enrollment_type = '{cohort}')"
        for cohort in COHORTS
    )
    return f"map({', '.join(entries)})"


def _aggregate_cohort_lines(cells_df: DataFrame) -> DataFrame:
    """Aggregate each workbook and cohort to one ``line`` struct row plus one row per national column."""
    figure_exprs = {
        "historical": _max_figure("historical"),
        "trend": _figures_by_heading("trend", AGREEMENT_YEARS),
        "spending": _max_figure(_PER_CAPITA_METRIC, sheets.ACO_SPECIFIC_COLUMN),
        "person_years": _max_figure("person_years", sheets.ACO_SPECIFIC_COLUMN),
        "regional_base": _max_figure("regional_expenditure", sheets.BASE_YEAR_COLUMN),
        **{
            metric: _figures_by_heading(metric, QUARTERS)
            for metric in sheets.REGIONAL_METRICS.values()
        },
    }
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in figure_exprs.items()
    )
    return aggregate(
        cells_df,
        [*WORKBOOK_KEY, "enrollment_type", "is_annual", "national_label"],
        line=f"if(national_label IS NULL, struct({struct_fields}), NULL)",
        national="max(figure)",
        preference="if(contains(upper(national_label), '12-MONTH'), '0', '1') || national_label",
        heads=_max_figure(_BENEFICIARY_COUNT_METRIC, sheets.ACO_SPECIFIC_COLUMN),
        reported=(
            f"max({map_literal('heading', QUARTERS)}) "
            "FILTER (WHERE metric = 'regional_expenditure' AND figure IS NOT NULL)"
        ),
    )


def extract_workbook_figures(staged_df: DataFrame) -> DataFrame:
    """Return one row per ``WORKBOOK_KEY``, with all figures in a fixed-size ``workbook`` struct."""
    cohort_entries = ", ".join(
        f"'{cohort}', first(line, true) FILTER (WHERE enrollment_type = '{cohort}')"
        for cohort in (*COHORTS, "total")
    )
    return aggregate(
        _aggregate_cohort_lines(_filter_figure_cells(staged_df)).repartition(
            *WORKBOOK_KEY
        ),
        WORKBOOK_KEY,
        workbook=(
            f"struct(map({cohort_entries}) AS cohorts,"
            f" {_national_spending_map('is_annual')} AS annual_national,"
            f" {_national_spending_map('NOT is_annual')} AS quarterly_national,"
            " max(heads) AS head_count, max(reported) AS latest_quarter)"
        ),
    )


def attach_quarter_inputs(
    quarters_df: DataFrame, quarterly_cells_df: DataFrame
) -> DataFrame:
    """Add only the ``QUARTER_INPUTS`` columns, joining on ACO and quarterly report path."""
    max_value = f"max({to_double('value_text')})"
    inputs_df = aggregate(
        quarterly_cells_df.filter(
            f"column_variant = 'aco_specific' AND (metric = '{_BENEFICIARY_COUNT_METRIC}'"
            f" OR metric = '{_PER_CAPITA_METRIC}' AND enrollment_type = 'total')"
        ),
        ["aco_id", "file_path AS quarterly_file_path"],
        aco_expenditure_per_capita=f"{max_value} FILTER (WHERE metric = '{_PER_CAPITA_METRIC}')",
        assigned_beneficiaries=f"{max_value} FILTER (WHERE metric = '{_BENEFICIARY_COUNT_METRIC}')",
    )
    return join_null_safe(quarters_df, inputs_df, ["aco_id", "quarterly_file_path"])


def attach_benchmark_inputs(pairings_df: DataFrame, figures_df: DataFrame) -> DataFrame:
    """Explode each pairing into four cohort rows with ``COHORT_INPUTS`` and ``QUARTER_INPUTS``.

    Inputs come only from the files that the pairing references.
    """
    pairing_columns = [
        column for column in pairings_df.columns if column not in PATH_COLUMNS
    ]
    explode_paths_expr = (
        f"posexplode(array({', '.join(PATH_COLUMNS)})) AS (role, file_path)"
    )
    workbook_exprs = {
        path_col.removesuffix(
            "_file_path"
        ): f"first(workbook) FILTER (WHERE role = {role})"
        for role, path_col in enumerate(PATH_COLUMNS)
    }
    joined_df = join_null_safe(
        project(pairings_df, *pairing_columns, explode_paths_expr),
        figures_df,
        WORKBOOK_KEY,
    )
    by_cohort_df = derive_columns(
        aggregate(joined_df, pairing_columns, **workbook_exprs),
        enrollment_type=f"explode(array({to_sql_literals(COHORTS)}))",
    )
    return project(
        by_cohort_df,
        *pairing_columns,
        "enrollment_type",
        **COHORT_INPUTS,
        **QUARTER_INPUTS,
    )
