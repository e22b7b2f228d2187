"""Compute the projected benchmark and savings status from reported values.

A missing input or a zero divisor propagates null to dependent columns. The row is retained
and flagged through ``is_calculable``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import annual_to_pmpm, safe_divide, savings_rate
from acoledger.functions.cohorts import (
    cohort_value_template,
    expand_per_cohort,
    sum_over_cohorts,
)
from acoledger.functions.text import first_match, literal
from acoledger.operators.frames import aggregate, derive_columns
from acoledger.operators.ranking import descending, over
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.projection.figures import COHORT_INPUTS, QUARTER_INPUTS
from acoledger.plans.projection.pairing import PAIRING_COLUMNS, PROVENANCE_COLUMNS
from acoledger.plans.workbooks.labels import COHORT_COLUMNS, Labels, with_cohort_display
from acoledger.sources.lookups import MsrBand

# A fixed minimum savings rate (MSR) requires at least this many beneficiaries.
FIXED_MSR_MIN_BENEFICIARIES = 5000

# Within each ACO and year, the first quarter in this sort order is the current projection.
LATEST_QUARTER_ORDER = descending("quarter_num", "period")

UPDATE_STEPS = {
    "national_expenditure_update_factor": safe_divide(
        "national_current_expenditure_per_capita",
        "national_base_expenditure_per_capita",
    ),
    "regional_expenditure_update_factor": safe_divide(
        "regional_current_expenditure_per_capita",
        "regional_base_expenditure_per_capita",
    ),
    "national_regional_blended_update_factor": (
        "national_expenditure_update_factor * national_weight"
        " + regional_expenditure_update_factor * regional_weight"
    ),
    "three_way_blended_update_factor": (
        "2D / 3D * national_regional_blended_update_factor"
        " + 1D / 3D * accountable_care_prospective_trend"
    ),
    "projected_updated_benchmark_expenditure": (
        "three_way_blended_update_factor * historical_benchmark_expenditure"
    ),
    "enrollment_proportion": safe_divide("person_years", "total_person_years"),
}

# Aggregations that pivot a pairing's cohort rows into benchmark, share-of-mean and weight columns.
COHORT_TERMS = expand_per_cohort(
    cohort_benchmark=cohort_value_template("projected_updated_benchmark_expenditure"),
    cohort_share=cohort_value_template(
        "enrollment_proportion * projected_updated_benchmark_expenditure"
    ),
    cohort_weight=cohort_value_template(
        "person_years * historical_benchmark_expenditure"
    ),
)

_AGREEMENT_TERM_COLUMNS = ("msr_type", "fixed_msr_rate", "aco_track")
MSR_COLUMNS = (
    "assigned_beneficiaries",
    *_AGREEMENT_TERM_COLUMNS,
    "msr_basis_applied",
    "estimated_msr",
)
BY_TYPE_COLUMNS = (
    *PAIRING_COLUMNS,
    "is_calculable",
    *COHORT_COLUMNS,
    *COHORT_INPUTS,
    *UPDATE_STEPS,
    *PROVENANCE_COLUMNS,
)
SAVINGS_COLUMNS = (
    *PAIRING_COLUMNS,
    "is_calculable",
    "mean_projected_updated_benchmark",
    "aco_expenditure_per_capita",
    "projected_savings_percentage",
    *MSR_COLUMNS,
    "expenditures_below_benchmark",
    "savings_exceeds_msr",
    "savings_status",
    *PROVENANCE_COLUMNS,
)

# Annual amounts that the current tables also report per member per month (PMPM).
BY_TYPE_ANNUAL_FIGURES = ("projected_updated_benchmark_expenditure",)
SAVINGS_ANNUAL_FIGURES = (
    "mean_projected_updated_benchmark",
    "aco_expenditure_per_capita",
)
CURRENT_FLAGS = ("is_latest_benchmark_submission", "is_calculable")
CURRENT_SAVINGS_COLUMNS = (
    *(column for column in SAVINGS_COLUMNS if column not in CURRENT_FLAGS),
    *(f"{column}_pmpm" for column in SAVINGS_ANNUAL_FIGURES),
)


def blend_update_factors(inputs: DataFrame, labels: Labels) -> DataFrame:
    """Trend each cohort's historical benchmark forward to the performance year.

    The update factor is two thirds observed national and regional growth, and one third the
    prospective trend fixed at the start of the agreement.
    """
    return derive_columns(
        with_cohort_display(inputs, labels),
        **UPDATE_STEPS,
        is_calculable="projected_updated_benchmark_expenditure IS NOT NULL",
    )


def compute_mean_benchmark(cohort_projections: DataFrame) -> DataFrame:
    """Aggregate each pairing's four cohorts into an enrollment-weighted mean benchmark.

    Each cohort's benchmark, share of the mean and risk weight are pivoted into ``cohort_*``
    columns, which avoids a join back to the cohort rows for risk adjustment and member rates.
    """
    group_columns = (
        *PAIRING_COLUMNS,
        *PROVENANCE_COLUMNS,
        *QUARTER_INPUTS,
        *_AGREEMENT_TERM_COLUMNS,
        "benchmark_recency",
        "total_person_years",
    )
    return derive_columns(
        aggregate(cohort_projections, group_columns, **COHORT_TERMS),
        mean_projected_updated_benchmark=sum_over_cohorts("cohort_share_{cohort}"),
        is_calculable="mean_projected_updated_benchmark IS NOT NULL",
    )


def _variable_msr(count_column: str, bands: Sequence[MsrBand]) -> str:
    when_clauses = []
    for low, high, low_rate, high_rate in bands:
        conditions = [
            f"{count_column} {op} {bound}"
            for op, bound in ((">=", low), ("<=", high))
            if bound is not None
        ]
        rate_expr = literal(float(low_rate))
        if len(conditions) == 2 and high > low:
            rate_expr += f" + ({count_column} - {low}) / {high - low}D * {literal(float(high_rate - low_rate))}"
        when_clauses.append(
            f"WHEN {' AND '.join(conditions) or 'true'} THEN {rate_expr}"
        )
    return f"CASE {' '.join(when_clauses)} END"


def estimate_msr(quarters: DataFrame, bands: Sequence[MsrBand]) -> DataFrame:
    """Add the MSR: the ACO's elected fixed rate if eligible, otherwise the variable rate."""
    fixed_msr_condition = f"msr_type = 'Fixed' AND fixed_msr_rate IS NOT NULL AND head_count >= {FIXED_MSR_MIN_BENEFICIARIES}"
    return derive_columns(
        quarters,
        head_count="floor(assigned_beneficiaries)",
        msr_basis_applied=first_match(
            {"fixed": fixed_msr_condition, "variable": "head_count IS NOT NULL"}
        ),
        estimated_msr=(
            "CASE msr_basis_applied WHEN 'fixed' THEN fixed_msr_rate "
            f"WHEN 'variable' THEN {_variable_msr('head_count', bands)} END"
        ),
    ).drop("head_count")


def evaluate_savings(quarters: DataFrame) -> DataFrame:
    """Add the savings rate and its status against the MSR; the status is null if either is null."""
    status_expr = first_match(
        {
            "no_savings": "projected_savings_percentage <= 0",
            "above_msr": "projected_savings_percentage > estimated_msr",
            "below_msr": "projected_savings_percentage IS NOT NULL",
        }
    )
    benchmark_column, expenditure_column = SAVINGS_ANNUAL_FIGURES
    return derive_columns(
        quarters,
        projected_savings_percentage=savings_rate(benchmark_column, expenditure_column),
        expenditures_below_benchmark=f"{expenditure_column} < {benchmark_column}",
        savings_status=f"if(estimated_msr IS NULL, NULL, {status_expr})",
        savings_exceeds_msr="savings_status = 'above_msr'",
    )


def select_current_rows(
    projections: DataFrame, annual_columns: Sequence[str]
) -> DataFrame:
    """Filter to the calculable rows of the latest benchmark delivery and add PMPM columns.

    Rows that are not calculable from the latest delivery are dropped. There is no fallback
    to an older delivery, because its values have been superseded.
    """
    current_rows = projections.filter(" AND ".join(CURRENT_FLAGS))
    pmpm_exprs = {f"{column}_pmpm": annual_to_pmpm(column) for column in annual_columns}
    return derive_columns(current_rows, **pmpm_exprs).drop(*CURRENT_FLAGS)


def flag_current_projection(quarters: DataFrame) -> DataFrame:
    """Flag the latest quarter per ACO and year, which determines member benchmark rates."""
    row_number_expr = over("row_number()", ACO_YEAR_KEY, LATEST_QUARTER_ORDER)
    return derive_columns(quarters, is_current_projection=f"{row_number_expr} = 1")
