"""Compute each cohort's ratio of performance-year risk to benchmark year 3 (BY3) risk."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, safe_divide
from acoledger.functions.cohorts import (
    COHORTS,
    cohort_value_template,
    expand_per_cohort,
    sum_over_cohorts,
)
from acoledger.functions.parsing import to_year
from acoledger.functions.text import first_match, normalized
from acoledger.operators.frames import aggregate, derive_columns, unpivot_rows
from acoledger.operators.month_runs import MONTH_COUNT
from acoledger.plans.keys import ACO_YEAR_KEY, QUARTER_KEY
from acoledger.plans.members.assignment import MONTHLY_SCORE, TYPE_SCORE

SUBMISSION_KEY = (*ACO_YEAR_KEY, "submission_id")

# In-year assignment lists contain the payer's latest available score per member, from BY3,
# whereas the monthly columns contain performance-year scores.
SCORE_BASES = {"by3_year_scores": TYPE_SCORE, "performance_year_scores": MONTHLY_SCORE}
MIXED_BASIS = "mixed"

RATIO_MEASURES = (
    "assigned_scored_member_months",
    "py_mean_risk_score",
    "by3_risk_score",
    "risk_ratio",
    "risk_ratio_weight",
)

_BASELINE_SCORES = {
    "by3_risk_score": ("aco_risk_score", "BY3"),
    "by1_national_mean_risk_score": ("national_mean_risk_score", "BY1"),
    "by3_national_mean_risk_score": ("national_mean_risk_score", "BY3"),
}


def get_by3_calendar_years(staged_cells: DataFrame) -> DataFrame:
    """Extract the calendar year in which BY3 ends from each submission's latest parameters."""
    period_cells = staged_cells.filter(
        "sheet = 'bnmrk_parameters'"
        f" AND {normalized('row_label')} = 'BENCHMARK YEAR 3 (BY3)'"
        f" AND startswith({normalized('group_label')}, 'EXPENDITURE & RISK SCORE PERIOD')"
    )
    latest_period = "max(struct(file_date, file_path, value_text)).value_text"
    return aggregate(
        period_cells,
        SUBMISSION_KEY,
        by3_calendar_year=to_year(f"right(trim({latest_period}), 4)"),
    )


def baseline_risk_scores(
    risk_score_grid: DataFrame, calendar_years: DataFrame
) -> DataFrame:
    """Return base-year scores per benchmark delivery and cohort, each from its latest workbook."""
    score_exprs = {
        name: (
            f"max_by({as_double(column)}, struct(file_date, file_path)) "
            f"FILTER (WHERE by_label = '{year_label}')"
        )
        for name, (column, year_label) in _BASELINE_SCORES.items()
    }
    base_year_scores = risk_score_grid.filter(
        "performance_year IS NOT NULL AND by_label IN ('BY1', 'BY3')"
    )
    baselines = aggregate(
        base_year_scores, (*SUBMISSION_KEY, "enrollment_type"), **score_exprs
    )
    return baselines.join(calendar_years, list(SUBMISSION_KEY), "left")


def aggregate_member_scores(member_runs: DataFrame) -> DataFrame:
    """Return each cohort's assigned, scored month count and mean score, one row per ACO-year."""
    scored_runs = member_runs.filter(
        "is_assigned AND risk_score IS NOT NULL AND enrollment_type IS NOT NULL"
    )
    cohort_filter = "FILTER (WHERE enrollment_type = '{cohort}')"
    month_count_expr = f"sum({MONTH_COUNT}) {cohort_filter}"
    yearly_scores = aggregate(
        scored_runs,
        ["aco_id", "left(base_month, 4) AS calendar_year"],
        py_risk_score_basis=first_match(
            {
                basis: f"bool_and(risk_score_source = '{source}')"
                for basis, source in SCORE_BASES.items()
            },
            MIXED_BASIS,
        ),
        **expand_per_cohort(
            assigned_scored_member_months=month_count_expr,
            py_mean_risk_score=f"sum(risk_score * {MONTH_COUNT}) {cohort_filter} / {month_count_expr}",
        ),
    )
    return derive_columns(
        yearly_scores, performance_year=to_year("calendar_year")
    ).drop("calendar_year")


def attach_risk_ratios(
    current_projections: DataFrame, yearly_scores: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Add per-cohort risk ratios, weights and their weighted mean to the current projections.

    Mean scores cover the whole year and are repeated for every quarter. The weights follow
    42 CFR 425.605(a)(1)(ii): person years times the historical benchmark. The weighted mean is
    null if any of the four ratios is null.
    """
    baselines_by_delivery = aggregate(
        baselines,
        (*ACO_YEAR_KEY, "submission_id AS benchmark_submission_id"),
        by3_calendar_year="max(by3_calendar_year)",
        **expand_per_cohort(
            **{name: cohort_value_template(name) for name in _BASELINE_SCORES}
        ),
    )
    joined = current_projections.join(yearly_scores, list(ACO_YEAR_KEY), "left").join(
        baselines_by_delivery, [*ACO_YEAR_KEY, "benchmark_submission_id"], "left"
    )
    return derive_columns(
        joined,
        total_weight=sum_over_cohorts("cohort_weight_{cohort}"),
        **expand_per_cohort(
            risk_ratio=safe_divide(
                "py_mean_risk_score_{cohort}", "by3_risk_score_{cohort}"
            ),
            risk_ratio_weight=safe_divide("cohort_weight_{cohort}", "total_weight"),
        ),
        aggregate_risk_ratio=sum_over_cohorts(
            "risk_ratio_weight_{cohort} * risk_ratio_{cohort}"
        ),
    )


def cohort_risk_ratios(quarters: DataFrame) -> DataFrame:
    """Unpivot the ratios from ``attach_risk_ratios`` into four rows per quarter, one per cohort."""
    row_specs = (
        {
            "enrollment_type": f"'{cohort}'",
            **{name: f"{name}_{cohort}" for name in RATIO_MEASURES},
        }
        for cohort in COHORTS
    )
    return unpivot_rows(quarters, QUARTER_KEY, row_specs)
