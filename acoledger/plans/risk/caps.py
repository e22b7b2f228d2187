"""Apply the cap on risk score growth.

The cap is read from the ``risk_score_cap`` column. It applies only when the aggregate risk ratio
strictly exceeds the upper bound. There is no floor, so decreases in risk are applied in full.
"""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import apply_cap, annual_to_pmpm, safe_divide
from acoledger.functions.cohorts import (
    get_cohort_columns,
    expand_per_cohort,
    sum_over_cohorts,
)
from acoledger.functions.text import literal
from acoledger.operators.frames import derive_columns

SINGLE_FACTOR_COLUMNS = (
    "aggregate_risk_ratio",
    "risk_score_cap",
    "cap_upper_bound",
    "cap_factor",
    "is_cap_binding",
    "risk_adjusted_benchmark_uncapped",
    "risk_adjusted_benchmark",
    "risk_adjusted_benchmark_pmpm",
)
BY_TYPE_COLUMNS = (
    *get_cohort_columns("risk_ratio_clipped"),
    "risk_adjusted_benchmark_cms",
    "risk_adjusted_benchmark_cms_pmpm",
    "risk_adjusted_benchmark_method_difference",
)
SCENARIO_COLUMNS = (
    "by3_calendar_year",
    "national_growth_projected",
    "cap_upper_bound_scenario",
    "cap_factor_scenario",
    "is_cap_binding_scenario",
)


def _build_cap_expressions(bound_expr: str, suffix: str = "") -> dict[str, str]:
    bound_column = f"cap_upper_bound{suffix}"
    is_binding_column = f"is_cap_binding{suffix}"
    scale_factor = safe_divide(bound_column, "aggregate_risk_ratio")
    return {
        bound_column: bound_expr,
        is_binding_column: f"aggregate_risk_ratio > {bound_column}",
        f"cap_factor{suffix}": f"CASE {is_binding_column} WHEN true THEN {scale_factor} WHEN false THEN 1D END",
    }


def cap_by_single_factor(quarters: DataFrame) -> DataFrame:
    """Scale all cohorts by one cap factor, preserving the relative risk between members."""
    return derive_columns(
        quarters,
        **_build_cap_expressions("1D + risk_score_cap"),
        risk_adjusted_benchmark_uncapped=sum_over_cohorts(
            "cohort_share_{cohort} * risk_ratio_{cohort}"
        ),
        risk_adjusted_benchmark="risk_adjusted_benchmark_uncapped * cap_factor",
        risk_adjusted_benchmark_pmpm=annual_to_pmpm("risk_adjusted_benchmark"),
    )


def cap_by_type(single_factor_quarters: DataFrame) -> DataFrame:
    """Apply the CMS method: clip each cohort's ratio to the bound if the aggregate exceeds it."""
    return derive_columns(
        single_factor_quarters,
        **expand_per_cohort(
            risk_ratio_clipped=apply_cap(
                "risk_ratio_{cohort}", "cap_upper_bound", "is_cap_binding"
            )
        ),
        risk_adjusted_benchmark_cms=sum_over_cohorts(
            "cohort_share_{cohort} * risk_ratio_clipped_{cohort}"
        ),
        risk_adjusted_benchmark_cms_pmpm=annual_to_pmpm("risk_adjusted_benchmark_cms"),
        risk_adjusted_benchmark_method_difference=(
            "risk_adjusted_benchmark_cms - risk_adjusted_benchmark"
        ),
    )


def project_growth_scenario(quarters: DataFrame) -> DataFrame:
    """Compute a what-if upper bound that adds national risk score growth to the cap.

    The settlement adds the ACO's demographic growth, which is not known in-year. As a proxy,
    national growth from BY1 to BY3 is annualised and compounded to the performance year.
    """
    two_year_growth = safe_divide(
        "by3_national_mean_risk_score_{cohort}", "by1_national_mean_risk_score_{cohort}"
    )
    compounding_periods = "(performance_year - by3_calendar_year) / 2D"
    cohort_growth = f"if({two_year_growth} > 0, power({two_year_growth}, {compounding_periods}), NULL)"
    weighted_growth = sum_over_cohorts(cohort_growth + " * risk_ratio_weight_{cohort}")
    return derive_columns(
        quarters,
        national_growth_projected=f"if(aggregate_risk_ratio IS NULL, NULL, {weighted_growth})",
        **_build_cap_expressions(
            "national_growth_projected + risk_score_cap", "_scenario"
        ),
    )


def apply_caps(quarters: DataFrame, cap: float) -> DataFrame:
    """Apply both cap methods and the growth scenario to quarters that already have risk ratios."""
    with_cap = derive_columns(quarters, risk_score_cap=literal(cap))
    return project_growth_scenario(cap_by_type(cap_by_single_factor(with_cap)))
