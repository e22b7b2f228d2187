"""Compute projected monthly benchmark rates and compare them with member spending."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, annual_to_pmpm, safe_divide
from acoledger.functions.cohorts import select_by_cohort, get_cohort_columns
from acoledger.functions.parsing import to_year
from acoledger.operators.frames import derive_columns, project
from acoledger.operators.joins import join_lookup
from acoledger.operators.month_runs import attach_runs
from acoledger.plans.keys import ACO_YEAR_KEY, PERSON_SALT

# The join sorts member-months by this key, so each ACO-year's repeated rates compress very well.
_MEMBER_YEAR_KEY = (*ACO_YEAR_KEY, "person_id", "data_source")

# Maps each variance column to the benchmark rate it is measured against.
VARIANCES = {
    "variance_to_flat": "flat_benchmark_pmpm",
    "variance_to_enrollment_type": "enrollment_type_benchmark_pmpm",
    "variance_to_risk_adjusted": "risk_adjusted_benchmark_pmpm",
    "variance_to_risk_adjusted_capped": "risk_adjusted_benchmark_pmpm_capped",
}

RATE_COLUMNS = (
    "member_month_id",
    "member_month_sk",
    "aco_id",
    "person_id",
    "data_source",
    "patient_source_key",
    "year_month",
    "performance_year",
    "is_assigned",
    "enrollment_type",
    "enrollment_type_source",
    "risk_score",
    "risk_score_source",
    "by3_enrollment_type_risk_score",
    "risk_ratio",
    "flat_benchmark_pmpm",
    "enrollment_type_benchmark_pmpm",
    "risk_adjusted_benchmark_pmpm",
    "cap_factor",
    "risk_adjusted_benchmark_pmpm_capped",
    "total_paid",
    "medical_paid",
    *VARIANCES,
    "has_benchmark",
    "benchmark_period",
    "benchmark_quarter_num",
    "benchmark_submission_id",
    "quarterly_submission_id",
    "is_agreement_defaulted",
)


def with_performance_year(member_months: DataFrame) -> DataFrame:
    """Add ``performance_year``, which is the member-month's calendar year."""
    return derive_columns(member_months, performance_year=to_year("year_nbr"))


def build_rate_cards(risk_adjusted_quarters: DataFrame) -> DataFrame:
    """Return the current projection's inputs to member rates, one row per ACO and year."""
    return project(
        risk_adjusted_quarters.filter("is_current_projection"),
        *ACO_YEAR_KEY,
        "benchmark_submission_id",
        "quarterly_submission_id",
        "is_agreement_defaulted",
        "cap_factor",
        *get_cohort_columns("cohort_benchmark", "by3_risk_score"),
        benchmark_period="period",
        benchmark_quarter_num="quarter_num",
        flat_benchmark_pmpm="mean_projected_updated_benchmark_pmpm",
    )


def member_rates(
    member_months: DataFrame, member_runs: DataFrame, rate_cards: DataFrame
) -> DataFrame:
    """Add the cohort, risk score, four benchmark rates and variances to each paid member-month.

    Rates are joined to the runs first, so member-months are shuffled only once, by member.
    The benchmark excludes drug costs, so variances use medical rather than total spending.
    A month with no projection, cohort or score is retained, with nulls in the dependent rates.
    """
    yearly_runs = project(
        member_runs, "* EXCEPT (performance_years)", "inline(performance_years)"
    )
    runs_with_rates = derive_columns(
        join_lookup(yearly_runs, rate_cards, ACO_YEAR_KEY, salt=PERSON_SALT),
        by3_enrollment_type_risk_score=select_by_cohort("by3_risk_score_{cohort}"),
        enrollment_type_benchmark_pmpm=annual_to_pmpm(
            select_by_cohort("cohort_benchmark_{cohort}")
        ),
    )
    return derive_columns(
        attach_runs(member_months, runs_with_rates, _MEMBER_YEAR_KEY),
        risk_ratio=safe_divide("risk_score", "by3_enrollment_type_risk_score"),
        risk_adjusted_benchmark_pmpm="enrollment_type_benchmark_pmpm * risk_ratio",
        risk_adjusted_benchmark_pmpm_capped="risk_adjusted_benchmark_pmpm * cap_factor",
        has_benchmark="benchmark_period IS NOT NULL",
        **{
            name: f"{as_double('medical_paid')} - {rate_column}"
            for name, rate_column in VARIANCES.items()
        },
    )
