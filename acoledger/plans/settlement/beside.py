"""Join settlement metrics to projections as extra columns, never overwriting projected values."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, savings_rate
from acoledger.functions.cohorts import (
    select_by_cohort,
    get_cohort_columns,
    cohort_value_template,
    expand_per_cohort,
    sum_over_cohorts,
)
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.plans.keys import ACO_YEAR_KEY

# Settlement fields added to the ACO-level fact tables, each as ``settlement_<name>``.
OUTCOME_TEXT_FIELDS = ("submission_id", "savings_or_losses_realized")
OUTCOME_NUMERIC_FIELDS = (
    "updated_benchmark",
    "per_capita_expenditure",
    "total_savings",
    "total_losses",
    "minimum_savings_rate",
    "final_sharing_rate",
    "shared_savings",
    "earned_performance_payment",
    "net_earned_performance_payment",
    "payment_due_to_cms",
)
OUTCOME_COLUMNS = (
    "is_settled",
    *(f"settlement_{name}" for name in OUTCOME_TEXT_FIELDS + OUTCOME_NUMERIC_FIELDS),
    "settlement_savings_percentage",
    "settlement_savings_percentage_difference",
)

# Maps each cohort-level fact column to its per-cohort source field in the settlement.
COHORT_FIGURES = {
    "settlement_updated_benchmark": "updated_benchmark",
    "settlement_beneficiary_proportion": "updated_benchmark_beneficiary_proportion",
    "settlement_per_capita_expenditure": "per_capita_expenditure",
}

_RECOMPUTED_RISK_EXPRS = {
    **expand_per_cohort(
        settlement_risk_score_weight=cohort_value_template("risk_score_weight"),
        settlement_py_risk_score=cohort_value_template("py_cms_hcc_risk_score"),
        settlement_risk_ratio=cohort_value_template("uncapped_risk_ratio"),
        settlement_py_demographic_risk_score=cohort_value_template(
            "py_demographic_risk_score"
        ),
        settlement_demographic_risk_ratio=cohort_value_template(
            "demographic_risk_ratio"
        ),
        settlement_final_risk_ratio=cohort_value_template("final_risk_ratio"),
    ),
    "settlement_aggregate_risk_ratio": "max(aggregate_uncapped_risk_ratio)",
    "settlement_aggregate_demographic_risk_ratio": "max(aggregate_demographic_risk_ratio)",
    "settlement_aggregate_cap": "max(aggregate_cap)",
    "settlement_is_cap_binding": "max(is_cap_binding)",
}
PRINTED_RISK_COLUMNS = (
    *get_cohort_columns(
        "settlement_uncapped_risk_ratio", "settlement_uncapped_risk_ratio_difference"
    ),
    "settlement_weighted_uncapped_risk_ratio",
    "settlement_weighted_uncapped_risk_ratio_difference",
)
SETTLED_RISK_COLUMNS = (*_RECOMPUTED_RISK_EXPRS, *PRINTED_RISK_COLUMNS)


def attach_settlement_outcome(
    savings_df: DataFrame, settlement_df: DataFrame
) -> DataFrame:
    """Add ``OUTCOME_COLUMNS``. The difference is positive when settled savings exceed projected."""
    outcome_df = project(
        settlement_df,
        *ACO_YEAR_KEY,
        has_settlement="true",
        **{f"settlement_{name}": name for name in OUTCOME_TEXT_FIELDS},
        **{f"settlement_{name}": as_double(name) for name in OUTCOME_NUMERIC_FIELDS},
        settlement_savings_percentage=savings_rate(
            "updated_benchmark", "per_capita_expenditure"
        ),
    )
    joined_df = derive_columns(
        savings_df.join(outcome_df, list(ACO_YEAR_KEY), "left"),
        is_settled="has_settlement IS NOT NULL",
        settlement_savings_percentage_difference=(
            "settlement_savings_percentage - projected_savings_percentage"
        ),
    )
    return project(joined_df, *savings_df.columns, *OUTCOME_COLUMNS)


def attach_settlement_by_type(
    cohort_df: DataFrame, settlement_df: DataFrame
) -> DataFrame:
    """Add the settled benchmark, beneficiary proportion and expenditure for each row's cohort."""
    metrics_df = project(
        settlement_df,
        *ACO_YEAR_KEY,
        "submission_id",
        *get_cohort_columns(*COHORT_FIGURES.values()),
        has_settlement="true",
    )
    return project(
        cohort_df.join(metrics_df, list(ACO_YEAR_KEY), "left"),
        *cohort_df.columns,
        is_settled="has_settlement IS NOT NULL",
        settlement_submission_id="submission_id",
        **{
            column: as_double(select_by_cohort(metric + "_{cohort}"))
            for column, metric in COHORT_FIGURES.items()
        },
    )


def build_settled_risk_years(
    recomputed_df: DataFrame, reported_df: DataFrame
) -> DataFrame:
    """Pivot the recomputed and reported risk tables into one wide row per ACO and year."""
    reported_ratio_expr = cohort_value_template("printed_ratio")
    reported_ratios_df = project(
        reported_df,
        *ACO_YEAR_KEY,
        "enrollment_type",
        printed_weight=as_double("risk_score_weight"),
        printed_ratio=as_double("uncapped_risk_ratio"),
    )
    return aggregate(
        union_by_name([recomputed_df, reported_ratios_df]),
        ACO_YEAR_KEY,
        **_RECOMPUTED_RISK_EXPRS,
        **expand_per_cohort(settlement_uncapped_risk_ratio=reported_ratio_expr),
        settlement_weighted_uncapped_risk_ratio=sum_over_cohorts(
            f"{cohort_value_template('printed_weight')} * {reported_ratio_expr}"
        ),
    )


def attach_settled_risk(
    quarterly_df: DataFrame, annual_risk_df: DataFrame
) -> DataFrame:
    """Join annual settlement risk to risk-adjusted quarters and compute the differences.

    Only uncapped ratios are compared: the settlement uses a different cap, so a difference
    between capped ratios would reflect the cap rather than the projection error.
    """
    return derive_columns(
        quarterly_df.join(annual_risk_df, list(ACO_YEAR_KEY), "left"),
        **expand_per_cohort(
            settlement_uncapped_risk_ratio_difference=(
                "settlement_uncapped_risk_ratio_{cohort} - risk_ratio_{cohort}"
            )
        ),
        settlement_weighted_uncapped_risk_ratio_difference=(
            "settlement_weighted_uncapped_risk_ratio - aggregate_risk_ratio"
        ),
    )
