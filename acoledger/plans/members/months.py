"""Resolve each member-month's assignment status, cohort and risk score, with the source of each."""

from pyspark.sql import DataFrame

from acoledger.functions.cohorts import flag_to_cohort
from acoledger.functions.text import first_match
from acoledger.operators.frames import aggregate, project
from acoledger.operators.month_runs import (
    RUN_COLUMNS,
    attach_runs,
    left_join_by_month,
    pack_months,
    unpack_months,
)
from acoledger.plans.keys import ACO_PERSON_KEY, MEMBER_KEY, MEMBER_MONTH_KEY
from acoledger.plans.members.eligibility import attach_covering_span

FLAG_SOURCE = "assignment_list_enroll_flag"

# Cohort sources in priority order. The enrollment flag applies even when it comes from
# another year's list; the risk score and its score column apply only to assigned months.
COHORT_SOURCES = {
    FLAG_SOURCE: flag_to_cohort("enroll_flag"),
    "assignment_list_score_column": "if(is_assigned, score_column_type, NULL)",
    "eligibility_codes": "covering.enrollment_type",
}


def _if_assigned(*columns: str, **expressions: str) -> dict[str, str]:
    exprs_by_name = {**{column: column for column in columns}, **expressions}
    return {
        name: f"if(is_assigned, {expr}, NULL)" for name, expr in exprs_by_name.items()
    }


_RESOLVED_EXPRS = {
    **_if_assigned("alr_bene_mbi_id", "mbi_crosswalk_source"),
    "is_assigned": "coalesce(is_assigned, false)",
    **_if_assigned(
        is_new_enrollee="CASE new_enrollee WHEN 1 THEN true WHEN 0 THEN false END"
    ),
    **_if_assigned("assignment_type"),
    "enrollment_type": f"coalesce({', '.join(COHORT_SOURCES.values())})",
    "enrollment_type_source": first_match(
        {source: f"{cohort} IS NOT NULL" for source, cohort in COHORT_SOURCES.items()}
    ),
    **_if_assigned("risk_score", "risk_score_source", "hcc_version"),
    **_if_assigned(
        alr_delivery_performance_year="package_year", alr_report_year="report_year"
    ),
    **_if_assigned("alr_file_name", "alr_file_date"),
}


def build_member_spine(member_months_df: DataFrame) -> DataFrame:
    """Pack months into runs per ACO, person and source, deduplicating across health plans."""
    return pack_months(project(member_months_df, *MEMBER_MONTH_KEY))


def build_dated_spine(member_months_df: DataFrame) -> DataFrame:
    """Build the member spine with each run's distinct ``performance_years``.

    A run almost always has one, but a row's performance year is not guaranteed to match its month.
    """
    yearly_runs_df = pack_months(
        project(member_months_df, *MEMBER_MONTH_KEY, "performance_year")
    )
    return aggregate(
        yearly_runs_df,
        (*MEMBER_KEY, "base_month"),
        months="bit_or(months)",
        performance_years="collect_list(struct(performance_year))",
    )


def covered_spine(member_months_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Split the runs from ``build_dated_spine`` by eligibility span and add each span's cohort."""
    return attach_covering_span(
        build_dated_spine(member_months_df), spans_df, ["enrollment_type"]
    )


def resolve_member_runs(
    covered_spine_df: DataFrame, governing_runs_df: DataFrame
) -> DataFrame:
    """Resolve assignment status, cohort and risk score for every month in the covered spine.

    No months are dropped and no cohort or score is imputed. ``is_listed`` is true when any list
    covers the months, whether or not it assigns them.
    """
    joined_df = left_join_by_month(covered_spine_df, governing_runs_df, ACO_PERSON_KEY)
    spine_columns = (*MEMBER_KEY, *RUN_COLUMNS, "performance_years")
    return project(
        joined_df,
        *spine_columns,
        **_RESOLVED_EXPRS,
        is_listed="is_assigned IS NOT NULL",
    )


def member_month_risk(member_runs_df: DataFrame) -> DataFrame:
    """Unpack resolved runs into one row per ACO, person, source and month."""
    return unpack_months(
        member_runs_df,
        "aco_id",
        "person_id",
        "data_source",
        "year_month",
        *_RESOLVED_EXPRS,
    )


def attach_member_risk(
    member_months_df: DataFrame, member_runs_df: DataFrame
) -> DataFrame:
    """Join each paid member-month to its resolved run."""
    return attach_runs(
        member_months_df, member_runs_df.drop("performance_years"), MEMBER_KEY
    )
