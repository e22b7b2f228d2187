"""Recompute the settlement risk table from the settlement population's risk scores."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, apply_cap, safe_divide
from acoledger.functions.cohorts import flag_to_cohort
from acoledger.functions.parsing import to_year
from acoledger.functions.text import literal
from acoledger.operators.frames import (
    aggregate,
    derive_columns,
    project,
    union_by_name,
    unpivot_rows,
)
from acoledger.operators.ranking import over
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.members.identity import CROSSWALK_SOURCE, attach_person
from acoledger.plans.settlement.fields import WEIGHTED_AVERAGE
from acoledger.sources.schemas import (
    DEMOGRAPHIC_SCORE_COLUMNS,
    MONTHLY_FLAG_COLUMNS,
    MONTHLY_SCORE_COLUMNS,
    MONTHS,
)

COHORT_YEAR_KEYS = (*ACO_YEAR_KEY, "enrollment_type")


def _get_latest_records(population_df: DataFrame) -> DataFrame:
    return project(
        population_df.filter("is_latest_delivery AND bene_mbi_id IS NOT NULL"),
        "* EXCEPT (performance_year)",
        performance_year=to_year("performance_year"),
    )


def _explode_eligible_months(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    months_df = unpivot_rows(
        records_df,
        (*ACO_YEAR_KEY, *extra_columns, *DEMOGRAPHIC_SCORE_COLUMNS),
        (
            {"month": f"'{month:02d}'", "enroll_flag": flag, "risk_score": score}
            for month, flag, score in zip(
                MONTHS, MONTHLY_FLAG_COLUMNS, MONTHLY_SCORE_COLUMNS
            )
        ),
    )
    when_clauses = " ".join(
        f"WHEN {flag} THEN {column}"
        for flag, column in enumerate(DEMOGRAPHIC_SCORE_COLUMNS, 1)
    )
    return project(
        months_df.filter("enroll_flag BETWEEN 1 AND 4"),
        *ACO_YEAR_KEY,
        *extra_columns,
        "concat(lpad(CAST(performance_year AS STRING), 4, '0'), month) AS year_month",
        "enroll_flag",
        f"{flag_to_cohort('enroll_flag')} AS enrollment_type",
        "risk_score",
        demographic_risk_score=f"CASE enroll_flag {when_clauses} END",
    )


def build_population_months(population_df: DataFrame) -> DataFrame:
    """Unpivot the latest delivery's annual records to eligible months, without person IDs."""
    return _explode_eligible_months(_get_latest_records(population_df))


def settlement_member_month_risk(
    population_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Return eligible months with person IDs, resolved once per record. Unmatched rows are kept."""
    records_df = derive_columns(
        attach_person(_get_latest_records(population_df), directory_df),
        mbi_crosswalk_source=CROSSWALK_SOURCE,
    )
    return _explode_eligible_months(
        records_df, "delivery_id", "bene_mbi_id", "person_id", "mbi_crosswalk_source"
    )


def compute_population_stats(
    months_df: DataFrame, base_metrics_df: DataFrame
) -> DataFrame:
    """Compute member months, mean scores and ratios to ``printed.extract_base_metrics`` per cohort.

    Only ACO-years with a population are returned, each with every cohort in the population or
    on the risk sheet. Unscored months count towards person years but not towards the means.
    """
    observed_df = aggregate(
        months_df,
        COHORT_YEAR_KEYS,
        eligible="count(*)",
        scored="count(risk_score)",
        hcc="avg(risk_score)",
        demographic="avg(demographic_risk_score)",
    )
    reported_df = project(
        base_metrics_df.filter(f"enrollment_type != '{WEIGHTED_AVERAGE}'"),
        *COHORT_YEAR_KEYS,
        eligible="if(is_on_risk_sheet, 0L, NULL)",
        scored="if(is_on_risk_sheet, 0L, NULL)",
        base_hcc=as_double("by3_cms_hcc_risk_score"),
        base_demographic=as_double("by3_demographic_risk_score"),
        benchmark=as_double("historical_benchmark"),
    )
    combined_df = union_by_name([observed_df, reported_df]).filter(
        "performance_year IS NOT NULL"
    )
    cohort_df = aggregate(
        combined_df.repartition(*ACO_YEAR_KEY),
        COHORT_YEAR_KEYS,
        eligible_member_months="max(eligible)",
        scored_member_months="max(scored)",
        person_years="max(eligible) / 12D",
        historical_benchmark="max(benchmark)",
        by3_cms_hcc_risk_score="max(base_hcc)",
        py_cms_hcc_risk_score="max(hcc)",
        uncapped_risk_ratio=safe_divide("max(hcc)", "max(base_hcc)"),
        by3_demographic_risk_score="max(base_demographic)",
        py_demographic_risk_score="max(demographic)",
        demographic_risk_ratio=safe_divide("max(demographic)", "max(base_demographic)"),
    )
    stats_df = derive_columns(
        cohort_df, population=over("sum(eligible_member_months)", ACO_YEAR_KEY)
    )
    return stats_df.filter(
        "population > 0 AND eligible_member_months IS NOT NULL"
    ).drop("population")


def _aco_year_sum_expr(expr: str, unless: str) -> str:
    """Build a window sum of ``expr`` per ACO-year; null if ``unless`` is true for any cohort."""
    return f"if({over(f'bool_or({unless})', ACO_YEAR_KEY)}, NULL, {over(f'sum({expr})', ACO_YEAR_KEY)})"


def _weighted_ratio_expr(ratio_column: str) -> str:
    is_missing = f"risk_score_weight > 0 AND {ratio_column} IS NULL"
    return _aco_year_sum_expr(f"risk_score_weight * {ratio_column}", unless=is_missing)


def cap_settlement_ratios(stats_df: DataFrame, cap: float) -> DataFrame:
    """Cap risk ratios when their aggregate exceeds the demographic aggregate by more than ``cap``.

    Cohorts are weighted by benchmark dollars. A missing value in a cohort with positive weight
    makes the ACO-year's result null; missing values in empty cohorts are ignored.
    """
    dollars_expr = "historical_benchmark * person_years"
    total_expr = _aco_year_sum_expr(
        dollars_expr, unless="person_years > 0 AND historical_benchmark IS NULL"
    )
    weighted_df = derive_columns(
        derive_columns(
            stats_df, risk_score_weight=safe_divide(dollars_expr, total_expr)
        ),
        aggregate_uncapped_risk_ratio=_weighted_ratio_expr("uncapped_risk_ratio"),
        aggregate_demographic_risk_ratio=_weighted_ratio_expr("demographic_risk_ratio"),
    )
    return derive_columns(
        weighted_df,
        aggregate_cap=f"aggregate_demographic_risk_ratio + {literal(cap)}",
        is_cap_binding="aggregate_uncapped_risk_ratio > aggregate_cap",
        final_risk_ratio=apply_cap(
            "uncapped_risk_ratio", "aggregate_cap", "is_cap_binding"
        ),
    )
