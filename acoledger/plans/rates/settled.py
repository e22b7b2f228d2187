"""Add settlement columns to each member-month without modifying the projected columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import annual_to_pmpm, safe_divide
from acoledger.functions.cohorts import select_by_cohort, expand_per_cohort
from acoledger.operators.frames import project
from acoledger.operators.joins import join_lookup
from acoledger.operators.month_runs import (
    RUN_COLUMNS,
    attach_runs,
    deduplicate_months,
    left_join_by_month,
    pack_months,
)
from acoledger.operators.ranking import ascending, descending
from acoledger.plans.keys import ACO_PERSON_KEY, ACO_YEAR_KEY, PERSON_SALT
from acoledger.plans.members.identity import DIRECT, ROUTE_NAMES
from acoledger.plans.rates.projected import RATE_COLUMNS, member_rates
from acoledger.plans.settlement.population import COHORT_YEAR_KEYS

_SETTLED_ROW_ORDER = [
    *descending("is_direct"),
    *ascending("bene_mbi_id"),
    *descending("enroll_flag", "risk_score"),
]


def select_governing_settled_runs(settled_months: DataFrame) -> DataFrame:
    """Deduplicate settled rows per matched person and month into runs; prefer direct matches."""
    matched_months = project(
        settled_months.filter("person_id IS NOT NULL AND performance_year IS NOT NULL"),
        *COHORT_YEAR_KEYS,
        *("person_id", "year_month", "bene_mbi_id", "enroll_flag", "risk_score"),
        is_direct=f"mbi_crosswalk_source = '{ROUTE_NAMES[DIRECT]}'",
    )
    return deduplicate_months(
        pack_months(matched_months), ACO_PERSON_KEY, _SETTLED_ROW_ORDER
    )


def settled_runs(settled_months: DataFrame, risk_ratios: DataFrame) -> DataFrame:
    """Return each matched person's settled months as runs, with member and cohort risk ratios."""
    cohort_ratios = project(
        risk_ratios, *COHORT_YEAR_KEYS, "by3_cms_hcc_risk_score", "final_risk_ratio"
    )
    return project(
        join_lookup(
            select_governing_settled_runs(settled_months),
            cohort_ratios,
            COHORT_YEAR_KEYS,
            salt=PERSON_SALT,
        ),
        *ACO_PERSON_KEY,
        *RUN_COLUMNS,
        settlement_enrollment_type="enrollment_type",
        settlement_risk_score="risk_score",
        settlement_risk_ratio=safe_divide("risk_score", "by3_cms_hcc_risk_score"),
        settlement_final_risk_ratio="final_risk_ratio",
    )


def build_settled_rate_cards(settlements: DataFrame) -> DataFrame:
    """Return the settled PMPM rates, one row per ACO and year."""
    return project(
        settlements,
        *ACO_YEAR_KEY,
        has_settlement="true",
        settlement_submission_id="submission_id",
        settlement_flat_benchmark_pmpm=annual_to_pmpm("updated_benchmark"),
        **expand_per_cohort(settled_rate=annual_to_pmpm("updated_benchmark_{cohort}")),
    )


def _build_settled_view(
    member_months: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select settlement columns at the settled cohort, which may differ from the in-year cohort."""
    return project(
        member_months,
        *passthrough_columns,
        "has_settlement IS NOT NULL AS is_settled",
        "settlement_submission_id",
        "settlement_enrollment_type",
        "settlement_risk_score",
        "settlement_risk_ratio",
        "settlement_final_risk_ratio",
        "settlement_flat_benchmark_pmpm",
        settlement_enrollment_type_benchmark_pmpm=select_by_cohort(
            "settled_rate_{cohort}", "settlement_enrollment_type"
        ),
    )


def member_settlement(
    member_months: DataFrame,
    settled_runs: DataFrame,
    settled_rate_cards: DataFrame,
    current_projections: DataFrame,
) -> DataFrame:
    """Return each paid member-month's ID, ACO and year with its settled cohort, score and rates.

    A year is marked as settled only if it also has a current projection to compare against.
    """
    person_year_key = (*ACO_PERSON_KEY, "performance_year")
    paid_runs = left_join_by_month(
        pack_months(project(member_months, *person_year_key, "year_month")),
        settled_runs,
        ACO_PERSON_KEY,
    )
    cards_with_projection = settled_rate_cards.join(
        current_projections, list(ACO_YEAR_KEY), "left_semi"
    )
    runs_with_rates = join_lookup(
        paid_runs, cards_with_projection, ACO_YEAR_KEY, salt=PERSON_SALT
    )
    months_with_rates = attach_runs(member_months, runs_with_rates, person_year_key)
    return _build_settled_view(months_with_rates, ("member_month_id", *ACO_YEAR_KEY))


def member_month_benchmark(
    member_months: DataFrame,
    member_runs: DataFrame,
    rate_cards: DataFrame,
    settled_runs: DataFrame,
    settled_rate_cards: DataFrame,
) -> DataFrame:
    """Combine the projected and settlement columns for each paid member-month.

    The two sets of runs and of rate cards are joined first, so member-months are joined only once.
    """
    combined_runs = left_join_by_month(member_runs, settled_runs, ACO_PERSON_KEY)
    combined_rate_cards = rate_cards.join(
        settled_rate_cards, list(ACO_YEAR_KEY), "left"
    )
    return _build_settled_view(
        member_rates(member_months, combined_runs, combined_rate_cards), RATE_COLUMNS
    )
