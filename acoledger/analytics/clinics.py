"""Clinic-level spending compared with the benchmark of each clinic's attributed members."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import safe_divide
from acoledger.functions.parsing import is_full_match
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.ranking import descending, first_per_group, rank_within_group
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.members.identity import attach_person
from acoledger.sources.scratch import materialize

# Roster quality measures: diabetes, breast cancer screening, depression, hypertension.
QUALITY_MEASURES = ("dm", "bcs", "dep", "htn")
_PERSON_YEAR_KEY = ("person_id", *ACO_YEAR_KEY)


def attribute_members_to_clinics(
    rosters: DataFrame, person_directory: DataFrame
) -> DataFrame:
    """Return ``clinic_id`` and quality measure flags from the latest roster per ACO, person and year.

    The ACO ID is only available in the roster's file name, between the first two dots.
    """
    parsed_rosters = project(
        rosters.filter(is_full_match("period", "[0-9]{4}Q[1-4]")),
        "bene_mbi_id",
        "period",
        aco_id="if(size(split(file_name, '[.]')) > 2, split(file_name, '[.]')[1], NULL)",
        performance_year="try_cast(left(period, 4) AS INT)",
        clinic_id="nullif(top_clinic_id, '')",
        **{measure: f"{measure}_filter <=> '1'" for measure in QUALITY_MEASURES},
    )
    person_periods = aggregate(
        attach_person(parsed_rosters, person_directory, "inner"),
        (*_PERSON_YEAR_KEY, "period"),
        clinic_id="max(clinic_id)",
        **{measure: f"bool_or({measure})" for measure in QUALITY_MEASURES},
    )
    return first_per_group(person_periods, _PERSON_YEAR_KEY, descending("period")).drop(
        "period"
    )


def build_clinic_scorecard(
    member_rates: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Rank clinics by the ratio of assigned members' spending to their capped benchmark.

    Members without a clinic are grouped into one unranked row. Member months are pre-aggregated
    per person before the roster join, so person counts do not need a distinct aggregation.
    """
    rate_col = "risk_adjusted_benchmark_pmpm_capped"
    non_null_filter = (
        f"FILTER (WHERE medical_paid IS NOT NULL AND {rate_col} IS NOT NULL)"
    )
    person_totals = aggregate(
        member_rates.filter("is_assigned AND has_benchmark"),
        _PERSON_YEAR_KEY,
        months="count(*)",
        paid=f"sum(medical_paid) {non_null_filter}",
        rates=f"sum({rate_col}) {non_null_filter}",
    )
    clinic_totals = aggregate(
        person_totals.join(attribution, list(_PERSON_YEAR_KEY), "left"),
        (*ACO_YEAR_KEY, "clinic_id"),
        member_month_count="sum(months)",
        person_count="count(*)",
        **{
            f"{measure}_persons": f"count_if({measure})" for measure in QUALITY_MEASURES
        },
        medical_paid="sum(paid)",
        benchmark_total="sum(rates)",
        spend_ratio=safe_divide("sum(paid)", "sum(rates)"),
    )
    rank_input = derive_columns(
        clinic_totals, ranked_ratio="if(clinic_id IS NULL, NULL, spend_ratio)"
    )
    ranked = rank_within_group(
        materialize(rank_input, "clinics"), ACO_YEAR_KEY, "ranked_ratio"
    )
    return project(ranked, *clinic_totals.columns, spend_rank="rank")
