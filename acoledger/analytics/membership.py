"""Membership reports: source coverage, assignment spells, yearly profiles and beneficiary counts."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import sum_money, safe_divide
from acoledger.functions.parsing import to_month_index
from acoledger.functions.text import first_match
from acoledger.operators.frames import (
    aggregate,
    aggregate_grains,
    derive_columns,
    project,
    union_by_name,
)
from acoledger.operators.month_runs import MONTH_COUNT, pack_months, unpack_months
from acoledger.operators.ranking import over
from acoledger.plans.keys import MEMBER_KEY
from acoledger.plans.members.identity import attach_person
from acoledger.plans.staging.feeds import cast_payment_columns
from acoledger.sources.tasks import estimate_shuffle_partitions

# 2^15 registers give a standard error of about 0.6 percent.
HLL_LG_CONFIG_K = 15


def compute_source_coverage(member_runs: DataFrame) -> DataFrame:
    """Compute each ACO-year's share of months by list status and by cohort, risk score and ID source.

    'off_year' months appear only on another year's assignment list, e.g. when their own is missing.
    """
    year_key = ("aco_id", "calendar_year")
    source_cols = (
        "enrollment_type_source",
        "risk_score_source",
        "mbi_crosswalk_source",
    )
    runs = derive_columns(
        member_runs,
        calendar_year="left(base_month, 4)",
        list_status=first_match(
            {"assigned": "is_assigned", "off_year": "is_listed"}, "unlisted"
        ),
    )
    counts = aggregate(
        runs,
        (*year_key, "list_status", *source_cols),
        member_month_count=f"sum({MONTH_COUNT})",
        person_count="count(DISTINCT person_id)",
    )
    return derive_columns(
        counts,
        share=safe_divide(
            "member_month_count", over("sum(member_month_count)", year_key)
        ),
    )


def build_assignment_spells(member_runs: DataFrame) -> DataFrame:
    """Group consecutive assigned months in the same cohort into spells, each with a start reason.

    Window partitions hold one row per month, so their size is bounded by the date range.
    """
    order_by = ["month_number"]
    # Set the partition count explicitly, or partitions would be coalesced based on their packed size.
    assigned = member_runs.filter("is_assigned").repartition(
        estimate_shuffle_partitions(member_runs), *MEMBER_KEY
    )
    months = derive_columns(
        unpack_months(
            assigned, *MEMBER_KEY, "year_month", "enrollment_type", "risk_score"
        ),
        month_number=to_month_index("year_month"),
    )
    previous_month = over("lag(month_number)", MEMBER_KEY, order_by)
    previous_cohort = over("lag(enrollment_type)", MEMBER_KEY, order_by)
    with_start_reason = derive_columns(
        months.filter("month_number IS NOT NULL"),
        reason=first_match(
            {
                "first": f"{previous_month} IS NULL",
                "return": f"{previous_month} < month_number - 1",
                "cohort_change": f"NOT {previous_cohort} <=> enrollment_type",
            }
        ),
    )
    agg_exprs = {
        "first_month": "min(year_month)",
        "last_month": "max(year_month)",
        "month_count": "count(*)",
        "enrollment_type": "max(enrollment_type)",
        "mean_risk_score": "avg(risk_score)",
        "start_reason": "max(reason)",
    }
    with_spell_id = derive_columns(
        with_start_reason, spell=over("count(reason)", MEMBER_KEY, order_by)
    )
    spells = aggregate(with_spell_id, (*MEMBER_KEY, "spell"), **agg_exprs)
    return project(spells, "aco_id", "person_id", "data_source", *agg_exprs)


def build_member_year_profile(
    member_months: DataFrame,
    payments: DataFrame,
    exclusions: DataFrame,
    rosters: DataFrame,
    person_directory: DataFrame,
) -> DataFrame:
    """Summarize claims, final non-claims payments, and exclusion and roster flags per person and year.

    The feeds are pre-aggregated to one row per ID and year before IDs are resolved to persons.
    """
    final_payments = cast_payment_columns(payments.filter("pymtfinal = 'Y'").distinct())
    feed_records = union_by_name(
        [
            project(
                final_payments,
                "amount_money",
                bene_mbi_id="mbi",
                year_nbr="left(CAST(pymtstdt AS STRING), 4)",
            ),
            project(
                exclusions,
                bene_mbi_id="mbi",
                year_nbr="performanceyear",
                excluded="true",
            ),
            project(
                rosters, "bene_mbi_id", year_nbr="left(period, 4)", rostered="true"
            ),
        ]
    )
    mbi_totals = aggregate(
        feed_records,
        ["bene_mbi_id", "year_nbr"],
        payments="count(amount_money)",
        payments_total="sum(amount_money)",
        excluded="bool_or(excluded)",
        rostered="bool_or(rostered)",
    )
    person_year_key = ("person_id", "year_nbr")
    paid_months = project(
        member_months, *person_year_key, "year_month", paid="medical_paid"
    )
    profiles = aggregate(
        union_by_name(
            [
                pack_months(paid_months, paid="sum(paid)"),
                attach_person(mbi_totals, person_directory, "inner"),
            ]
        ),
        person_year_key,
        covered_months=f"sum({MONTH_COUNT})",
        medical_paid=sum_money("paid"),
        payment_count="coalesce(sum(payments), 0)",
        non_claims_paid=sum_money("payments_total"),
        was_excluded="coalesce(bool_or(excluded), false)",
        on_quality_roster="coalesce(bool_or(rostered), false)",
    )
    return profiles.filter("covered_months IS NOT NULL")


def estimate_listed_beneficiaries(assignments: DataFrame) -> DataFrame:
    """Estimate distinct IDs on the assignment lists per ACO and year, with subtotals and a grand total.

    The lists are scanned once; the totals come from merging the HyperLogLog sketches.
    """
    group_key = ("aco_id", "calendar_year")
    hashed_ids = project(
        assignments.dropna(subset=["current_bene_mbi_id", "bene_member_month"]),
        "aco_id",
        calendar_year="left(bene_member_month, 4)",
        id_hash="xxhash64(current_bene_mbi_id)",
    )
    sketch_expr = f"hll_sketch_agg(id_hash, {HLL_LG_CONFIG_K})"
    sketches = aggregate(hashed_ids, group_key, listed="count(*)", ids=sketch_expr)
    agg_exprs = {
        "row_count": "sum(listed)",
        "approx_beneficiaries": "hll_sketch_estimate(hll_union_agg(ids))",
    }
    grains = {
        "aco_year": group_key,
        "aco": group_key[:1],
        "year": group_key[1:],
        "all": (),
    }
    return project(
        aggregate_grains(sketches, grains, **agg_exprs), "grain", *group_key, *agg_exprs
    )
