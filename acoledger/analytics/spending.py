"""Member spending compared with benchmarks and risk scores."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, safe_divide, savings_rate
from acoledger.functions.parsing import to_month_index
from acoledger.operators.frames import (
    aggregate,
    aggregate_grains,
    derive_columns,
    project,
    union_by_name,
)
from acoledger.operators.ranking import top_per_group
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.rates.projected import VARIANCES

TOP_MEMBERS_LIMIT = 10

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_YEAR_COHORT_KEY = ("year_nbr", "enrollment_type")


def build_variance_rollup(member_rates: DataFrame) -> DataFrame:
    """Aggregate assigned members' spending and variances by cohort, with ACO and year subtotals.

    Member months are pre-aggregated per person so the exact distinct counts expand fewer rows.
    """
    cohort_key = ("performance_year", "aco_id", "enrollment_type")
    variance_sums = {name: f"sum({name})" for name in VARIANCES}
    person_totals = aggregate(
        member_rates.filter("is_assigned AND has_benchmark"),
        ("person_id", *cohort_key),
        months="count(*)",
        paid_months="count(medical_paid)",
        paid="sum(medical_paid)",
        **variance_sums,
    )
    agg_exprs = {
        "member_month_count": "sum(months)",
        "person_count": "count(DISTINCT person_id)",
        "medical_paid": "sum(paid)",
        "medical_pmpm": safe_divide("sum(paid)", "sum(paid_months)"),
        **variance_sums,
    }
    grains = {"cohort": cohort_key, "aco": cohort_key[:2], "year": cohort_key[:1]}
    return project(
        aggregate_grains(person_totals, grains, **agg_exprs),
        "grain",
        *cohort_key,
        *agg_exprs,
    )


def get_top_variance_members(
    member_rates: DataFrame, limit: int = TOP_MEMBERS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` members per ACO and year by spending over their capped benchmark."""
    agg_exprs = {
        "member_month_count": "count(*)",
        "medical_paid": "sum(medical_paid)",
        "benchmark_total": "sum(risk_adjusted_benchmark_pmpm_capped)",
        "variance_total": (
            f"{as_double('sum(medical_paid)')} - sum(risk_adjusted_benchmark_pmpm_capped)"
        ),
    }
    months_with_variance = member_rates.filter(
        "variance_to_risk_adjusted_capped IS NOT NULL"
    )
    person_totals = aggregate(
        months_with_variance, ("person_id", *ACO_YEAR_KEY), **agg_exprs
    )
    order_by = ["round(variance_total, 2) DESC", "person_id"]
    ranked = top_per_group(person_totals, ACO_YEAR_KEY, order_by, limit, "member_rank")
    return project(ranked, *ACO_YEAR_KEY, "member_rank", "person_id", *agg_exprs)


def compute_spend_percentiles(paid_months: DataFrame) -> DataFrame:
    """Compute approximate percentiles of assigned members' monthly spending, per year and cohort."""
    quantiles = ", ".join(f"{quantile}D" for quantile in PERCENTILES.values())
    percentiles_expr = (
        f"percentile_approx(medical_paid, array({quantiles}), {PERCENTILE_ACCURACY})"
    )
    row_filter = (
        "is_assigned AND enrollment_type IS NOT NULL AND medical_paid IS NOT NULL"
    )
    return aggregate(
        paid_months.filter(row_filter),
        _YEAR_COHORT_KEY,
        member_month_count="count(*)",
        **{
            name: f"{percentiles_expr}[{index}]"
            for index, name in enumerate(PERCENTILES)
        },
    )


def compute_risk_calibration(paid_months: DataFrame) -> DataFrame:
    """Fit a least-squares regression of spending on risk score, per year and cohort.

    Risk-adjusted rates assume that spending is proportional to the risk score, i.e.
    that the intercept is near zero.
    """
    observations = project(
        paid_months.dropna(subset=["medical_paid", "risk_score", "enrollment_type"]),
        *_YEAR_COHORT_KEY,
        "risk_score",
        paid=as_double("medical_paid"),
    )
    scores_vary = "min(risk_score) < max(risk_score)"
    spending_varies = "min(paid) < max(paid)"
    return aggregate(
        observations,
        _YEAR_COHORT_KEY,
        member_month_count="count(*)",
        mean_risk_score="avg(risk_score)",
        mean_medical_paid="avg(paid)",
        slope=f"if({scores_vary}, regr_slope(paid, risk_score), NULL)",
        intercept=f"if({scores_vary}, regr_intercept(paid, risk_score), NULL)",
        r_squared=f"if({scores_vary} AND {spending_varies}, regr_r2(paid, risk_score), NULL)",
    )


def build_quarter_scorecard(
    aco_quarters: DataFrame, member_months: DataFrame
) -> DataFrame:
    """Compare each quarter's year-to-date claims spending with payer figures, using the two fact tables.

    Each person is counted from their first quarter onward, which avoids shuffling amounts by person.
    """
    assigned_months = derive_columns(
        member_months.filter("is_assigned"),
        month=f"{to_month_index('year_month')} - performance_year * 12",
        rate="if(medical_paid IS NULL, NULL, risk_adjusted_benchmark_pmpm_capped)",
    )
    agg_exprs = {
        "months": "count(*)",
        "amounts": "count(medical_paid)",
        "paid": "sum(medical_paid)",
        "rates": "sum(rate)",
        "rated_paid": "sum(if(rate IS NULL, NULL, medical_paid))",
    }
    in_year_months = derive_columns(
        assigned_months.filter("month >= 1 AND month <= 12"),
        own_quarter="int(ceil(month / 3))",
    )
    quarter_key = (*ACO_YEAR_KEY, "own_quarter")
    first_quarters = aggregate(
        in_year_months.filter("person_id IS NOT NULL"),
        ("person_id", *ACO_YEAR_KEY),
        own_quarter="min(own_quarter)",
    )
    quarter_totals = union_by_name(
        [
            aggregate(in_year_months, quarter_key, **agg_exprs),
            aggregate(first_quarters, quarter_key, people="count(*)"),
        ]
    )
    ytd_totals = aggregate(
        derive_columns(quarter_totals, quarter_num="explode(sequence(own_quarter, 4))"),
        (*ACO_YEAR_KEY, "quarter_num"),
        **{name: f"sum({name})" for name in ("people", *agg_exprs)},
    )
    return project(
        aco_quarters.join(ytd_totals, [*ACO_YEAR_KEY, "quarter_num"], "left"),
        *(
            *ACO_YEAR_KEY,
            "period",
            "quarter_num",
            "is_current_projection",
            "risk_score_cap",
        ),
        *("risk_adjusted_benchmark_pmpm", "aco_expenditure_per_capita_pmpm"),
        *(
            "projected_savings_percentage",
            "savings_status",
            "settlement_savings_percentage",
        ),
        member_month_count="coalesce(months, 0)",
        person_count="coalesce(people, 0)",
        medical_paid="paid",
        claims_pmpm=safe_divide("paid", "amounts"),
        claims_to_reported_ratio=safe_divide(
            "claims_pmpm", "aco_expenditure_per_capita_pmpm"
        ),
        member_benchmark_total="rates",
        claims_savings_percentage=savings_rate("rates", "rated_paid"),
    )
