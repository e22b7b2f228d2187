"""Reconciliation of settlement results with in-year projections and assignment lists."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, safe_divide, savings_rate
from acoledger.functions.cohorts import (
    get_cohort_columns,
    flag_to_cohort,
    cohort_value_template,
    expand_per_cohort,
    sum_over_cohorts,
)
from acoledger.functions.parsing import to_year
from acoledger.functions.text import literal
from acoledger.operators.frames import aggregate, project, union_by_name, unpivot_rows
from acoledger.operators.joins import join_lookup
from acoledger.operators.month_runs import MONTH_COUNT, RUN_COLUMNS, left_join_by_month
from acoledger.plans.keys import ACO_PERSON_KEY, ACO_YEAR_KEY, PERSON_SALT, QUARTER_KEY

# Factors in each cohort's benchmark term, mapped to (projected expression, settled column).
_BENCHMARK_FACTORS = {
    "history": ("historical_benchmark_expenditure", "historical_benchmark"),
    "risk": ("1D", "capped_risk_ratio"),
    "update_factor": ("three_way_blended_update_factor", "three_way_update_factor"),
    "cohort_mix": ("enrollment_proportion", "updated_benchmark_beneficiary_proportion"),
}


def _benchmark_expr(num_settled_factors: int) -> str:
    """Build the benchmark expression using settled values for the first ``num_settled_factors`` factors."""
    factors = (
        as_double(f"{settled_col if index < num_settled_factors else name}_{{cohort}}")
        for index, (name, (_, settled_col)) in enumerate(_BENCHMARK_FACTORS.items())
    )
    return sum_over_cohorts(" * ".join(factors))


def build_savings_bridge(
    quarter_projections: DataFrame,
    cohort_projections: DataFrame,
    settlements: DataFrame,
) -> DataFrame:
    """Build a seven-step bridge from each settled quarter's projected savings rate to the settled rate.

    Each step replaces one more input with its settled value; ``effect`` is the resulting rate change.
    """
    projected_aggs = expand_per_cohort(
        **{
            name: cohort_value_template(expr)
            for name, (expr, _) in _BENCHMARK_FACTORS.items()
        }
    )
    settled_cols = get_cohort_columns(
        *(column for _, column in _BENCHMARK_FACTORS.values())
    )
    joined = (
        project(quarter_projections, *QUARTER_KEY, "aco_expenditure_per_capita")
        .join(
            aggregate(cohort_projections, QUARTER_KEY, **projected_aggs),
            list(QUARTER_KEY),
            "left",
        )
        .join(
            project(
                settlements,
                *ACO_YEAR_KEY,
                *settled_cols,
                "updated_benchmark",
                "per_capita_expenditure",
            ),
            list(ACO_YEAR_KEY),
        )
    )
    settled_expenditure = as_double("per_capita_expenditure")
    steps = {
        **{
            name: (_benchmark_expr(step_number), "aco_expenditure_per_capita")
            for step_number, name in enumerate(("projected", *_BENCHMARK_FACTORS))
        },
        "spending": (_benchmark_expr(len(_BENCHMARK_FACTORS)), settled_expenditure),
        "residual": (as_double("updated_benchmark"), settled_expenditure),
    }
    rate_exprs = [savings_rate(*step_inputs) for step_inputs in steps.values()]
    step_rows = (
        {
            "step_number": str(step_number),
            "step_name": literal(name),
            "benchmark_per_capita": benchmark,
            "expenditure_per_capita": expenditure,
            "savings_percentage": rate_exprs[step_number],
            "effect": f"round({rate_exprs[step_number]} - {rate_exprs[step_number - 1] if step_number else 'NULL'}, 8)",
        }
        for step_number, (name, (benchmark, expenditure)) in enumerate(steps.items())
    )
    return unpivot_rows(joined, QUARTER_KEY, step_rows)


def compute_population_shift(
    listed_runs: DataFrame, settled_runs: DataFrame, settled_months: DataFrame
) -> DataFrame:
    """Count person-months in settled years by assignment list cohort and settlement cohort.

    ``listed_runs`` and ``settled_runs`` are governing month runs. ``settled_months`` is only used
    to find the ACO-years with a settled population, whether or not its members are known persons.
    """
    assigned = project(
        listed_runs.filter("is_assigned AND substr(base_month, 5) = '01'"),
        *ACO_PERSON_KEY,
        *RUN_COLUMNS,
        performance_year=to_year("left(base_month, 4)"),
        listed_as=f"coalesce({flag_to_cohort('enroll_flag')}, 'untyped')",
        listed_score="risk_score",
    )
    settled_years = aggregate(
        settled_months.filter("performance_year IS NOT NULL"), ACO_YEAR_KEY
    )
    listed_population = join_lookup(
        assigned, settled_years, ACO_YEAR_KEY, "left_semi", PERSON_SALT
    )
    person_year_key = (*ACO_PERSON_KEY, "performance_year")
    settled_population = project(
        settled_runs,
        *person_year_key,
        *RUN_COLUMNS,
        settled_as="enrollment_type",
        settled_score="risk_score",
    )
    month_spine = aggregate(
        union_by_name([listed_population, settled_population]),
        (*person_year_key, "base_month"),
        months="bit_or(months)",
    )

    def weighted_sum(value_expr: str, non_null_col: str) -> str:
        return f"sum({value_expr} * {MONTH_COUNT}) FILTER (WHERE {non_null_col} IS NOT NULL)"

    def weighted_mean(score_col: str) -> str:
        return safe_divide(
            weighted_sum(score_col, score_col), weighted_sum("1", score_col)
        )

    return aggregate(
        left_join_by_month(
            left_join_by_month(month_spine, listed_population, person_year_key),
            settled_population,
            person_year_key,
        ),
        (
            *ACO_YEAR_KEY,
            "coalesce(listed_as, 'absent') AS listed_type",
            "coalesce(settled_as, 'absent') AS settled_type",
        ),
        person_month_count=f"sum({MONTH_COUNT})",
        person_count="count(DISTINCT person_id)",
        listed_mean_risk_score=weighted_mean("listed_score"),
        settled_mean_risk_score=weighted_mean("settled_score"),
        score_ratio=safe_divide(
            weighted_sum("settled_score", "listed_score"),
            weighted_sum("listed_score", "settled_score"),
        ),
    )
