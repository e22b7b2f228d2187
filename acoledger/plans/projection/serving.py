"""Single-ACO mode, in which one projection applies to all members in a year."""

from pyspark.sql import DataFrame

from acoledger.functions.parsing import to_year
from acoledger.functions.text import first_match
from acoledger.operators.frames import aggregate, project
from acoledger.operators.ranking import first_per_group
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.projection.savings import LATEST_QUARTER_ORDER


def serving_projection_by_year(
    current_projections: DataFrame, member_months: DataFrame
) -> DataFrame:
    """Select one projection per year: the latest quarter, with ties broken by lowest ACO ID.

    The choice is arbitrary when a year has multiple ACOs, so ``severity`` is set to ``warn``.
    """
    candidate_struct = (
        "struct(-coalesce(quarter_num, 0) AS lateness, aco_id, period, benchmark_submission_id, "
        "mean_projected_updated_benchmark_pmpm AS rate)"
    )
    yearly_projections = aggregate(
        first_per_group(current_projections, ACO_YEAR_KEY, LATEST_QUARTER_ORDER),
        ["performance_year"],
        serving=f"min({candidate_struct})",
        aco_count="count(*)",
    )
    member_month_counts = project(
        aggregate(member_months, ["year_nbr"], months="count(*)"),
        "months",
        performance_year=to_year("year_nbr"),
    )
    return project(
        yearly_projections.join(member_month_counts, "performance_year", "left"),
        "performance_year",
        "serving.aco_id",
        "serving.period",
        "serving.benchmark_submission_id",
        "serving.rate AS flat_benchmark_pmpm",
        "aco_count",
        severity=first_match({"warn": "aco_count > 1"}),
        member_month_count="coalesce(months, 0)",
        flat_benchmark_total="member_month_count * flat_benchmark_pmpm",
    )
