"""Entry points for the member jobs."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.members import assignment, eligibility, enrollment, identity


def resolve_person(spark: SparkSession, source: Source) -> DataFrame:
    """Return the person ID and crosswalk source for each listed beneficiary ID."""
    ledger = Ledger.over(spark, source)
    return identity.resolve_person(
        ledger.assignment_months, ledger.settlement_population, ledger.person_directory
    )


def assignment_packages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each assignment list's package year, report year and whether it is pinned."""
    return assignment.assignment_packages(Ledger.over(spark, source).assignment_months)


def best_assignment_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the governing assignment row and its risk score per ACO, person and month."""
    return assignment.best_assignment_rows(Ledger.over(spark, source).governing_runs)


def governing_list_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ACO-month's governing list with counts of enrollment and assignment mismatches."""
    ledger = Ledger.over(spark, source)
    assigned_df = ledger.governing_runs.filter("is_assigned")
    return enrollment.governing_list_gap(
        ledger.list_runs, ledger.person_directory, assigned_df
    )


def eligibility_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the governing eligibility span and its derived cohort for each covered month."""
    ledger = Ledger.over(spark, source)
    return eligibility.eligibility_cohorts(
        ledger.member_months, ledger.eligibility_spans
    )


def member_month_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish every member-month's assignment, cohort and risk score, with the source of each."""
    return Ledger.over(spark, source).publish("member_month_risk", output_dir)
