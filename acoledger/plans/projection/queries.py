"""Projection jobs. Those that take ``output_dir`` publish their table; see ``Ledger.publish``."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.operators.frames import project
from acoledger.plans.keys import PAIRING_KEY, QUARTER_KEY
from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.projection import figures, savings, serving
from acoledger.plans.projection.pairing import (
    PAIRING_COLUMNS,
    PATH_COLUMNS,
    PROVENANCE_COLUMNS,
)


def benchmark_pairings(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each quarter's latest report with every benchmark delivery, including source paths."""
    pairings = Ledger.over(spark, source).pairings
    return project(pairings, *PAIRING_COLUMNS, *PROVENANCE_COLUMNS, *PATH_COLUMNS)


def benchmark_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten reported inputs to each cohort's projection, all from its pairing's files."""
    cohort_projections = Ledger.over(spark, source).cohort_projections
    return project(
        cohort_projections, *PAIRING_KEY, "enrollment_type", *figures.COHORT_INPUTS
    )


def minimum_savings_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return each quarter's minimum savings rate, from beneficiary count or the ACO's election."""
    ledger = Ledger.over(spark, source)
    quarters_with_year = ledger.latest_quarters.filter("performance_year IS NOT NULL")
    quarters = figures.attach_quarter_inputs(quarters_with_year, ledger.quarterly_cells)
    quarters_with_msr = savings.estimate_msr(quarters, ledger.lookups.msr_bands)
    return project(quarters_with_msr, *QUARTER_KEY, *savings.MSR_COLUMNS)


def projected_benchmark_by_type(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish projected and settled cohort benchmarks per quarter and benchmark delivery."""
    return Ledger.over(spark, source).publish("projected_benchmark_by_type", output_dir)


def projected_benchmark_by_type_current(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest delivery's annual and PMPM benchmark per quarter and cohort."""
    return Ledger.over(spark, source).publish(
        "projected_benchmark_by_type_current", output_dir
    )


def projected_savings(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish savings rate and status per quarter and benchmark delivery, with settled values."""
    return Ledger.over(spark, source).publish("projected_savings", output_dir)


def projected_savings_current(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish whether each ACO is projected to earn shared savings, one row per quarter."""
    return Ledger.over(spark, source).publish("projected_savings_current", output_dir)


def serving_projection_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the projection a single-ACO deployment would apply to all members in each year."""
    ledger = Ledger.over(spark, source)
    return serving.serving_projection_by_year(
        ledger.current_projections, ledger.member_months
    )
