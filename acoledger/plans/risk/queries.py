"""Risk adjustment jobs for quarters that are calculable from the latest benchmark delivery."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.operators.frames import project
from acoledger.plans.keys import QUARTER_KEY
from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.risk import caps, ratios
from acoledger.plans.settlement.beside import SETTLED_RISK_COLUMNS


def baseline_risk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each benchmark delivery's base-year scores, national means and BY3 calendar year."""
    return Ledger.over(spark, source).baseline_risk_scores


def cohort_risk_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort's risk ratio (mean member score / base-year score) and weight."""
    return ratios.cohort_risk_ratios(Ledger.over(spark, source).quarter_risk_ratios)


def risk_cap_single_factor(
    spark: SparkSession, source: Source, cap: float | None = None
) -> DataFrame:
    """Return the risk-adjusted benchmark with aggregate risk growth capped by a single factor."""
    quarters = Ledger.over(spark, source, cap).risk_adjusted_quarters
    return project(quarters, *QUARTER_KEY, *caps.SINGLE_FACTOR_COLUMNS)


def risk_cap_by_type(
    spark: SparkSession, source: Source, cap: float | None = None
) -> DataFrame:
    """Return the benchmark under CMS per-cohort clipping and the difference between cap methods."""
    quarters = Ledger.over(spark, source, cap).risk_adjusted_quarters
    return project(quarters, *QUARTER_KEY, *caps.BY_TYPE_COLUMNS)


def risk_growth_scenario(
    spark: SparkSession, source: Source, cap: float | None = None
) -> DataFrame:
    """Return the what-if cap that includes projected national risk score growth."""
    quarters = Ledger.over(spark, source, cap).risk_adjusted_quarters
    return project(quarters, *QUARTER_KEY, *caps.SCENARIO_COLUMNS)


def risk_beside_settlement(
    spark: SparkSession, source: Source, cap: float | None = None
) -> DataFrame:
    """Compare the recomputed and reported settlement risk ratios with each quarter's projection."""
    quarters = Ledger.over(spark, source, cap).quarters_beside_settlement
    return project(quarters, *QUARTER_KEY, *SETTLED_RISK_COLUMNS)


def benchmark_aco_quarter(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cap: float | None = None,
) -> DataFrame:
    """Publish savings, risk adjustment and settlement columns in one row per ACO and quarter."""
    return Ledger.over(spark, source, cap).publish("benchmark_aco_quarter", output_dir)
