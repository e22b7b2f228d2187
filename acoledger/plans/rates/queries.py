"""Jobs that return exactly one row per paid member-month."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.ledger import Ledger, Source


def member_month_benchmark(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cap: float | None = None,
) -> DataFrame:
    """Publish member-month spending against four benchmark rates, with settlement columns."""
    return Ledger.over(spark, source, cap).publish("member_month_benchmark", output_dir)


def member_month_settlement(
    spark: SparkSession, source: Source, cap: float | None = None
) -> DataFrame:
    """Return only the settled cohort, risk score, risk ratios and PMPM rates per member-month."""
    return Ledger.over(spark, source, cap).member_settlement.drop(*ACO_YEAR_KEY)
