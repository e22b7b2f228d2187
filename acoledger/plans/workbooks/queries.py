"""Jobs that each publish and return one workbook table. See ``Ledger.publish``."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.plans.ledger import Ledger, Source


def benchmark_historical(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish all historical benchmark derivation cells with their cohort and delivery rank."""
    return Ledger.over(spark, source).publish("benchmark_historical", output_dir)


def benchmark_acpt(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the prospective trend (ACPT) by cohort and agreement year for every delivery."""
    return Ledger.over(spark, source).publish("benchmark_acpt", output_dir)


def benchmark_trend(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the benchmark trend factors as an audit trail."""
    return Ledger.over(spark, source).publish("benchmark_trend", output_dir)


def benchmark_risk_scores(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish ACO and national mean risk scores per workbook, cohort and benchmark year."""
    return Ledger.over(spark, source).publish("benchmark_risk_scores", output_dir)


def expenditures_annual(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish benchmark year expenditure cells, labelled BY1 to BY3 within each delivery."""
    return Ledger.over(spark, source).publish("expenditures_annual", output_dir)


def expenditures_quarterly(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish quarterly expenditure cells by metric, comparison column and cohort."""
    return Ledger.over(spark, source).publish("expenditures_quarterly", output_dir)


def expenditures_regional(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish regional expenditures and blend weights, flagging each workbook's latest quarter."""
    return Ledger.over(spark, source).publish("expenditures_regional", output_dir)
