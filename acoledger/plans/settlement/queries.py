"""Settlement jobs. Those that take ``output_dir`` publish their table; see ``Ledger.publish``."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.settlement import cells, printed
from acoledger.plans.settlement.fields import FIELD_COLUMNS


def settlement_values(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return all settlement cells with address and rank. Only the written table has field columns."""
    values_df = Ledger.over(spark, source).publish("settlement_values", output_dir)
    return values_df.drop(*FIELD_COLUMNS)


def settlement_field_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mapped cells of all settlement submissions, with their field columns."""
    return cells.filter_mapped_cells(Ledger.over(spark, source).settlement_values)


def settlement_outcome(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the settled benchmark, savings, losses and payment: 91 metrics per ACO and year."""
    return Ledger.over(spark, source).publish("settlement_outcome", output_dir)


def settlement_savings_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the savings and losses sheet, pivoted to one row per ACO and year."""
    return printed.pivot_sheets(
        Ledger.over(spark, source).settlement_values, ["3"], ACO_YEAR_KEY
    )


def settlement_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the reported risk table per cohort, including its weighted-average row."""
    return Ledger.over(spark, source).publish("settlement_risk", output_dir)


def settlement_historical_benchmark(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the historical benchmark per cohort, as restated in the settlement."""
    return Ledger.over(spark, source).publish(
        "settlement_historical_benchmark", output_dir
    )


def settlement_renormalization(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the national mean scores used for renormalization, per cohort and year."""
    return Ledger.over(spark, source).publish("settlement_renormalization", output_dir)


def settlement_member_month_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the settlement population's eligible member months, with cohort and risk scores."""
    return Ledger.over(spark, source).publish(
        "settlement_member_month_risk", output_dir
    )


def settlement_population_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return member months, mean scores and ratios to the reported base scores per cohort."""
    return Ledger.over(spark, source).settlement_population_stats


def settlement_risk_ratio(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cap: float | None = None,
) -> DataFrame:
    """Recompute the risk table from member data: weights, aggregate ratios, cap and final ratios."""
    return Ledger.over(spark, source, cap).publish("settlement_risk_ratio", output_dir)
