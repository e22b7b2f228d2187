"""Staging jobs. Each returns one row per raw row; the ``stage_`` jobs also create temp views."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.staging.feeds import cast_payment_columns
from acoledger.plans.staging.views import create_temp_views
from acoledger.sources.raw import RawTables


def stage_workbook_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the twenty benchmark and expenditure sheets, with raw text and parsed numeric values."""
    return create_temp_views(Ledger.over(spark, source).raw, "workbook_cells")


def stage_settlement_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the five settlement sheets, whose numbers may contain thousands separators."""
    return create_temp_views(Ledger.over(spark, source).raw, "settlement_cells")


def stage_exclusions(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the monthly beneficiary exclusion lists, casting the file date."""
    return create_temp_views(Ledger.over(spark, source).raw, "beneficiary_exclusions")


def stage_mbi_xref(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the exclusion feed's crosswalk of reissued beneficiary IDs, casting its dates."""
    return create_temp_views(Ledger.over(spark, source).raw, "exclusion_mbi_xref")


def stage_quality_rosters(spark: SparkSession, source: Source) -> DataFrame:
    """Stage quality-measure rosters, keeping all source columns and casting the file date."""
    return create_temp_views(Ledger.over(spark, source).raw, "quality_rosters")


def stage_payment_files(spark: SparkSession, source: Source) -> DataFrame:
    """Non-claims payments delivered as ``non_claims_payments.csv``, unchanged."""
    csv_dir = Ledger.over(spark, source).raw.location
    return create_temp_views(RawTables(spark, csv_dir, "csv"), "non_claims_payments")


def type_payment_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the amounts and dates of non-claims payments; unparseable values become null."""
    return cast_payment_columns(
        Ledger.over(spark, source).raw.read("non_claims_payments")
    )
