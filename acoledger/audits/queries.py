"""Audit jobs that run on a folder of raw tables. Each job builds only the tables it checks."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.audits import (
    gate,
)
from acoledger.audits.suite import run_checks
from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.published import create_published_ledger
from acoledger.sources.scratch import new_scratch_path


def audit_gated_release(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Release the savings and member facts of ACO-years that pass the audits; quarantine the rest.

    Without ``output_dir``, the release is written to scratch space that lasts for the
    lifetime of the application.
    """
    if output_dir is None:
        output_dir = new_scratch_path(spark, "release")
    return gate.build_release_report(
        gate.publish_release(Ledger.over(spark, source), output_dir)
    )
