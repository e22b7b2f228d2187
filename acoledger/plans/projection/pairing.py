"""Select the workbooks and agreement terms used by each projection.

Cells are first aggregated to one row per workbook. Only those rows are repartitioned by ACO
and year, and every later window, aggregation and join in this module reuses that partitioning.
"""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double
from acoledger.operators.casting import cast_columns
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.ranking import descending, first_per_group, over
from acoledger.plans.keys import ACO_YEAR_KEY, DELIVERY_KEY, QUARTER_KEY
from acoledger.plans.staging.feeds import WORKBOOK_DELIVERY_TYPES
from acoledger.plans.workbooks.labels import (
    IS_ANNUAL,
    IS_HISTORICAL,
    IS_QUARTERLY,
    quarter_number_expr,
)

DEFAULT_AGREEMENT_YEAR = "PY1"
DEFAULT_MSR_TYPE = "Variable"

PAIRING_COLUMNS = (
    *QUARTER_KEY,
    "quarter_num",
    "benchmark_submission_id",
    "is_latest_benchmark_submission",
)
PROVENANCE_COLUMNS = (
    "quarterly_submission_id",
    "annual_expenditure_benchmark_year",
    "annual_expenditure_submission_id",
    "acpt_performance_year_label",
    "is_agreement_defaulted",
)
PATH_COLUMNS = ("benchmark_file_path", "quarterly_file_path", "annual_file_path")

# Sheet filters that classify a workbook as a quarterly report, benchmark or annual report.
_DELIVERY_KIND_FILTERS = {
    "quarterly": f"{IS_QUARTERLY} AND period IS NOT NULL",
    "benchmark": IS_HISTORICAL,
    "annual": IS_ANNUAL,
}


def _has_delivery_kind(kind: str) -> str:
    return f"getbit(kinds, {list(_DELIVERY_KIND_FILTERS).index(kind)}) = 1"


def workbook_register(raw_cells: DataFrame) -> DataFrame:
    """Return one row per workbook eligible for pairing, casting per workbook instead of per cell.

    Delivery kinds are aggregated into the ``kinds`` bitmask. Filters on it are not pushed below
    the aggregation, so the quarterly and benchmark branches share a single scan of the cells.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN {1 << bit}"
        for bit, condition in enumerate(_DELIVERY_KIND_FILTERS.values())
    )
    workbooks = aggregate(
        raw_cells.filter(
            " OR ".join(
                f"({condition})" for condition in _DELIVERY_KIND_FILTERS.values()
            )
        ),
        (*QUARTER_KEY, "benchmark_year", *DELIVERY_KEY),
        kinds=f"bit_or(CASE {when_clauses} END)",
    )
    return cast_columns(workbooks, WORKBOOK_DELIVERY_TYPES)


def latest_quarters(workbooks: DataFrame, agreements: DataFrame) -> DataFrame:
    """Return the latest report per quarter with the ACO's agreement terms, defaulted if missing."""
    reports = workbooks.filter(_has_delivery_kind("quarterly")).repartition(
        *ACO_YEAR_KEY
    )
    latest_reports = first_per_group(reports, QUARTER_KEY, descending(*DELIVERY_KEY))
    return project(
        latest_reports.join(
            derive_columns(agreements, has_agreement="true"), list(ACO_YEAR_KEY), "left"
        ),
        *QUARTER_KEY,
        "aco_track",
        quarter_num=quarter_number_expr(),
        quarterly_submission_id="submission_id",
        quarterly_file_path="file_path",
        msr_type=f"coalesce(msr_type, '{DEFAULT_MSR_TYPE}')",
        fixed_msr_rate=as_double("fixed_msr_rate"),
        acpt_performance_year_label=(
            f"coalesce(acpt_performance_year_label, '{DEFAULT_AGREEMENT_YEAR}')"
        ),
        is_agreement_defaulted="has_agreement IS NULL",
    )


def benchmark_deliveries(workbooks: DataFrame) -> DataFrame:
    """Return each benchmark delivery with the BY3 annual workbook from the same submission.

    If two workbooks share a submission ID, only the newer is used, so their values are never mixed.
    ``benchmark_recency`` ranks the deliveries within each ACO and year, latest first.
    """
    deliveries = aggregate(
        workbooks.filter(
            f"{_has_delivery_kind('benchmark')} OR {_has_delivery_kind('annual')}"
        ).repartition(*ACO_YEAR_KEY),
        (*ACO_YEAR_KEY, "submission_id"),
        benchmark=f"max(struct(file_date, file_path)) FILTER (WHERE {_has_delivery_kind('benchmark')})",
        annual=(
            "max(struct(benchmark_year, file_date, file_path)) "
            f"FILTER (WHERE {_has_delivery_kind('annual')} AND benchmark_year IS NOT NULL)"
        ),
    )
    recency_order = descending("benchmark.file_date", "submission_id")
    return project(
        deliveries.filter("benchmark IS NOT NULL"),
        *ACO_YEAR_KEY,
        benchmark_submission_id="submission_id",
        benchmark_recency=over("row_number()", ACO_YEAR_KEY, recency_order),
        benchmark_file_path="benchmark.file_path",
        annual_file_path="annual.file_path",
        annual_expenditure_benchmark_year="annual.benchmark_year",
        annual_expenditure_submission_id="if(annual IS NULL, NULL, submission_id)",
    )


def pair_deliveries(quarters: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join each quarter to every benchmark delivery for the same ACO and year."""
    pairings = quarters.join(deliveries, list(ACO_YEAR_KEY))
    return derive_columns(
        pairings, is_latest_benchmark_submission="benchmark_recency = 1"
    )
