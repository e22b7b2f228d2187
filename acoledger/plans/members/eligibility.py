"""Derive a fallback cohort from Medicare eligibility when no assignment list provides one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.parsing import to_number
from acoledger.functions.text import is_in, map_literal
from acoledger.operators.frames import derive_columns, project
from acoledger.operators.intervals import attach_covering_interval, build_timeline
from acoledger.operators.month_runs import pack_months, unpack_months
from acoledger.operators.ranking import ascending

# Medicare status codes, original entitlement codes, and the dual status codes that the
# program counts as dual eligibility.
STATUS_GROUPS = {
    "10": "aged",
    "11": "esrd",
    "20": "disabled",
    "21": "esrd",
    "31": "esrd",
}
ENTITLEMENT_GROUPS = {"1": "disabled", "2": "esrd", "3": "esrd"}
DUAL_CODES = ("01", "02", "04", "08")

_COVERAGE_KEY = ("person_id", "data_source")
_DATE_COLUMNS = ("enrollment_start_date", "enrollment_end_date")
_CODE_COLUMNS = (
    "medicare_status_code",
    "original_reason_entitlement_code",
    "dual_status_code",
)


def derive_eligibility_cohort(spans_df: DataFrame) -> DataFrame:
    """Add each span's cohort from its current status, else original entitlement, else aged.

    Some sources report the dual-eligible fraction of the year instead of a code; values from
    0.5 to 1 count as dual.
    """
    status_col, entitlement_col, dual_col = _CODE_COLUMNS
    is_dual = (
        f"{is_in(dual_col, DUAL_CODES)} OR {to_number(dual_col)} BETWEEN 0.5 AND 1"
    )
    entitlement_group = map_literal(entitlement_col, ENTITLEMENT_GROUPS, "aged")
    return derive_columns(
        spans_df,
        basis=f"coalesce({map_literal(status_col, STATUS_GROUPS)}, {entitlement_group})",
        enrollment_type=f"if(basis = 'aged', if({is_dual}, 'aged_dual', 'aged_non_dual'), basis)",
    ).drop("basis")


def attach_covering_span(
    runs_df: DataFrame, spans_df: DataFrame, span_columns: Sequence[str]
) -> DataFrame:
    """Add a ``covering`` struct to month runs with the governing span's ``span_columns``."""
    timeline_df = build_timeline(
        derive_eligibility_cohort(spans_df),
        _COVERAGE_KEY,
        _DATE_COLUMNS,
        ascending(*_CODE_COLUMNS),
        span_columns,
    )
    return attach_covering_interval(runs_df, timeline_df, _COVERAGE_KEY)


def eligibility_cohorts(member_months_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the governing span and its cohort for each covered person, source and month."""
    keys = (*_COVERAGE_KEY, "year_month")
    runs_df = attach_covering_span(
        pack_months(project(member_months_df, *keys)),
        spans_df,
        (*_DATE_COLUMNS, *_CODE_COLUMNS, "enrollment_type"),
    )
    return unpack_months(runs_df.filter("covering IS NOT NULL"), *keys, "covering.*")
