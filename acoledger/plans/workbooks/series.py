"""Helpers for workbook series. A series is all delivered versions of one sheet of one report."""

from pyspark.sql import DataFrame

from acoledger.operators.casting import cast_columns
from acoledger.operators.frames import aggregate, derive_columns
from acoledger.plans.keys import ACO_YEAR_KEY, DELIVERY_KEY
from acoledger.plans.staging.feeds import DELIVERY_TYPES
from acoledger.plans.workbooks.labels import IS_IN_SETTLEMENT_BUNDLE

SERIES_KEYS = (*ACO_YEAR_KEY, "sheet", "series_period")


def add_series_keys(cells: DataFrame) -> DataFrame:
    """Add ``series_period`` and filter out settlement bundle cells.

    It is null for benchmark sheets, whose period is only a delivery stamp.
    """
    return derive_columns(
        cells.filter(f"NOT {IS_IN_SETTLEMENT_BUNDLE}"),
        series_period="if(startswith(sheet, 'bnmrk'), NULL, period)",
    )


def get_series_workbooks(raw_cells: DataFrame) -> DataFrame:
    """Return the workbooks in each series, casting after aggregation to avoid per-cell casts."""
    sheets = aggregate(add_series_keys(raw_cells), (*SERIES_KEYS, *DELIVERY_KEY))
    return cast_columns(sheets, DELIVERY_TYPES)


def get_latest_deliveries(workbooks: DataFrame) -> DataFrame:
    """Return the latest workbook and workbook count per series. Duplicate rows have no effect."""
    latest_expr = f"max(struct({', '.join(DELIVERY_KEY)}))"
    return aggregate(
        workbooks,
        SERIES_KEYS,
        **{column: f"{latest_expr}.{column}" for column in DELIVERY_KEY},
        workbook_count="count(DISTINCT file_path)",
    )
