"""Staging specifications for the raw feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from acoledger.functions.parsing import ISO_DATE
from acoledger.functions.text import is_in, map_literal
from acoledger.operators.casting import CastSpec, cast_columns, build_cast_expressions
from acoledger.operators.frames import project
from acoledger.sources.schemas import (
    PASSTHROUGH_FEEDS,
    QUALITY_FEEDS,
    SETTLEMENT_SHEETS,
    WORKBOOK_SHEETS,
)

# Composite key that identifies a cell within a sheet.
CELL_KEY_COLUMNS = ("file_path", "row_num", "column_group_label", "column_label")


@dataclass(frozen=True)
class StagingSpec:
    """Staging rules for one feed. Call it to stage a DataFrame; SQL views use ``select_list``.

    ``sheets`` lists the worksheets that share a cell table. With ``table_codes``, only those
    sheets are kept and their code replaces their name. ``last`` is a column to move to the end.
    """

    types: Mapping[str, CastSpec] = field(default_factory=dict)
    sheets: Sequence[str] = ()
    table_codes: Mapping[str, str] | None = None
    last: str | None = None

    def select_list(self, columns: Sequence[str]) -> list[str]:
        ordered_columns = sorted(
            columns, key=lambda column: column.lower() == self.last
        )
        cast_exprs = build_cast_expressions(ordered_columns, self.types)
        if self.table_codes is None:
            return cast_exprs
        table_code_expr = f"{map_literal('sheet', self.table_codes)} AS table_code"
        return [
            table_code_expr if expr.lower() == "`sheet`" else expr
            for expr in cast_exprs
        ]

    def __call__(self, raw: DataFrame) -> DataFrame:
        filtered_df = (
            raw.filter(is_in("sheet", self.table_codes)) if self.table_codes else raw
        )
        return filtered_df.selectExpr(*self.select_list(raw.columns))


_FILE_DATE_TYPES = {"file_date": CastSpec(ISO_DATE)}
DELIVERY_TYPES = {**_FILE_DATE_TYPES, "performance_year": CastSpec("year")}
WORKBOOK_DELIVERY_TYPES = {**DELIVERY_TYPES, "benchmark_year": CastSpec("year")}
WORKBOOK_VALUE_TYPES = {"value_numeric": CastSpec("number", "value_text")}

stage_workbook_cells = StagingSpec(
    {**WORKBOOK_DELIVERY_TYPES, **WORKBOOK_VALUE_TYPES},
    sheets=WORKBOOK_SHEETS,
)
stage_settlement_cells = StagingSpec(
    {**DELIVERY_TYPES, "value_numeric": CastSpec("grouped_number", "value_text")},
    sheets=tuple(SETTLEMENT_SHEETS),
    table_codes=SETTLEMENT_SHEETS,
)
stage_exclusions = StagingSpec(_FILE_DATE_TYPES)
stage_mbi_xref = StagingSpec(
    {
        **_FILE_DATE_TYPES,
        "previous_identifier_effective_date": CastSpec("YYYYMMDD"),
        "previous_identifier_obsolete_date": CastSpec("YYYYMMDD"),
    }
)
stage_quality_measures = StagingSpec(_FILE_DATE_TYPES, last="file_date")
stage_passthrough = StagingSpec()

STAGING_SPECS = {
    "workbook_cells": stage_workbook_cells,
    "settlement_cells": stage_settlement_cells,
    "beneficiary_exclusions": stage_exclusions,
    "exclusion_mbi_xref": stage_mbi_xref,
    **dict.fromkeys(QUALITY_FEEDS, stage_quality_measures),
    **dict.fromkeys(("non_claims_payments", *PASSTHROUGH_FEEDS), stage_passthrough),
}

PAYMENT_TYPES = {
    "amount_plain": CastSpec("number", "payamt"),
    "amount": CastSpec("grouped_number", "payamt"),
    "amount_money": CastSpec("money", "payamt"),
    "dob": CastSpec("YYYYMMDD"),
    "pymtstdt": CastSpec("MM/DD/YYYY"),
    "pymtenddt": CastSpec("MM/DD/YYYY"),
    "pymtdt": CastSpec("YYYY-MM-DD HH:MM:SS"),
    **_FILE_DATE_TYPES,
}


def cast_payment_columns(payments_df: DataFrame) -> DataFrame:
    """Cast the amounts and dates of non-claims payments, which staging leaves as strings."""
    typed_df = cast_columns(payments_df, PAYMENT_TYPES)
    return project(typed_df, "mbi", "progid", "pymtfinal", "file_path", *PAYMENT_TYPES)
