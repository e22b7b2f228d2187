"""Cast a table's string columns according to a per-column specification."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from acoledger.functions import parsing

PARSERS = {
    "number": parsing.to_number,
    "grouped_number": parsing.to_grouped_number,
    "money": parsing.to_money,
    "double": parsing.to_double,
    "year": parsing.to_year,
    **{
        date_format: partial(parsing.to_date, layout=date_format)
        for date_format in parsing.DATE_FORMATS
    },
}


class CastSpec(NamedTuple):
    """How to parse a column: a key of ``PARSERS`` and, for a derived column, its source column."""

    kind: str
    source: str | None = None


def build_cast_expressions(
    columns: Sequence[str], specs: Mapping[str, CastSpec]
) -> list[str]:
    """Build the select expressions that ``cast_columns`` applies to a table with ``columns``."""
    available_columns = {column.lower() for column in columns}
    for name, spec in specs.items():
        if spec.kind not in PARSERS:
            raise ValueError(
                f"{name}: unknown kind {spec.kind!r}; use one of {list(PARSERS)}"
            )
        if (spec.source or name) not in available_columns:
            raise ValueError(f"{name}: the table has no column {spec.source or name!r}")

    select_list = []
    for column in columns:
        quoted = "`" + column.replace("`", "``") + "`"
        if column.lower() not in specs:
            select_list.append(quoted)
        select_list.extend(
            f"{PARSERS[spec.kind](quoted)} AS `{name}`"
            for name, spec in specs.items()
            if (spec.source or name) == column.lower()
        )
    return select_list


def cast_columns(df: DataFrame, specs: Mapping[str, CastSpec]) -> DataFrame:
    """Cast the columns in ``specs``, which is keyed by lowercase name; invalid values become null.

    A cast column keeps its position, a derived column follows its source, and the rest are unchanged.
    """
    return df.selectExpr(*build_cast_expressions(df.columns, specs))
