"""Helpers that build audit findings from SQL conditions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from acoledger.functions.text import first_match, literal, is_in
from acoledger.operators.frames import derive_columns, project, union_by_name

ERROR, WARN = "error", "warn"


def find_failures(
    df: DataFrame, columns: Sequence[str], *checks: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and failed check, with the failure name in ``failure``.

    Each check maps failure names to conditions and reports the first condition that is true.
    """
    failure_exprs = ", ".join(first_match(check) for check in checks)
    exploded_df = project(df, *columns, failure=f"explode(array({failure_exprs}))")
    return exploded_df.filter("failure IS NOT NULL")


def union_with_severity(
    dfs: Iterable[DataFrame], columns: Sequence[str], warnings: Sequence[str] = ()
) -> DataFrame:
    """Union findings and select ``columns`` plus a ``severity`` column.

    The severity is 'warn' for failures listed in ``warnings`` and 'error' otherwise.
    """
    severity = literal(ERROR)
    if warnings:
        severity = first_match({WARN: is_in("failure", warnings)}, ERROR)
    return project(union_by_name(dfs), *columns, severity=severity)


def flag_rows(
    df: DataFrame, condition: str = "true", severity: str = ERROR
) -> DataFrame:
    """Add a ``severity`` column that is set where ``condition`` is true and null elsewhere."""
    return derive_columns(df, severity=first_match({severity: condition}))
