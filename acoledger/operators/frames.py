"""Projection, aggregation and reshaping helpers built on named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def derive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add new columns. An expression may reference columns defined before it."""
    return project(df, "*", **expressions)


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys``, which may be aliased expressions, and compute any ``measures``."""
    if not measures:
        return project(df, *keys).distinct()
    return df.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def aggregate_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], /, **measures: str
) -> DataFrame:
    """Aggregate at several grains using grouping sets, labelling each row in ``grain``."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    when_clauses = " ".join(
        f"WHEN {sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain)} "
        f"THEN '{name}'"
        for name, grain in grains.items()
    )
    agg_exprs = _alias_expressions(
        {"grain": f"CASE grouping_id() {when_clauses} END", **measures}
    )
    grouping_sets = [list(grain) for grain in grains.values()]
    return df.groupingSets(grouping_sets, *keys).agg(*map(F.expr, agg_exprs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_rows(
    df: DataFrame, id_columns: Sequence[str], row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per entry of ``row_specs``, in a single scan."""
    structs = ", ".join(
        f"struct({', '.join(_alias_expressions(spec))})" for spec in row_specs
    )
    return project(df, *id_columns, f"inline(array({structs}))")
