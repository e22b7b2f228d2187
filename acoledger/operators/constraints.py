"""Declarative table constraints, with helpers to find and count the rows that violate them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from acoledger.functions.text import Scalar, literal, is_in
from acoledger.operators.frames import aggregate, union_by_name, unpivot_rows
from acoledger.operators.tallies import repeated, tally


class RowRule(NamedTuple):
    """A row-level constraint; ``broken`` is the SQL predicate that matches violating rows."""

    kind: str
    subject: str
    broken: str
    severity: str = "error"


class UniqueKey(NamedTuple):
    """A uniqueness constraint on ``columns`` for the rows matching ``where``. Nulls compare equal."""

    columns: tuple[str, ...]
    where: str = "true"
    severity: str = "error"


Constraint = RowRule | UniqueKey


def require_not_null(*columns: str) -> list[RowRule]:
    """Build a not-null rule for each column."""
    return [RowRule("not_null", column, f"{column} IS NULL") for column in columns]


def require_accepted_values(column: str, values: Iterable[Scalar]) -> RowRule:
    """Build a rule requiring ``column`` to be null or one of ``values``."""
    return RowRule("accepted_values", column, f"NOT {is_in(column, values)}")


def require_condition(name: str, condition: str, where: str = "true") -> RowRule:
    """Build a rule requiring ``condition`` to be true or null on every row matching ``where``."""
    return RowRule("expression", name, f"({where}) AND NOT ({condition})")


def find_violating_rows(df: DataFrame, *rules: RowRule) -> DataFrame:
    """Return the rows that violate any of the rules."""
    return df.filter(" OR ".join(f"({rule.broken})" for rule in rules))


def find_duplicate_keys(df: DataFrame, key: UniqueKey) -> DataFrame:
    """Return the key values that occur more than once, with their ``row_count``."""
    return repeated(df.filter(key.where), key.columns)


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the rows of ``child_df`` whose non-null ``column`` has no match in ``parent_df``."""
    return child_df.filter(f"{column} IS NOT NULL").join(parent_df, column, "left_anti")


def _build_violation_report(
    counts_df: DataFrame, by: Sequence[str], rules: Sequence[RowRule]
) -> DataFrame:
    rows = (
        {
            "constraint_kind": literal(rule.kind),
            "subject": literal(rule.subject),
            "failing_rows": f"failing[{index}]",
            "severity": f"if(failing[{index}] > 0, {literal(rule.severity)}, NULL)",
        }
        for index, rule in enumerate(rules)
    )
    return unpivot_rows(counts_df, by, rows)


def count_violations(
    df: DataFrame, constraints: Sequence[Constraint], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``failing_rows`` per constraint and ``by`` group; ``severity`` is null if none fail.

    All row rules share one scan; each unique key needs an additional scan.
    """
    rules = [rule for rule in constraints if isinstance(rule, RowRule)]
    reports = []
    if rules:
        count_exprs = ", ".join(f"count_if({rule.broken})" for rule in rules)
        reports.append(
            _build_violation_report(
                aggregate(df, by, failing=f"array({count_exprs})"), by, rules
            )
        )
    for key in (key for key in constraints if isinstance(key, UniqueKey)):
        key_counts_df = tally(df, key.columns, by, copies=key.where)
        duplicate_count_expr = (
            "aggregate(copies, 0L, (total, n) -> total + if(n > 1, n, 0))"
        )
        failing_expr = f"array(coalesce(sum({duplicate_count_expr}), 0))"
        rule = RowRule("unique", ", ".join(key.columns), "", key.severity)
        reports.append(
            _build_violation_report(
                aggregate(key_counts_df, by, failing=failing_expr), by, [rule]
            )
        )
    return union_by_name(reports)
