"""Arithmetic expressions for the benchmark calculations.

Calculations use doubles because Spark rounds the quotient of two DECIMAL(38,24) values to
six decimal places.
"""

from acoledger.functions.parsing import MONEY_TYPE
from acoledger.functions.text import literal


def as_double(value: str) -> str:
    """Cast a reported value to DOUBLE for use in a calculation."""
    return f"CAST({value} AS DOUBLE)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return f"try_divide({as_double(numerator)}, {as_double(denominator)})"


def annual_to_pmpm(annual_amount: str) -> str:
    """Convert an annual per capita amount to per member per month (PMPM)."""
    return f"({as_double(annual_amount)} / 12D)"


def sum_money(amount: str) -> str:
    """Sum monetary amounts exactly, returning zero if there are no non-null values."""
    return f"coalesce(sum({amount}), CAST(0 AS {MONEY_TYPE}))"


def savings_rate(benchmark: str, spending: str) -> str:
    """Return the fraction of the benchmark that was not spent."""
    return safe_divide(f"{as_double(benchmark)} - {as_double(spending)}", benchmark)


def apply_cap(value: str, upper_bound: str, is_binding: str) -> str:
    """Cap ``value`` at ``upper_bound`` where ``is_binding`` is true; return null where it is null."""
    capped = f"if({is_binding} AND {value} > {upper_bound}, {upper_bound}, {value})"
    return f"if({is_binding} IS NULL, NULL, {capped})"


def exceeds_tolerance(
    left: str, right: str, tolerance: float, scale: str | None = None
) -> str:
    """Check whether two values differ by more than ``tolerance * scale``; null if either is null.

    The default scale is the greatest of 1 and the two absolute values.
    """
    scale = scale or f"greatest(1D, abs({left}), abs({right}))"
    return f"(abs(({left}) - ({right})) > {literal(tolerance)} * {scale})"


def exceeds_tolerance_null_safe(
    left: str, right: str, tolerance: float, scale: str | None = None
) -> str:
    """Null-safe ``exceeds_tolerance``: false if both values are null, true if only one is."""
    one_is_null = f"(({left}) IS NULL) != (({right}) IS NULL)"
    return (
        f"coalesce({exceeds_tolerance(left, right, tolerance, scale)}, {one_is_null})"
    )
