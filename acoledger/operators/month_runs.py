"""Bitmask encoding of monthly rows as runs, so joins and sorts process a year at a time.

Member attributes rarely change from month to month. A run represents all months of one
calendar year that match on every other column: ``base_month`` is that year's January as
``YYYYMM``, and bit n of ``months`` is the month n months later. An invalid month string is its
own ``base_month`` with only bit 0 set, so packing and unpacking is lossless except for duplicates.

For example, identical rows for 202501, 202502 and 202504 become the run ("202501", 0b1011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.text import to_sql_literals
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import join_null_safe
from acoledger.operators.ranking import first_per_group, over

RUN_COLUMNS = ("base_month", "months")
MONTH_COUNT = "bit_count(months)"

_FULL_YEAR_MASK = (1 << 12) - 1
_MONTH_SUFFIXES = [f"{month:02d}" for month in range(1, 13)]
_MONTHS_AFTER_JANUARY = f"array({to_sql_literals(_MONTH_SUFFIXES[1:])})"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MONTH_POSITION_EXPRS = {
    "_offset": f"CAST(array_position({_MONTHS_AFTER_JANUARY}, substr(year_month, 5)) AS INT)",
    "base_month": "if(_offset = 0, year_month, concat(left(year_month, 4), '01'))",
}


def month_range_mask(start_offset: str, end_offset: str) -> str:
    """Build a bitmask expression for months [start_offset, end_offset), clamped to the year."""
    start_bit, end_bit = (
        f"shiftleft(1, least(greatest({bound}, 0), 12))"
        for bound in (start_offset, end_offset)
    )
    return f"({end_bit} - {start_bit})"


def pack_months(df: DataFrame, **measures: str) -> DataFrame:
    """Pack rows with a ``year_month`` into runs. Most of the aggregation happens map-side.

    Columns named in ``measures`` are aggregated instead of being used as grouping keys.
    """
    group_columns = [
        column for column in df.columns if column not in ("year_month", *measures)
    ]
    mask_expr = "bit_or(shiftleft(1, _offset))"
    return aggregate(
        derive_columns(df, **_MONTH_POSITION_EXPRS),
        (*group_columns, "base_month"),
        months=mask_expr,
        **measures,
    )


def unpack_months(runs: DataFrame, *columns: str) -> DataFrame:
    """Explode runs to one row per month, selecting ``columns`` (may include ``year_month``)."""
    exploded_df = project(
        runs,
        "*",
        f"posexplode(array({to_sql_literals(_MONTH_SUFFIXES)})) AS (_offset, _suffix)",
    )
    year_month_expr = "if(_offset = 0, base_month, concat(left(base_month, 4), _suffix)) AS year_month"
    select_exprs = (
        year_month_expr if column == "year_month" else column for column in columns
    )
    return project(exploded_df.filter("getbit(months, _offset) = 1"), *select_exprs)


def deduplicate_months(
    runs: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each month of a key only in the first run that contains it, by ``order_by``.

    Runs with identical masks are deduplicated first, since only the first can keep any months.
    This bounds the window size regardless of the key's row count. Both steps share one shuffle.
    """
    year_key = (*keys, "base_month")
    candidates = first_per_group(
        runs.repartition(*year_key), (*year_key, "months"), order_by
    )
    preceding_mask = over("bit_or(months)", year_key, order_by, _PRECEDING_ROWS_FRAME)
    deduplicated_runs = project(
        candidates,
        "* EXCEPT (months)",
        months=f"months & ~coalesce({preceding_mask}, 0)",
    )
    return deduplicated_runs.filter("months != 0")


def left_join_by_month(
    runs: DataFrame, right_runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join month by month to ``right_runs``, which must not overlap within a key.

    A run is split wherever the right side changes. Right-side columns are null for
    unmatched months.
    """
    year_key = [*keys, "base_month"]
    # One run per key and year also emits a null-valued filler row for the uncovered months.
    # The segments then cover the whole year, so the join need not track unmatched months.
    emits_gap = f"months = {over('max(months)', year_key)}"
    gap_mask = f"{_FULL_YEAR_MASK} - {over('bit_or(months)', year_key)}"
    runs_with_gap = derive_columns(right_runs, _gap=f"if({emits_gap}, {gap_mask}, 0)")
    segments = project(
        project(
            runs_with_gap, "*", "posexplode(array(months, _gap)) AS (_is_gap, _piece)"
        ),
        *year_key,
        "_piece",
        **{
            c: f"if(_is_gap = 0, {c}, NULL)"
            for c in right_runs.columns
            if c not in (*keys, *RUN_COLUMNS)
        },
    )
    return filter_months(
        runs.join(segments.filter("_piece != 0"), year_key, "left"), "_piece"
    ).drop("_piece")


def filter_months(runs: DataFrame, mask: str) -> DataFrame:
    """Restrict each run to the months in ``mask``. A null mask keeps all months."""
    masked_runs = project(
        runs, "* EXCEPT (months)", months=f"months & coalesce({mask}, months)"
    )
    return masked_runs.filter("months != 0")


def attach_runs(df: DataFrame, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join each scanned row to the single run of its key that contains its ``year_month``."""
    keyed_df = derive_columns(df, **_MONTH_POSITION_EXPRS).drop("_offset")
    contains_month = f"getbit(months, {_MONTH_POSITION_EXPRS['_offset']}) = 1"
    return join_null_safe(
        keyed_df, runs, (*keys, "base_month"), also=contains_month
    ).drop(*RUN_COLUMNS)
