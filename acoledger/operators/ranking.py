"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import SaltSpec, join_sparse_lookup, join_null_safe


def descending(*columns: str) -> list[str]:
    """Return descending sort expressions with nulls last."""
    return [f"{column} DESC NULLS LAST" for column in columns]


def ascending(*columns: str) -> list[str]:
    """Return ascending sort expressions with nulls last."""
    return [f"{column} ASC NULLS LAST" for column in columns]


def over(
    function: str, keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL window expression partitioned by ``keys``."""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"{function} OVER (PARTITION BY {', '.join(keys)}{order_clause} {frame})"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit map-side, so each input partition shuffles at most
    ``limit`` rows per key, even for skewed keys.
    """
    ranked_df = derive_columns(
        df, **{rank_column: over("row_number()", keys, order_by)}
    )
    return ranked_df.filter(f"{rank_column} <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def list_versions(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str], **measures: str
) -> DataFrame:
    """Return one row per version of each group, with ``submission_rank`` 1 for the latest."""
    versions = aggregate(df, [*keys, *version_columns], **measures)
    return derive_columns(
        versions,
        submission_rank=over("row_number()", keys, descending(*version_columns)),
    )


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    salt: SaltSpec = SaltSpec(),
) -> DataFrame:
    """Add ``submission_rank``, the rank of each row's version within its group.

    Equivalent to a dense rank, but only the distinct versions are sorted, so the rows of a
    large group are never shuffled to a single task.
    """
    versions = list_versions(df, keys, version_columns)
    return join_sparse_lookup(
        df, versions, [*keys, *version_columns], salt, submission_rank="1"
    )


def rank_within_group(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``n_ranked``, the group's non-null count, and ``rank``, 1 + the count of smaller values.

    Distinct values are sorted only within narrow buckets and offset by cumulative bucket
    counts, so no task sorts an entire group. ``df`` is read more than once.
    """
    value_counts = aggregate(df, [*keys, value_column], n=f"count({value_column})")
    bucketed_df = derive_columns(
        value_counts, band=f"floor(asinh({value_column}) * 256)"
    )
    bucket_offsets = project(
        aggregate(bucketed_df, [*keys, "band"], n="sum(n)"),
        *keys,
        "band",
        in_lower_bands=f"{over('sum(n)', keys, ['band'])} - n",
        n_ranked=over("sum(n)", keys),
    )
    value_offsets = derive_columns(
        bucketed_df,
        lower_in_band=f"{over('sum(n)', [*keys, 'band'], [value_column])} - n",
    )
    ranks = project(
        join_null_safe(value_offsets, bucket_offsets, [*keys, "band"]),
        *keys,
        value_column,
        "n_ranked",
        rank="if(n > 0, int(in_lower_bands + lower_in_band + 1), NULL)",
    )
    return join_null_safe(df, ranks, [*keys, value_column])
