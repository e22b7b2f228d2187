"""A distributed exact median that avoids collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.operators.frames import aggregate, derive_columns
from acoledger.operators.joins import join_lookup
from acoledger.operators.ranking import over

# Log-scale buckets with a relative width of about 0.1%. Doubles span fewer than 1,500
# natural-log units, which bounds the number of buckets per group regardless of its size.
_VALUE_BUCKET_EXPR = (
    "if(value = 0, 0, sign(value) * ceil((ln(abs(value)) + 746) * 1000))"
)


def exact_median(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Compute the ``median`` of the finite, non-null values of ``value_expr`` per group.

    For an even count, the two middle values are averaged. Bucket counts locate the middle
    positions, and only the buckets that contain them are sorted. ``df`` is read twice.
    """
    value_counts = aggregate(
        df.filter(f"({value_expr}) IS NOT NULL"),
        (*keys, f"CAST({value_expr} AS DOUBLE) AS value"),
        copies="count(*)",
    )
    bucketed_df = derive_columns(value_counts, value_range=_VALUE_BUCKET_EXPR)
    bucket_key = (*keys, "value_range")
    buckets = derive_columns(
        aggregate(bucketed_df, bucket_key, inside="sum(copies)"),
        below=f"{over('sum(inside)', keys, ['value_range'])} - inside",
        total=over("sum(inside)", keys),
    )
    median_buckets = buckets.filter(_contains_median_position("below", "inside"))
    values_with_offsets = derive_columns(
        join_lookup(bucketed_df, median_buckets, bucket_key, "inner"),
        before=f"below + {over('sum(copies)', bucket_key, ['value'])} - copies",
    )
    middle_values = values_with_offsets.filter(
        _contains_median_position("before", "copies")
    )
    return aggregate(middle_values, keys, median="min(value) / 2 + max(value) / 2")


def _contains_median_position(offset: str, length: str) -> str:
    """Build a predicate: the ``length`` rows after ``offset`` include a middle row of ``total``."""
    return f"2 * {offset} <= total AND 2 * ({offset} + {length}) >= total"
