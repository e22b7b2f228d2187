"""An interval join that picks one covering interval per month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acoledger.functions.parsing import month_index, to_month_index
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import join_null_safe
from acoledger.operators.month_runs import month_range_mask, filter_months
from acoledger.operators.ranking import descending, first_per_group

# Sentinel month index, greater than that of any valid date.
_UNBOUNDED_MONTH = 100_000_000


def build_timeline(
    intervals: DataFrame,
    keys: Sequence[str],
    date_columns: tuple[str, str],
    tie_breakers: Sequence[str],
    payload_columns: Sequence[str],
) -> DataFrame:
    """Split each key's timeline into month segments with at most one effective interval each.

    ``date_columns`` names the inclusive start and end dates; a null end date is open-ended.
    Intervals that overlap a month are ranked by latest start, then latest end (nulls last),
    then ``tie_breakers``. A segment spans ``_from`` (inclusive) to ``_until`` (exclusive), and
    ``covering`` is a struct of the top-ranked interval's ``payload_columns``.

    Intervals are first deduplicated by key, start month and end month, so the array collected
    per key is bounded by the number of month pairs, regardless of the key's row count.
    """
    start, end = map(month_index, date_columns)
    bounded_df = derive_columns(
        intervals, _start=start, _stop=f"coalesce({end} + 1, {_UNBOUNDED_MONTH})"
    )
    order_by = [*descending(*date_columns), *tie_breakers]
    candidates = first_per_group(
        bounded_df.filter("_start < _stop"), [*keys, "_start", "_stop"], order_by
    )
    interval_struct = f"struct({', '.join(date_columns)}, _start, _stop, struct({', '.join(payload_columns)}) AS kept)"
    intervals_by_key = derive_columns(
        aggregate(
            candidates,
            keys,
            _ranked=f"sort_array(collect_list({interval_struct}), false)",
        ),
        _cuts=f"sort_array(concat(array(-{_UNBOUNDED_MONTH}, {_UNBOUNDED_MONTH}), _ranked._start, _ranked._stop))",
    )
    segments = project(
        project(intervals_by_key, "*", "posexplode(_cuts) AS (_cut_number, _from)"),
        *keys,
        "_from",
        _until="get(_cuts, _cut_number + 1)",
        covering="get(filter(_ranked, it -> it._start <= _from AND _from < it._stop), 0).kept",
    )
    return segments.filter("_from < _until")


def attach_covering_interval(
    runs: DataFrame, segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split month runs at their key's ``build_timeline`` segments and add ``covering``."""
    indexed_runs = derive_columns(runs, _january=to_month_index("base_month"))
    overlap_condition = "_from < _january + 12 AND _january < _until"
    joined_df = join_null_safe(indexed_runs, segments, keys, also=overlap_condition)
    segment_mask = month_range_mask("_from - _january", "_until - _january")
    split_runs = filter_months(joined_df, f"if(_from IS NULL, NULL, {segment_mask})")
    return split_runs.drop("_january", "_from", "_until")
