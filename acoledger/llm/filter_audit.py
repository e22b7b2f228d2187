"""Audit how corpus filters interact by counting what each removes in every possible order.

With k filters, each document falls into one of 2^k cells according to the filters it fails, and
every metric for every order is a sum of cells. The corpus is therefore read once and reduced to
one contingency tensor per group, with a (pass, fail) axis for each filter. Each metric is a
contraction of that tensor with one vector per axis, which selects passes, failures or both.
"""

from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import WORD_PATTERN, find_all_matches, text_or_empty
from acoledger.operators.frames import aggregate, derive_columns, union_by_name
from acoledger.sources.scratch import materialize

# Eight filters produce 322,560 output rows per group.
MAX_FILTERS = 8
_METRIC_COLUMNS = ("kept", "removed", "redundant", "unique_fails")
_PASS, _FAIL, _ALL = range(3)
_SELECTORS = np.array([[1, 0], [0, 1], [1, 1]])


class CorpusFilter(Enum):
    """A corpus-level filter that cannot be evaluated on a single row."""

    LATER_COPY = "a smaller doc_id anywhere in the table has the same text"


# A condition that is true for documents that fail the filter.
Filter = Column | CorpusFilter


def get_standard_filters() -> dict[str, Filter]:
    """Return the standard filters.

    They reject texts that are short (A), repetitive (B), uppercase-heavy (C), contain special
    symbols (D) or are duplicates (E).
    """
    text = text_or_empty()
    words = find_all_matches(text, WORD_PATTERN)
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("long")
        for count in (
            F.size(words),
            F.size(F.array_distinct(words)),
            F.regexp_count(text, F.lit("[A-Z]")),
            F.length(text),
        )
    )
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * n_chars,
        "D": text.rlike("[#$%&*|]"),
        "E": CorpusFilter.LATER_COPY,
    }


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Filter],
    group_col: str = "lang",
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``part`` holds the value of ``group_col``. ``kept`` counts the documents remaining after the
    step, ``removed`` those the step drops, ``redundant`` those that fail its filter but were
    dropped earlier, and ``unique_fails`` those that fail only its filter. Each entry in ``losses``
    counts the removed documents with a row in ``labels`` that meets its condition. ``shapley`` is
    the filter's ``removed`` summed over all orders, which equals its Shapley value times the
    number of orders. ``filter_order`` concatenates the filter names, separated by ``>`` unless all
    are single characters, and ``filter_name`` is the filter applied at the step.

    Null texts and null group values are treated as empty strings, and a null condition passes.
    Texts are never truncated. Identical rows are each counted and are not flagged as duplicates of
    one another. Duplicate labels count once, and rows with a null ID are excluded from label
    matching and duplicate detection. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    if losses and labels is None:
        raise ValueError("losses need labels")
    filter_names = list(filters)
    loss_names = list(losses or ())
    count_ddl = ", ".join(
        f"`{name}` long" for name in (*_METRIC_COLUMNS, *loss_names, "shapley")
    )
    schema = (
        f"part string, filter_order string, step int, {count_ddl}, filter_name string"
    )

    def audit_group(cells: pa.Table) -> pa.Table:
        return _audit_partition(cells, filter_names, loss_names)

    cells_df = count_contingency_cells(
        documents, [*filters.values()], group_col, labels, losses
    )
    return cells_df.groupBy("part").applyInArrow(audit_group, schema)


def count_contingency_cells(
    documents: DataFrame,
    filters: Sequence[Filter],
    group_col: str,
    labels: DataFrame | None = None,
    label_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count documents per ``part`` and ``cell``, in total and for each label condition.

    ``cell`` is a bitmask of the failed filters, with the first filter as the most significant bit.
    Texts are hashed during the scan. Join keys always include the ID, never just the digest or
    group, so neither a large set of duplicates nor a large group causes skew.
    """
    indexed_filters = list(enumerate(reversed(filters)))
    duplicate_mask = sum(
        1 << bit for bit, f in indexed_filters if f is CorpusFilter.LATER_COPY
    )
    row_bits = (
        F.when(f, 1 << bit).otherwise(0)
        for bit, f in indexed_filters
        if isinstance(f, Column)
    )
    flagged_df = documents.select(
        "doc_id",
        text_or_empty(group_col).alias("part"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        sum(row_bits, F.lit(0)).alias("cell"),
    )
    flagged_df = materialize(flagged_df, "filter-verdicts")
    keyed_df = flagged_df.filter("doc_id IS NOT NULL")
    if duplicate_mask:
        min_ids_df = derive_columns(
            aggregate(keyed_df, ["digest"], doc_id="min(doc_id)"), copy_bits="0"
        )
        joined_df = keyed_df.join(min_ids_df, ["digest", "doc_id"], "left")
        keyed_df = joined_df.withColumn(
            "cell", F.expr(f"cell + coalesce(copy_bits, {duplicate_mask})")
        )
    if label_conditions:
        label_flags = F.array(*map(F.bool_or, label_conditions.values())).alias("marks")
        keyed_df = keyed_df.join(
            labels.groupBy("doc_id").agg(label_flags), "doc_id", "left"
        )
    count_exprs = [
        "count(*)",
        *(f"count_if(marks[{i}])" for i in range(len(label_conditions or ()))),
    ]
    combined_df = union_by_name([keyed_df, flagged_df.filter("doc_id IS NULL")])
    return aggregate(
        combined_df, ["part", "cell"], counts=f"array({', '.join(count_exprs)})"
    )


def contract_tensor(tensor: np.ndarray, selector_indices: np.ndarray) -> np.ndarray:
    """Sum the cells selected by each row of ``selector_indices`` (pass, fail or all per filter).

    ``tensor`` has one axis per filter, followed by one axis for the count types.
    """
    *filter_axes, count_axis, row_axis = range(tensor.ndim + 1)
    selectors = (
        (_SELECTORS[selector_indices[:, axis]], [row_axis, axis])
        for axis in filter_axes
    )
    operands = (operand for selector in selectors for operand in selector)
    return np.einsum(
        tensor, [*filter_axes, count_axis], *operands, [count_axis, row_axis]
    )


def _audit_partition(
    cells: pa.Table, filter_names: Sequence[str], losses: Sequence[str]
) -> pa.Table:
    n_filters = len(filter_names)
    flat_counts = np.zeros((2**n_filters, 1 + len(losses)), np.int64)
    flat_counts[cells["cell"].to_numpy()] = cells["counts"].to_pylist()
    tensor = flat_counts.reshape(*[2] * n_filters, -1)

    orders = np.array(list(permutations(range(n_filters))))
    filter_indices = orders.ravel()
    step = np.tile(np.arange(n_filters), len(orders))
    # Per row and filter: 0 if the filter runs before the step, 1 at the step and 2 after it.
    relative_position = (
        np.sign(np.argsort(orders).repeat(n_filters, 0) - step[:, None]) + 1
    )

    def sum_cells(earlier: int, current: int, later: int) -> np.ndarray:
        return contract_tensor(
            tensor, np.array([earlier, current, later])[relative_position]
        )

    removed, *loss_counts = sum_cells(_PASS, _FAIL, _ALL)
    total_removed = np.einsum(
        "r,rf->f", removed, (relative_position == 1).astype(np.int64)
    )
    sep = "" if all(len(name) == 1 for name in filter_names) else ">"
    return pa.table(
        {
            "part": pa.repeat(cells["part"][0], len(step)),
            "filter_order": [
                sep.join(order) for order in permutations(filter_names) for _ in order
            ],
            "step": (step + 1).astype(np.int32),
            "kept": sum_cells(_PASS, _PASS, _ALL)[0],
            "removed": removed,
            "redundant": sum_cells(_ALL, _FAIL, _ALL)[0] - removed,
            "unique_fails": sum_cells(_PASS, _FAIL, _PASS)[0],
            **dict(zip(losses, loss_counts, strict=True)),
            "shapley": total_removed[filter_indices],
            "filter_name": [filter_names[i] for i in filter_indices],
        }
    )
