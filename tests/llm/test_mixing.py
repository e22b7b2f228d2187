import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from acoledger.llm.mixing import (
    assign_cyclic_weights,
    compute_document_stats,
    solve_mix,
)
from acoledger.llm.queries import solve_production_mix
from acoledger.sources.tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    collect_multiset,
    make_corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support.session import without_broadcasts


def collect_by_source(allocation_df):
    rows = defaultdict(list)
    for row in allocation_df.collect():
        rows[row.source].append(row)
    return rows


def make_sized_rows(totals: dict) -> list:
    """Generate documents of varying length whose word counts sum to each source's total."""
    rng, rows = random.Random(2), []
    for source, remaining in totals.items():
        while remaining:
            size = min(remaining, int(rng.lognormvariate(2.5, 0.8)) + 1)
            rows.append((len(rows), "w " * size, source))
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return make_corpus(
        spark, make_sized_rows({"B": 2000, "a": 6000, "é": 10_000, None: 2000})
    )


@pytest.fixture(scope="module")
def allotted(documents):
    stats_df = compute_document_stats(documents)
    return solve_production_mix(stats_df).allot(stats_df)


def test_redistributes_excess_budget_from_capped_sources(allotted):
    # Of the 30,000-word budget, B and null are capped at 4,000 each. Source a would then get
    # 14,667 and is capped at 12,000.
    assert set(collect_multiset(allotted, "source", "source_size", "target")) == {
        ("B", 2000, 4000.0),
        ("a", 6000, 12_000.0),
        ("é", 10_000, 10_000.0),
        (None, 2000, 4000.0),
    }
    assert_native_plan(allotted)


def test_allocation_is_independent_of_partitioning_and_broadcasts(
    spark, documents, allotted
):
    with without_broadcasts(spark):
        stats_df = compute_document_stats(documents.repartition(5))
        assert collect_multiset(
            solve_production_mix(stats_df).allot(stats_df)
        ) == collect_multiset(allotted)


def test_tilted_rates_and_rounded_copies_meet_targets(spark, documents):
    weights_df = create_local_relation(
        spark, [("B", 39.0), ("a", 56.0), ("é", 5.0)], "source string, weight double"
    )
    stats_df = compute_document_stats(documents)
    rows_by_source = collect_by_source(
        solve_mix(stats_df, weights_df, budget=0.5).allot(stats_df)
    )
    for source, target in {"B": 3900, "a": 5600, "é": 500, None: 0}.items():
        rows = rows_by_source[source]
        assert rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        sampled_words = sum(row.copies * row.size for row in rows)
        assert abs(sampled_words - target) <= max(row.size for row in rows) / 2
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
    for row in rows_by_source["a"]:
        assert row.rate / (2 - row.rate) == pytest.approx(math.exp(row.tilt * row.size))


def reference_targets(sizes: dict) -> dict:
    """Split the budget by weight, cap sources over their limit, and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while True:
        remaining = 1.5 * sum(map(sum, sizes.values())) - sum(targets.values())
        shares = {
            src: remaining * w / sum(uncapped_weights.values())
            for src, w in uncapped_weights.items()
        }
        capped = {
            src: 2 * sum(sizes[src])
            for src in shares
            if shares[src] > 2 * sum(sizes[src])
        }
        if not capped:
            return targets | shares
        targets |= capped
        uncapped_weights = {
            src: w for src, w in uncapped_weights.items() if src not in capped
        }


def reference_rates(sizes: list[int], target: float) -> list[float]:
    """Use bisection to find the tilted sampling rates that meet the target."""
    low, high = -50.0, 50.0
    for _ in range(60):
        tilt = (low + high) / 2
        rates = [1 + math.tanh(tilt * size / 2) for size in sizes]
        is_below_target = sum(rate * size for rate, size in zip(rates, sizes)) < target
        low, high = (tilt, high) if is_below_target else (low, tilt)
    return rates


def test_targets_and_rates_match_reference(spark):
    rng = random.Random(6)
    rows = make_sized_rows(
        {source: rng.randrange(300, 6000) for source in [*"abcdefgh", None]}
    )
    stats_df = compute_document_stats(make_corpus(spark, rows))
    rows_by_source = collect_by_source(solve_production_mix(stats_df).allot(stats_df))
    word_counts = {
        source: [row.size for row in group] for source, group in rows_by_source.items()
    }
    for source, target in reference_targets(word_counts).items():
        assert rows_by_source[source][0].target == pytest.approx(target)
        rates = [row.rate for row in rows_by_source[source]]
        assert rates == pytest.approx(
            reference_rates(word_counts[source], target), abs=1e-3
        )


def test_assigns_weights_in_code_point_order_across_partitions(spark):
    names = [f"s{n}" for n in range(500)] + ["Z", "￿", "😀"]
    sources_df = create_local_relation(
        spark, [(name,) for name in [None, *names]], "source string"
    )
    expected = {name: (5, 2, 1)[i % 3] for i, name in enumerate([*sorted(names), None])}
    assert dict(assign_cyclic_weights(sources_df, (5, 2, 1)).collect()) == expected


def test_samples_edge_case_rows_according_to_allocation(spark):
    rows = [(*row, ["x", None, ""][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    documents = with_conflicting_columns(make_corpus(spark, rows))
    stats_df = compute_document_stats(documents)
    mix = solve_production_mix(stats_df)
    allocations = mix.allot(stats_df).collect()
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(row.copies == 0 for row in allocations if row.size == 0)
    sampled_df = mix.take(documents)
    assert sampled_df.columns == documents.columns
    assert collect_multiset(sampled_df, "doc_id") == Counter(
        (r.doc_id,) for r in allocations for _ in range(r.copies)
    )


def test_empty_table(spark):
    empty_df = make_corpus(spark, [])
    assert (
        solve_production_mix(compute_document_stats(empty_df)).take(empty_df).collect()
        == []
    )
