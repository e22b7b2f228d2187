import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from acoledger.llm.simhash.dedup import drop_near_duplicates, find_near_duplicate_groups
from acoledger.llm.simhash.fingerprints import compute_fingerprint
from acoledger.llm.simhash.gray_index import gray_rank, find_hamming_edges
from acoledger.llm.simhash.segments import find_close_pairs
from acoledger.sources.scratch import materialize
from acoledger.sources.tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.session import without_broadcasts

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - 2**64 if value >> 63 else value


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def find_connected_components(values, edges) -> dict[int, frozenset]:
    components = {value: {value} for value in values}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {value: frozenset(members) for value, members in components.items()}


def all_close_pairs(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]


def make_chained_fingerprints(count: int) -> list[int]:
    """Generate fingerprint chains that flip up to five bits per step, plus one dense cluster."""
    rng = random.Random(7)
    values, current = {0, UINT64_MASK}, 0
    while len(values) < count:
        current = rng.getrandbits(64) if rng.random() < 0.1 else current
        current ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values |= {current, sum(1 << bit for bit in rng.sample(range(64), 3))}
    return sorted(values)


def test_gray_rank_inverts_the_gray_code(spark):
    codes = spark.range(-500, 500).selectExpr(
        "id", "id ^ shiftrightunsigned(id, 1) AS code"
    )
    assert codes.filter(f"{gray_rank('code')} != id").isEmpty()


@pytest.mark.parametrize(
    "text", ["", "A", "a B", "É é x", "a b c d", "a a a a", generate_text(1, 70_000)]
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_segment_search_matches_brute_force():
    values = make_chained_fingerprints(700)
    array = np.array(values, np.uint64)
    actual_pairs = [
        (values[a], values[b])
        for block in find_close_pairs(array, array, 3, 16, True)
        for a, b in zip(*block)
    ]
    assert sorted(actual_pairs) == [
        (a, b) for a, b in all_close_pairs(values, 3) if a >> 48 == b >> 48
    ]


@pytest.mark.parametrize(("distance", "segment_size"), [(3, 5), (3, 65_536), (4, 40)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, segment_size
):
    values = [to_signed_int64(value) for value in make_chained_fingerprints(1500)]
    fingerprints_df = create_local_relation(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, distance, segment_size).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, all_close_pairs(values, distance)
    )


def make_near_duplicates():
    long_text = generate_text(9, 1500)
    return [
        (20 + n, long_text.replace(" the ", " THE ") + " end" * n) for n in range(4)
    ] + [(19, long_text)]


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, all_close_pairs(set(fingerprints), 3)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            member_id
            for (member_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = EDGE_CASE_ROWS + make_near_duplicates()
    groups = collect_multiset(
        find_near_duplicate_groups(with_conflicting_columns(make_corpus(spark, rows)))
    )
    assert groups == Counter(expected_groups(rows))
    assert {row[2] for row in groups if row[0] in range(19, 24)} == {19}


def test_keeps_one_row_per_group(spark):
    documents = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS + make_near_duplicates())
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [1, 4, 5, None, 6, 6, -8, 2**62, 19]
    )


def test_texts_are_shuffled_once_after_map_side_deduplication(spark):
    documents = materialize(
        make_corpus(spark, [(None, generate_text(3, 40))] * 50 + make_near_duplicates())
    )
    with without_broadcasts(spark):
        deduplicated_df = drop_near_duplicates(documents)
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
        assert collect_multiset(deduplicated_df, "doc_id") == Counter([(None,), (19,)])
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan_above_scan.partition("Exchange")[2]


def test_empty_table(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
