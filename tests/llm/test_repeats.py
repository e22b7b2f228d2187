import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from acoledger.llm.repeats import bwt, removal
from acoledger.llm.repeats.removal import remove_duplicate_substrings
from acoledger.llm.repeats.routing import Anchoring, compute_anchor_runs
from acoledger.operators.frames import aggregate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


def reference_byte_mask(rows: list[tuple], window: int) -> list[bytearray]:
    """Mark by brute force each byte in a window that also occurs in a lower-ID document."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for pos in range(len(text) - window + 1 if doc_id is not None else 0):
            substring = text[pos : pos + window]
            min_doc_ids[substring] = min(min_doc_ids.get(substring, doc_id), doc_id)
    masks = [bytearray(len(text)) for _, text in rows]
    for (doc_id, text), mask in zip(rows, masks):
        for pos in range(len(text) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[text[pos : pos + window]] < doc_id:
                mask[pos : pos + window] = b"\1" * window
    return masks


def assert_matches_reference(result_df, rows, window):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            len(text),
            tuple(run.span() for run in re.finditer(b"\1+", mask)),
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
        )
        for (doc_id, text), mask in zip(
            encoded_rows, reference_byte_mask(encoded_rows, window)
        )
    )
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )
    assert actual == expected


@pytest.mark.parametrize("stride", [1, 2])
def test_bwt_merge_returns_sorted_order_and_lcp_array(stride):
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=n)) for n in (1, 40, 300, 77)]
    shards = [bwt.transform(np.frombuffer(text, np.uint8), 9) for text in texts]
    interleave, lcp = bwt.merge(shards, 9, stride)
    rows = [
        (text * 10)[pos : pos + 9]
        for text, shard in zip(texts, shards)
        for pos in shard.starts
    ]
    merged = [rows[i] for i in interleave]
    assert merged == sorted(rows)
    exact_lcp = (len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:]))
    assert list(lcp[1:]) == [n if n == 9 else n - n % stride for n in exact_lcp]


@pytest.mark.parametrize("seed", range(20))
def test_repeated_ranges_match_brute_force(seed):
    rng = random.Random(seed)
    rows = [
        (rng.randrange(8), bytes(rng.choices(b"\0\xff", k=rng.randrange(60))))
        for _ in range(20)
    ]
    doc_ids, texts = zip(*rows)
    repeated_ranges = bwt.find_repeated_ranges(texts, doc_ids, 8, shard_bytes=100)
    for ranges, mask in zip(repeated_ranges, reference_byte_mask(rows, 8)):
        covered = {pos for start, end in ranges for pos in range(start, end)}
        assert covered == {pos for pos, is_removed in enumerate(mask) if is_removed}


@pytest.mark.parametrize("gram", [32, 50])
def test_each_window_has_one_content_defined_anchor(gram):
    texts = [
        b"",
        generate_text(1, 9000).encode(),
        b"x" * 49,
        b"x" * 50,
        b"x" * 99,
        generate_text(1, 9000).encode(),
    ]
    anchors = {}
    runs = compute_anchor_runs(texts, Anchoring(50, gram, 7))
    for key, row, offset, count in zip(*runs):
        for pos in range(offset, offset + count):
            assert anchors.setdefault(texts[row][pos : pos + 50], key) == key
    assert runs.counts.sum() == sum(max(len(text) - 49, 0) for text in texts)


def make_overlapping_rows() -> list[tuple]:
    """Generate texts that share substrings with lengths around the window size.

    Some matches end inside a multi-byte character.
    """
    rng = random.Random(5)
    shared_text = generate_text(50, 400).replace("ka", "漢")

    def make_fragment() -> str:
        start = rng.randrange(len(shared_text))
        substring = shared_text[
            start : start + rng.choice([30, 42, 45, 48, 50, 60, 300])
        ]
        return substring + rng.choice(
            ["é", "è", "=" * 70, generate_text(rng.random(), 3)]
        )

    return [
        (rng.randrange(100, 250), "".join(make_fragment() for _ in range(4)))
        for _ in range(200)
    ]


@pytest.mark.parametrize(
    "max_load", [4 << 20, 2000, 200], ids=["whole", "split", "all split"]
)
def test_removal_matches_brute_force(spark, max_load):
    long_near_duplicate = (
        2**62 + 1,
        EDGE_CASE_ROWS[-1][1][1000:].replace("bafi ", "bifa "),
    )
    rows = (
        EDGE_CASE_ROWS
        + make_overlapping_rows()
        + [long_near_duplicate, (9, "q" * 49), (10, "q" * 50), (11, "q" * 70_000)]
    )
    documents = with_conflicting_columns(make_corpus(spark, rows))
    assert_matches_reference(
        remove_duplicate_substrings(documents, 50, max_load), rows, 50
    )


def test_handles_skew_from_many_rows_with_same_doc_id(spark):
    rows = [
        *[(5, "q" * 40_000 + generate_text(1, 30))] * 4,
        *[(3, generate_text(1, 30))] * 50,
        (4, "q" * 50),
    ]
    rows += [
        (6, "a" + "z" * 45 + "b" * 9),
        *[(6, "z" * 900)] * 9,
        *[(7, "z" * 900)] * 9,
    ]
    assert_matches_reference(
        remove_duplicate_substrings(make_corpus(spark, rows), 50, max_load=1000),
        rows,
        50,
    )


@pytest.mark.parametrize("changed_words", [0, 2], ids=["exact copies", "near copies"])
def test_segments_per_copy_do_not_grow_with_duplicate_group_size(
    spark, monkeypatch, changed_words
):
    original_in_parts = removal._in_parts
    rng = random.Random(0)

    def make_copy():
        words = generate_text(8, 100).split()
        for i in rng.sample(range(100), changed_words):
            words[i] = "".join(
                rng.choices(string.ascii_letters + string.punctuation, k=6)
            )
        return " ".join(words)

    def measure_long_segments_per_copy(n_copies):
        rows = [(doc_id, make_copy()) for doc_id in range(n_copies)]
        partition_stats = []

        def spy_in_parts(*args):
            partitioned_df = original_in_parts(*args)
            counts_df = aggregate(
                partitioned_df,
                ["home", "part"],
                n="count(*)",
                n_long="count_if(load > 100)",
            )
            partition_stats.extend(counts_df.collect())
            return partitioned_df

        monkeypatch.setattr(removal, "_in_parts", spy_in_parts)
        assert_matches_reference(
            remove_duplicate_substrings(make_corpus(spark, rows), max_load=50_000),
            rows,
            50,
        )
        assert max(stats.n for stats in partition_stats) < 1200
        # Edits with a common prefix or suffix form additional short repeats, a few per edit.
        assert (
            sum(stats.n for stats in partition_stats) / n_copies
            <= 1.1 + 6 * changed_words
        )
        return sum(stats.n_long for stats in partition_stats) / n_copies

    assert measure_long_segments_per_copy(5000) <= 1.3 * measure_long_segments_per_copy(
        500
    )


@pytest.mark.parametrize("rows", [[], [(1, "a" * 30), (2, "a" * 30), (3, "a" * 60)]])
def test_removes_nothing_without_cross_document_repeats(spark, rows):
    assert_matches_reference(
        remove_duplicate_substrings(make_corpus(spark, rows).coalesce(1)), rows, 50
    )
