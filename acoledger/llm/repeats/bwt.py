"""Merge Burrows-Wheeler transforms (BWTs) by interleave refinement.

The merge follows Holt and McMillan (2014), with longest common prefix (LCP) lengths derived as in
Egidi and Manzini (2017). Each shard's suffixes are sorted independently. Each pass then orders the
rows of all shards by two more leading symbols using only the BWTs, so suffixes from different
shards are never compared directly. Refinement stops at the window length, since any longer repeat
is a union of repeated windows.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np


class BurrowsWheelerTransform(NamedTuple):
    """The start offset and preceding symbol of each sorted suffix of a cyclic text."""

    starts: np.ndarray
    preceding: np.ndarray


def transform(symbols: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute one shard's BWT, sorting suffixes by at least their first ``depth`` symbols.

    Uses prefix doubling with one stable sort per round, which takes linear time for 16-bit ranks.
    """
    ranks = symbols.astype(np.uint16) << 8 | np.roll(symbols, -1)
    prefix_length = 2
    starts = np.argsort(ranks, kind="stable")
    while prefix_length < depth:
        by_second_half = (starts - prefix_length) % len(symbols)
        order = np.argsort(ranks.take(by_second_half), kind="stable")
        second_half_ranks = ranks.take(starts.take(order))
        starts = by_second_half.take(order)
        is_new_rank = (np.diff(ranks.take(starts)) | np.diff(second_half_ranks)) != 0
        ranks = np.zeros(len(symbols), np.min_scalar_type(len(symbols)))
        prefix_length = 2 * prefix_length
        ranks[starts[1:]] = np.cumsum(is_new_rank, dtype=ranks.dtype)
    return BurrowsWheelerTransform(starts, symbols[starts - 1])


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int, stride: Literal[1, 2] = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shards' row indices in merged order, and each row's LCP with the previous row.

    Rows are numbered consecutively across shards. Each pass refines the order by ``stride``
    symbols, so LCP lengths are measured in steps of ``stride`` and capped at exactly ``depth``.
    """
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping = np.empty(len(preceding), np.int64)
    row_offset = 0
    for shard in shards:
        symbol_order = np.argsort(shard.preceding, kind="stable")
        lf_mapping[row_offset + symbol_order] = row_offset + np.arange(
            len(symbol_order)
        )
        row_offset += len(symbol_order)

    # For one and two LF-mapping steps, precompute each row's preceding symbols and target row.
    symbol_pairs = preceding[lf_mapping].astype(np.uint16) << 8 | preceding
    lf_tables = {1: (preceding, lf_mapping), 2: (symbol_pairs, lf_mapping[lf_mapping])}
    is_key_start = {
        n: np.diff(np.sort(keys, kind="stable")) != 0
        for n, (keys, _) in lf_tables.items()
    }

    interleave = np.arange(len(preceding))
    block_ids = np.zeros(len(preceding), np.int32)
    lcp = np.zeros(len(preceding), np.min_scalar_type(depth))
    for sorted_depth in range(0, depth, stride):
        steps = min(stride, depth - sorted_depth)
        keys, target_rows = lf_tables[steps]
        key_order = np.argsort(keys.take(interleave), kind="stable")
        interleave = target_rows.take(interleave).take(key_order)
        source_blocks = block_ids.take(key_order)
        block_ids[1:] = is_block_start = is_key_start[steps] | (
            source_blocks[1:] != source_blocks[:-1]
        )
        lcp[1:] += ~is_block_start * lcp.dtype.type(steps)
        np.cumsum(block_ids, out=block_ids)
    return interleave, lcp


def find_repeated_ranges(
    fragments: Sequence[bytes],
    doc_ids: Sequence[int],
    window: int,
    shard_bytes: int = 32_768,
) -> list[list[tuple[int, int]]]:
    """Return each fragment's byte ranges whose windows also occur under a smaller document id."""
    lengths = np.array([len(fragment) + 1 for fragment in fragments])
    fragment_offsets = np.cumsum(lengths) - lengths
    symbols = np.frombuffer(b"\0".join([*fragments, b""]), np.uint8)
    is_full_window = np.arange(len(symbols)) + window < np.repeat(
        fragment_offsets + lengths, lengths
    )
    shard_offsets = fragment_offsets[
        np.diff(fragment_offsets // shard_bytes, prepend=-1) != 0
    ]
    shards = [transform(text, window) for text in np.split(symbols, shard_offsets[1:])]
    interleave, lcp = merge(shards, window)

    positions = np.concatenate(
        [offset + shard.starts for offset, shard in zip(shard_offsets, shards)]
    )[interleave]
    # Suffixes with less than a full window left in their fragment get a maximal sentinel id.
    row_doc_ids = np.where(
        is_full_window, np.repeat(doc_ids, lengths), np.iinfo(np.int64).max
    )[positions]
    is_interval_start = lcp < window
    min_doc_ids = np.minimum.reduceat(row_doc_ids, np.flatnonzero(is_interval_start))
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[positions] = row_doc_ids > min_doc_ids[np.cumsum(is_interval_start) - 1]
    is_repeated &= is_full_window

    runs = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
    fragment_indices = np.searchsorted(fragment_offsets, runs[:, 0], "right") - 1
    ranges = [[] for _ in fragments]
    for i, (run_start, run_end) in zip(
        fragment_indices, (runs - fragment_offsets[fragment_indices, None]).tolist()
    ):
        ranges[i].append((run_start, run_end + window - 1))
    return ranges
