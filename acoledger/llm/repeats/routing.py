"""Route text fragments that may contain duplicates to the same merge.

A window's anchor (minimizer) is the minimum hash of its n-grams, so identical windows have the same
anchor and adjacent windows usually share one. Windows whose anchor occurs in only one ``doc_id``
cannot be duplicates and are filtered out. The rest are routed to their anchor's target (``home``):
the text chunk, at most 16 kB, that contains the anchor in the smallest ``doc_id``. The anchors of a
duplicated passage therefore share a target, and the passage is shuffled as one fragment regardless
of its number of copies. Hash collisions only send extra text to a merge.

Input columns are ``doc_id``, ``bytes``, ``address`` (of the text's first byte) and ``slab``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_CHUNK_BYTES = 1 << 14
_ANCHORS_PER_BUCKET = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)

_ANCHOR_SUMMARY_SCHEMA = (
    "bucket long, slab long, anchors array<int>, owners array<long>, homes array<long>,"
    " shared array<boolean>"
)
_ANCHOR_TARGETS_SCHEMA = "slab long, bucket long, anchors array<int>, homes array<long>"
_FRAGMENTS_SCHEMA = (
    "origin long, doc_id long, address long, home long, is_host boolean, bytes binary"
)


class Anchoring(NamedTuple):
    """Anchor settings: window and n-gram sizes in bytes, hash bucket count and hash seed."""

    window: int
    gram: int
    n_buckets: int = 1
    seed: int = 0

    def sized_for(self, n_windows: int) -> "Anchoring":
        """Return a copy with enough buckets for about half a million anchors per bucket."""
        n_anchors = 2 * n_windows // (self.window - self.gram + 2)
        return self._replace(n_buckets=n_anchors // _ANCHORS_PER_BUCKET + 1)


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: anchor key, text row, start offset and window count."""

    keys: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _to_list_array(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _compute_window_anchors(data: bytes, anchoring: Anchoring) -> np.ndarray:
    """Return each window's minimum n-gram hash, hashing the 8-byte words that cover each n-gram."""
    window, gram, _, seed = anchoring
    words = (
        np.ndarray(len(data) - 7, "<u8", data, strides=1) + np.uint64(seed)
    ) * _HASH_MULTIPLIER
    words ^= words >> _HALF_WORD_BITS
    hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for offset in (*range(0, gram - 8, 8), gram - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    while step := min(covered, window - gram + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def compute_anchor_runs(texts: list[bytes], anchoring: Anchoring) -> AnchorRuns:
    """Return the anchor runs of all windows. Each key packs a bucket and 32 more anchor bits."""
    data, window = b"".join(texts), anchoring.window
    text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    text_starts = np.append(0, text_ends[:-1])
    boundaries = np.union1d(text_ends, text_ends - window + 1)
    n_windows = max(len(data) - window + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for base in range(0, n_windows, _CHUNK_BYTES):
        chunk_anchors = _compute_window_anchors(
            data[base : base + _CHUNK_BYTES + window - 1], anchoring
        )
        is_run_start = np.append(True, chunk_anchors[1:] != chunk_anchors[:-1])
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(chunk_anchors)]))
            ]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(base + run_starts)
        anchors.append(chunk_anchors[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    counts = np.diff(starts, append=n_windows)
    rows = np.searchsorted(text_ends, starts, "right")
    mixed = (anchors ^ anchors >> _HALF_WORD_BITS) * _HASH_MULTIPLIER
    keys = (mixed >> _HALF_WORD_BITS) % np.uint64(
        anchoring.n_buckets
    ) << _HALF_WORD_BITS | mixed.astype(np.uint32)
    is_within_text = starts + window <= text_ends[rows]
    columns = (keys.view(np.int64), rows, starts - text_starts[rows], counts)
    return AnchorRuns(*(column[is_within_text] for column in columns))


def _get_chunk_addresses(
    texts: pa.Table | pa.RecordBatch, runs: AnchorRuns
) -> np.ndarray:
    """Return the address of the chunk in which each run starts."""
    return texts["address"].to_numpy()[runs.rows] + (runs.offsets & -_CHUNK_BYTES)


def _select_min_owner(
    owners: np.ndarray, targets: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each group's minimum owner id, its lowest target, and whether other owners exist."""
    min_owners = np.minimum.reduceat(owners, group_starts)
    is_other_owner = owners != np.repeat(
        min_owners, np.diff(group_starts, append=len(owners))
    )
    min_targets = np.minimum.reduceat(
        np.where(is_other_owner, np.iinfo(np.int64).max, targets), group_starts
    )
    return min_owners, min_targets, np.logical_or.reduceat(is_other_owner, group_starts)


def assign_anchor_targets(texts_df: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the ``anchors`` shared by multiple ids and their ``homes``, per slab and bucket.

    Anchors are deduplicated within each slab to limit skew: even an anchor found in a third of
    all documents adds at most one entry per slab to its bucket.
    """

    def summarize_slab(slab: pa.RecordBatch) -> pa.RecordBatch:
        runs = compute_anchor_runs(slab["bytes"].to_pylist(), anchoring)
        order = np.argsort(runs.keys)
        key_starts = _find_run_starts(runs.keys[order])
        keys = runs.keys[order[key_starts]]
        doc_ids = slab["doc_id"].to_numpy()[runs.rows[order]]
        chunk_addresses = _get_chunk_addresses(slab, runs)[order]
        owners, targets, is_shared = _select_min_owner(
            doc_ids, chunk_addresses, key_starts
        )
        bucket_starts = _find_run_starts(keys >> 32)
        return pa.record_batch(
            {
                "bucket": keys[bucket_starts] >> 32,
                "slab": np.full(len(bucket_starts), slab["slab"][0].as_py()),
                "anchors": _to_list_array(bucket_starts, keys.astype(np.int32)),
                "owners": _to_list_array(bucket_starts, owners),
                "homes": _to_list_array(bucket_starts, targets),
                "shared": _to_list_array(bucket_starts, is_shared),
            }
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slab_starts = _find_run_starts(batch["slab"].to_numpy())
            for start, length in zip(
                slab_starts, np.diff(slab_starts, append=batch.num_rows)
            ):
                yield summarize_slab(batch.slice(start, length))

    def resolve_targets(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("slab").combine_chunks()
        anchors, owners, targets, is_shared_in_slab = (
            pc.list_flatten(bucket[name]).to_numpy() for name in bucket.column_names[2:]
        )
        slabs = bucket["slab"].to_numpy()[
            pc.list_parent_indices(bucket["anchors"]).to_numpy()
        ]
        order = np.argsort(anchors)
        anchor_starts = _find_run_starts(anchors[order])
        _, targets, has_other_owners = _select_min_owner(
            owners[order], targets[order], anchor_starts
        )
        group_ids = np.empty_like(order)
        group_ids[order] = np.repeat(
            np.arange(len(anchor_starts)), np.diff(anchor_starts, append=len(order))
        )
        is_shared = has_other_owners[group_ids] | is_shared_in_slab
        slab_starts = _find_run_starts(slabs[is_shared])
        return pa.table(
            {
                "slab": slabs[is_shared][slab_starts],
                "bucket": np.full(len(slab_starts), bucket["bucket"][0].as_py()),
                "anchors": _to_list_array(slab_starts, anchors[is_shared]),
                "homes": _to_list_array(slab_starts, targets[group_ids[is_shared]]),
            }
        )

    return (
        texts_df.mapInArrow(summarize_partition, _ANCHOR_SUMMARY_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve_targets, _ANCHOR_TARGETS_SCHEMA)
    )


def route_fragments(
    texts_df: DataFrame, targets_df: DataFrame, anchoring: Anchoring
) -> DataFrame:
    """Return the ``bytes`` and ``address`` of each run of consecutive windows with one ``home``.

    ``is_host`` is true if the fragment lies in its own target chunk. ``origin`` is copied from
    the source text.
    """

    def extract_fragments(slab: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        texts = slab["bytes"].to_pylist()
        shared_anchors = shared_anchors.combine_chunks()
        runs = compute_anchor_runs(texts, anchoring)
        buckets = (
            shared_anchors["bucket"]
            .take(pc.list_parent_indices(shared_anchors["anchors"]))
            .to_numpy()
        )
        keys = buckets << 32 | pc.list_flatten(
            shared_anchors["anchors"]
        ).to_numpy().view(np.uint32)
        key_indices = pc.index_in(runs.keys, pa.array(keys)).fill_null(-1).to_numpy()
        runs = AnchorRuns(*(column[key_indices >= 0] for column in runs))
        targets = pc.list_flatten(shared_anchors["homes"]).to_numpy()[
            key_indices[key_indices >= 0]
        ]

        chunk_addresses = _get_chunk_addresses(slab, runs)
        windows_skipped = runs.offsets - (np.cumsum(runs.counts) - runs.counts)
        first_runs = _find_run_starts(chunk_addresses, targets, windows_skipped)
        rows = runs.rows[first_runs]
        starts = runs.offsets[first_runs]
        ends = starts + np.add.reduceat(runs.counts, first_runs) + anchoring.window - 1
        spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
        fragments = [texts[row][start:end] for row, start, end in spans]
        return pa.table(
            {
                "origin": slab["origin"].take(rows),
                "doc_id": slab["doc_id"].take(rows),
                "address": slab["address"].to_numpy()[rows] + starts,
                "home": targets[first_runs],
                "is_host": targets[first_runs] == chunk_addresses[first_runs],
                "bytes": pa.array(fragments, pa.binary()),
            }
        )

    return (
        texts_df.groupBy("slab")
        .cogroup(targets_df.groupBy("slab"))
        .applyInArrow(extract_fragments, _FRAGMENTS_SCHEMA)
    )
