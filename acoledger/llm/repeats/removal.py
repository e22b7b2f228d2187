"""Exact substring deduplication (Lee et al., 2022) without a corpus-wide suffix array.

1. Anchors identify candidate duplicate fragments and route each to a target group, keyed by the
   ``home`` column (``routing``).
2. The distinct fragments of a batch of groups are split into shards, whose Burrows-Wheeler
   transforms are merged. Intervals that share a full-window prefix are duplicates (``bwt``).
3. A skewed group is split into parts, each merged with a replica of the group's host text. The
   host has the smallest id in the group, so every window it contains is resolved immediately. The
   unresolved text of the other fragments restarts at step 1, now anchored on full windows, which
   are guaranteed to occur in their hosts.
4. The duplicate ranges are cogrouped with their source documents and removed.

Each task holds one slab of text, one bucket of anchors or one merge in memory.
"""

from collections.abc import Iterator
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from acoledger.llm.expressions import text_or_empty
from acoledger.llm.repeats.bwt import find_repeated_ranges
from acoledger.llm.repeats.routing import (
    Anchoring,
    route_fragments,
    assign_anchor_targets,
)
from acoledger.llm.slabs import assign_slabs
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.joins import SaltSpec, join_lookup
from acoledger.session import settings_applied
from acoledger.sources.scratch import materialize

_MERGE_BATCH_BYTES = 1 << 16
_COPIES_PER_TASK = 4096
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUPLICATED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
# An address range to remove or, if ``bytes`` is not null, a fragment that is still unresolved.
_MERGE_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(("origin", "doc_id", "address", "end"), pa.int64()),
        "bytes": pa.binary(),
    }
)
# The corpus is shuffled several times, so delete each step's shuffle files once it is materialized.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class _Fragment(NamedTuple):
    home: int
    part: int
    is_final: bool
    origin: int
    doc_id: int
    address: int
    bytes: bytes


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 50, max_load: int = 1 << 18
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end
    exclusive) and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a character.
    Substrings are matched against the original input and never cross document boundaries. Skewed
    groups are split into parts of about ``max_load`` bytes of non-host fragments, which does not
    affect the result.

    Null text is treated as empty, and text is processed in full regardless of length. Rows that
    share an id are not deduplicated against each other, and rows with a null id are excluded from
    matching and keep their text. Other columns are ignored, and empty input produces empty output.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    text_bytes = text_or_empty().cast("binary").alias("bytes")
    binary_documents = documents.select(F.col("doc_id").cast("long"), text_bytes)
    with settings_applied(documents.sparkSession, _LOW_DISK_USAGE_CONF):
        texts = assign_slabs(
            derive_columns(binary_documents, n_bytes="bigint(length(bytes))")
        )
        unresolved = derive_columns(
            texts.where("doc_id IS NOT NULL"), origin="slab", address="position"
        )
        ranges = [project(unresolved.limit(0), "origin", "address", end="address")]
        for iteration in count():
            # The first iteration uses n-grams of whole 8-byte words, about two thirds of a window.
            gram_size = window if iteration else 8 * max(window // 12, 1)
            fragments = find_shared_fragments(
                unresolved, Anchoring(window, gram_size, seed=iteration)
            )
            if fragments is None:
                break
            merge_results = materialize(
                _merge_fragments(_in_parts(fragments, max_load), window), "repeats"
            )
            ranges.append(
                merge_results.where("bytes IS NULL").select("origin", "address", "end")
            )
            remaining = merge_results.where("bytes IS NOT NULL")
            unresolved = assign_slabs(
                derive_columns(remaining, n_bytes="end - address").drop("end")
            )
    cogrouped = texts.groupBy("slab").cogroup(union_by_name(ranges).groupBy("origin"))
    return cogrouped.applyInArrow(_remove_ranges, _DEDUPLICATED_SCHEMA)


def find_shared_fragments(texts: DataFrame, anchoring: Anchoring) -> DataFrame | None:
    """Materialize and return the candidate duplicate fragments, or None if there are none."""
    (n_windows,) = texts.selectExpr(
        f"sum(greatest(n_bytes - {anchoring.window - 1}, 0))"
    ).first()
    if not n_windows:
        return None
    anchoring = anchoring.sized_for(n_windows)
    anchor_targets = materialize(assign_anchor_targets(texts, anchoring), "homes")
    if anchor_targets.isEmpty():
        return None
    fragments = derive_columns(
        route_fragments(texts, anchor_targets, anchoring), load="length(bytes)"
    )
    return materialize(fragments, "fragments")


def _in_parts(fragments: DataFrame, max_load: int) -> DataFrame:
    """Hash each group's non-host fragments into parts and replicate the host's to every part."""
    non_host_fragments = fragments.where("NOT is_host")
    part_counts = aggregate(
        non_host_fragments, ["home"], n_parts=f"ceil(sum(load) / {max_load})"
    )
    with_part_counts = derive_columns(
        join_lookup(
            fragments,
            part_counts.where("n_parts > 1"),
            ["home"],
            salt=SaltSpec("address", 64),
        ),
        is_final="is_host OR n_parts IS NULL",
    )
    partitioned = derive_columns(
        with_part_counts, part="if(is_final, 0, pmod(xxhash64(address), n_parts))"
    )
    # A host may be needed in millions of parts, so spread the replication across tasks.
    replica_blocks = derive_columns(
        with_part_counts.where("is_host AND n_parts > 1"),
        block=f"explode(sequence(1, n_parts - 1, {_COPIES_PER_TASK}))",
    )
    host_replicas = derive_columns(
        replica_blocks.repartition("home", "block"),
        part=f"explode(sequence(block, least(block + {_COPIES_PER_TASK}, n_parts) - 1))",
    )
    return union_by_name([partitioned, host_replicas])


def _merge_fragments(fragments: DataFrame, window: int) -> DataFrame:
    """Run the BWT merge on each part, batching small parts together, and return the results."""

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in map(_Fragment, *batch.to_pydict().values())
        )
        buffered_parts, buffered_bytes = [], 0
        for _, part_fragments in groupby(rows, attrgetter("home", "part")):
            buffered_parts.append(list(part_fragments))
            buffered_bytes += sum(
                len(fragment.bytes) for fragment in buffered_parts[-1]
            )
            if buffered_bytes >= _MERGE_BATCH_BYTES:
                yield _compute_merge_results(buffered_parts, window)
                buffered_parts, buffered_bytes = [], 0
        yield _compute_merge_results(buffered_parts, window)

    repartitioned = fragments.select(*_Fragment._fields).repartition("home", "part")
    return repartitioned.sortWithinPartitions("home", "part").mapInArrow(
        merge_parts, from_arrow_schema(pa.schema(_MERGE_RESULT_TYPE))
    )


def _compute_merge_results(parts: list[list[_Fragment]], window: int) -> pa.RecordBatch:
    """Return the duplicate ranges and unresolved fragments for a batch of parts.

    Identical fragments enter the merge once, under their smallest ``doc_id``. Copies with a
    larger id are removed entirely.
    """
    min_doc_ids, texts_to_merge = {}, set()
    for part in parts:
        for fragment in part:
            min_doc_ids[fragment.bytes] = min(
                fragment.doc_id, min_doc_ids.get(fragment.bytes, 2**63)
            )
        distinct_texts = {fragment.bytes for fragment in part}
        if len(distinct_texts) > 1:
            texts_to_merge |= distinct_texts
    texts = sorted(texts_to_merge)
    repeated_ranges = (
        find_repeated_ranges(texts, [min_doc_ids[text] for text in texts], window)
        if texts
        else []
    )
    ranges_by_text = dict(zip(texts, repeated_ranges))

    def generate_results(fragment: _Fragment) -> Iterator[tuple]:
        *_, origin, doc_id, address, text = fragment
        ranges = (
            [(0, len(text))]
            if doc_id > min_doc_ids[text]
            else ranges_by_text.get(text, [])
        )
        for start, end in ranges:
            yield origin, None, address + start, address + end, None
        if not fragment.is_final:
            # Unresolved windows can overlap a duplicate range by up to window - 1 bytes.
            starts = [0, *(end - window + 1 for _, end in ranges)]
            ends = [*(start + window - 1 for start, _ in ranges), len(text)]
            for start, end in zip(starts, ends):
                if end - start >= window:
                    yield origin, doc_id, address + start, address + end, text[
                        start:end
                    ]

    rows = [
        result
        for part in parts
        for fragment in part
        for result in generate_results(fragment)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, _MERGE_RESULT_TYPE))


def _remove_ranges(texts: pa.Table, ranges: pa.Table) -> pa.Table:
    """Merge one slab's overlapping or adjacent ranges and remove them from its texts."""
    starts, ends = np.sort(ranges["address"].to_numpy()), np.sort(
        ranges["end"].to_numpy()
    )
    follows_gap = starts > np.append(-1, ends)[:-1]
    starts, ends = starts[follows_gap], ends[np.roll(follows_gap, -1)]
    addresses = texts["position"].to_numpy()
    index_bounds = np.searchsorted(
        starts, [addresses, pc.add(addresses, texts["n_bytes"]).to_numpy()]
    )
    spans, deduplicated_texts = [], []
    for text, address, lo, hi in zip(
        texts["bytes"].to_pylist(), addresses, *index_bounds
    ):
        span_starts, span_ends = (
            (offsets[lo:hi] - address).tolist() for offsets in (starts, ends)
        )
        spans.append(list(zip(span_starts, span_ends)))
        deduplicated_texts.append(
            b"".join(
                text[a:b] for a, b in zip([0, *span_ends], [*span_starts, len(text)])
            )
        )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": texts["n_bytes"],
            "spans": pa.array(spans, _RANGES_TYPE),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )
