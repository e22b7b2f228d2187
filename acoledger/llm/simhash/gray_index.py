"""A Hamming-distance self-join over a Gray-order hierarchical index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (2015). Neighbours in Gray order share most of their leading bits. Each index
node stores the bits common to all its fingerprints, so the distance between two nodes is a lower
bound on the distance between their members, and whole subtrees can be pruned at once.

Shared leading bits alone prune too little among billions of fingerprints. Two fingerprints
within d bits match exactly on one of d + 1 blocks, so the index stores d + 1 rotations of each
fingerprint, one with each block as the prefix (``lead``), and nodes must also match on that prefix.

The sorted fingerprints are split into segments of bounded size, even if many share a prefix.
Levels above the segments are DataFrames that Spark traverses with joins. Levels within a pair
of segments are traversed by a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from acoledger.llm.simhash.segments import find_spanning_edges
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.sources.scratch import materialize

_FAN_OUT = 32
_SIGN_BIT = "shiftleft(1L, 63)"
_SEGMENT_SCHEMA = (
    "part long, ordinal long, turn int, ones long, zeros long, first_lead long, last_lead long, "
    "fingerprints binary"
)
_SUMMARY_COLUMNS = ("ones", "zeros", "first_lead", "last_lead")


def _rotate_left(value: str, bits: str) -> str:
    return f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, 64 - ({bits}))"


def gray_rank(value: str) -> str:
    """Return SQL for a bit pattern's rank in the reflected Gray code, as an unsigned long."""
    return (
        f"aggregate(array(1, 2, 4, 8, 16, 32), {value}, "
        "(rank, shift) -> rank ^ shiftrightunsigned(rank, shift))"
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, segment_size: int = 65_536
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct fingerprints within ``max_distance`` bits.

    Every such pair ends up in the same connected component. Each task reduces its pairs to a
    spanning forest, so a dense cluster of near-duplicates yields about one edge per member.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    prefix_bits = min(32, 64 // (max_distance + 1))
    segments_df = materialize(
        _build_segments(fingerprints_df, max_distance, prefix_bits, segment_size),
        "index",
    )
    n_partitions, segments_per_partition = segments_df.selectExpr(
        "coalesce(max(part), 0) + 1", "coalesce(max(ordinal), 0) + 1"
    ).first()
    segments_df = derive_columns(
        segments_df, node=f"part * {segments_per_partition} + ordinal"
    )
    pairs_df = _find_candidate_segment_pairs(
        segments_df.select("node", *_SUMMARY_COLUMNS),
        n_partitions * segments_per_partition,
        max_distance,
    )

    def search_segment_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *segments in zip(
                batch["turn"], batch["left"], batch["right"]
            ):
                left, right = (
                    np.frombuffer(segment.as_py(), np.uint64) for segment in segments
                )
                a, b = find_spanning_edges(left, right, max_distance, prefix_bits)
                rotations = np.full(len(a), rotation.as_py(), np.int32)
                yield pa.record_batch(
                    {"turn": rotations, "a": a.view(np.int64), "b": b.view(np.int64)}
                )

    joined_df = pairs_df.join(
        project(segments_df, "turn", a="node", left="fingerprints"), "a"
    ).join(project(segments_df, b="node", right="fingerprints"), "b")
    edges_df = joined_df.repartition("a", "b").mapInArrow(
        search_segment_pairs, "turn int, a long, b long"
    )
    return project(
        edges_df, a=_rotate_left("a", "64 - turn"), b=_rotate_left("b", "64 - turn")
    )


def _build_segments(
    fingerprints_df: DataFrame, max_distance: int, prefix_bits: int, segment_size: int
) -> DataFrame:
    """Split the rotated fingerprints into Gray-ordered segments, each with its common bits."""
    exploded_df = derive_columns(
        fingerprints_df,
        turn=f"explode(sequence(0, {max_distance * prefix_bits}, {prefix_bits}))",
    )
    rotated_df = project(
        exploded_df, "turn", rotated=_rotate_left("fingerprint", "turn")
    )
    ranked_df = derive_columns(
        derive_columns(rotated_df, rank=gray_rank("rotated")),
        order=f"rank ^ {_SIGN_BIT}",
        lead=f"shiftleft(bigint(turn), 32) | shiftrightunsigned(rank, {64 - prefix_bits})",
    )
    sorted_df = ranked_df.repartitionByRange("turn", "order").sortWithinPartitions(
        "turn", "order"
    )

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ordinal, (rotations, prefixes, values) in enumerate(
            _rebatch_by_key(batches, segment_size)
        ):
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "ordinal": [ordinal],
                    "turn": rotations[:1].astype(np.int32),
                    "ones": [np.bitwise_and.reduce(values)],
                    "zeros": [np.bitwise_and.reduce(~values)],
                    "first_lead": prefixes[:1],
                    "last_lead": prefixes[-1:],
                    "fingerprints": [values.tobytes()],
                }
            )

    return sorted_df.select("turn", "lead", "rotated").mapInArrow(
        summarize_segments, _SEGMENT_SCHEMA
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[np.ndarray]:
    """Regroup sorted rows into batches of up to ``max_rows`` with the same first-column value."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while (
            buffer.shape[1] >= max_rows or buffer.size and buffer[0, 0] != buffer[0, -1]
        ):
            end = min(max_rows, np.searchsorted(buffer[0], buffer[0, 0], "right"))
            yield buffer[:, :end]
            buffer = buffer[:, end:]
    if buffer.size:
        yield buffer


def _find_candidate_segment_pairs(
    nodes_df: DataFrame, level_width: int, max_distance: int
) -> DataFrame:
    """Return node pairs ``a`` <= ``b`` that may contain fingerprints within ``max_distance``.

    Node ids must be below ``level_width``. Only children of candidate pairs from the parent level
    are compared, so each candidate pair produces a bounded number of comparisons.
    """
    nodes_df = derive_columns(nodes_df, parent=f"node DIV {_FAN_OUT}")
    parents_df = aggregate(
        nodes_df,
        ["parent AS node"],
        ones="bit_and(ones)",
        zeros="bit_and(zeros)",
        first_lead="min(first_lead)",
        last_lead="max(last_lead)",
    )
    if level_width <= _FAN_OUT:
        parent_pairs_df = project(parents_df, a="node", b="node")
    else:
        parent_pairs_df = _find_candidate_segment_pairs(
            parents_df, -(-level_width // _FAN_OUT), max_distance
        )
    summary_expr = f"struct(node, {', '.join(_SUMMARY_COLUMNS)})"
    child_pairs_df = parent_pairs_df.join(
        project(nodes_df, a="parent", x=summary_expr), "a"
    ).join(project(nodes_df, b="parent", y=summary_expr), "b")
    candidates_df = child_pairs_df.filter(
        "x.node <= y.node AND x.last_lead >= y.first_lead "
        f"AND bit_count((x.ones & y.zeros) | (x.zeros & y.ones)) <= {max_distance}"
    )
    return project(candidates_df, a="x.node", b="y.node")
