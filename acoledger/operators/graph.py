"""Iterative graph algorithms over edge lists.

Both converge in a number of iterations that is logarithmic in the longest path. Each iteration
is materialized to scratch storage, so losing an executor recomputes only that iteration.
"""

from pyspark.sql import DataFrame

from acoledger.operators.frames import aggregate, project, union_by_name, unpivot_rows
from acoledger.operators.joins import join_null_safe
from acoledger.sources.scratch import materialize


def _materialize_iteration(paths: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(paths, "pass")
    return materialized_df, materialized_df.filter("is_done").count()


def follow_chains(successors: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node by following ``successor`` pointers.

    ``successors`` has one row per node. The result has ``node``, ``terminal`` and ``hops``;
    the last two are null for a node that is in a cycle or leads into one.

    Uses pointer jumping: each iteration doubles the distance a pointer spans. An unresolved
    acyclic chain always has a node within reach of the next iteration, so once an iteration
    resolves no new nodes, all remaining nodes are in or lead into cycles.
    """
    edges = materialize(successors, "successors")
    non_terminal_nodes = project(edges, successor="node", goes_on="true")
    paths, resolved_count = _materialize_iteration(
        project(
            join_null_safe(edges, non_terminal_nodes, ["successor"]),
            "node",
            reached="successor",
            hops="1L",
            is_done="goes_on IS NULL",
        )
    )
    previous_resolved_count = 0
    while resolved_count > previous_resolved_count:
        next_hops = project(
            paths, reached="node", beyond="struct(reached AS id, hops, is_done)"
        )
        extended_paths = project(
            join_null_safe(paths.filter("NOT is_done"), next_hops, ["reached"]),
            "node",
            reached="beyond.id",
            hops="hops + beyond.hops",
            is_done="beyond.is_done",
        )
        previous_resolved_count = resolved_count
        paths, resolved_count = _materialize_iteration(
            union_by_name([paths.filter("is_done"), extended_paths])
        )
    return project(
        paths,
        "node",
        terminal="if(is_done, reached, NULL)",
        hops="if(is_done, hops, NULL)",
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate(edges, ["node"], lowest="least(node, min(neighbour))")
    return join_null_safe(edges, min_neighbours, ["node"])


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its component's minimum id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until every component is a star centred on its
    minimum id. Neighbours are aggregated with ``min`` and joined back, never collected into
    a list, so the edges of a high-degree node stay distributed across tasks.
    """
    canonical_edges = aggregate(
        input_edges, ["greatest(a, b) AS node", "least(a, b) AS neighbour"]
    )
    initial_edges = materialize(canonical_edges, "links")
    edges = initial_edges.filter("node != neighbour")
    while not _is_star_forest(edges):
        symmetric_edges = union_by_name(
            [edges, project(edges, node="neighbour", neighbour="node")]
        )
        large_star = project(
            _with_min_neighbour(symmetric_edges).filter("neighbour > node"),
            node="neighbour",
            neighbour="lowest",
        )
        small_star = aggregate(
            _with_min_neighbour(materialize(large_star, "pass")),
            ["if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"],
        )
        edges = materialize(small_star, "pass")
    nodes = project(initial_edges, node="explode(array(node, neighbour))")
    return aggregate(
        union_by_name([edges, nodes]), ["node"], component="least(node, min(neighbour))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = unpivot_rows(
        edges,
        [],
        [{"id": "node", "is_leaf": "true"}, {"id": "neighbour", "is_leaf": "false"}],
    )
    degrees = aggregate(
        endpoints, ["id"], is_tangled="bool_or(is_leaf) AND count(*) > 1"
    )
    return degrees.filter("is_tangled").isEmpty()
