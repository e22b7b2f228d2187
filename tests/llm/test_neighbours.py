import numpy as np
import pytest

from acoledger.llm.neighbours.hashing import HashTables, Pairs
from acoledger.llm.neighbours.search import (
    find_top_k_per_block,
    find_nearest_neighbours,
)
from acoledger.sources.tables import create_local_relation
from tests.llm.support import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((3000, 16))
    neighbours = queries + 0.6 * rng.standard_normal(queries.shape)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    index = HashTables(16, 1.0, tables=4, hashes=8, probes=16, similarity=0.85)
    probed_buckets = index.probe_sequences(queries)
    hits = (probed_buckets == index.buckets(neighbours)[..., None]).sum((0, 1))
    assert hits[0] > hits[1] > hits[3] > hits[15] > 0
    assert all(len(set(sequence)) == 16 for sequence in probed_buckets[0])


def test_scores_each_candidate_once_across_hash_tables(spark):
    vectors = np.random.default_rng(2).standard_normal((400, 8)).astype(np.float32)
    index = HashTables(8, 6.0, tables=5, hashes=4, probes=3)
    collisions = (
        index.probe_sequences(vectors[:40])[:, None]
        == index.buckets(vectors)[..., None]
    )
    assert 0 < collisions.any((2, 3)).mean() < 1 < collisions.sum((2, 3)).mean()
    embeddings_df = create_local_relation(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    scored_df = find_top_k_per_block(
        embeddings_df, embeddings_df.filter("vec_id < 40"), index, k=400, block_rows=16
    )
    candidates = [
        (q, v) for q, v in np.argwhere(collisions.any((2, 3))).tolist() if q != v
    ]
    assert (
        sorted((row.query_id, row.vec_id) for row in scored_df.collect()) == candidates
    )


def test_tuning_prunes_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((1000, 32))
    queries, vectors = centres + 0.3 * rng.standard_normal((2, *centres.shape))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tuning_pairs, held_out_pairs = (
        Pairs(rows, rows, vectors) for rows in np.arange(1000).reshape(2, -1)
    )
    random_pairs = Pairs(*rng.integers(1000, size=(2, 5000)), vectors)
    index = HashTables(32, 1.0, tables=12, probes=8).tuned(
        queries, tuning_pairs, random_pairs, 0.95, 12
    )
    recall, candidate_rate = (
        rates[-1, -1]
        for rates in index.meeting_rates(queries, held_out_pairs, random_pairs)
    )
    assert recall >= 0.9 and candidate_rate <= 0.1


def test_recall_against_brute_force_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((3000, 24)) * rng.uniform(0.3, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_local_relation(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    neighbours = find_nearest_neighbours(
        embeddings_df, queries_df, 10, tuning_queries=100, block_rows=500
    ).collect()

    exact_scores = np.einsum("qd,vd->qv", vectors.astype(float), vectors.astype(float))
    np.fill_diagonal(exact_scores, -np.inf)
    ground_truth = {
        (q, v)
        for q in range(0, 3000, 10)
        for v in np.argsort(-exact_scores[q], kind="stable")[:10]
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], 1e-12)
        for row in neighbours
    )
    sorted_rows = sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.rank for row in sorted_rows] == list(range(1, 11)) * 300


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        *[(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [2.0]), (2, [2.0]), (3, [-1.0, 1.0])],
        *[(4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]), (None, [9.0, 9.0])],
        *[(8, [float("nan"), 1.0]), (9, [float("inf"), 1.0])],
    ]
    embeddings_df = with_conflicting_columns(
        create_local_relation(spark, rows, EMBEDDINGS_SCHEMA)
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 4, 6, 8)")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_table(spark):
    empty_df = create_local_relation(spark, [], EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
