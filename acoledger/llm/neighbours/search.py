"""Approximate nearest neighbour search by inner product, using multiprobe LSH.

Vectors and query probes are joined on bucket. Large buckets are split into vector blocks and
query blocks, so a task holds at most one block of each and no candidate is dropped. Each pair is
assigned to the first hash table in which it collides. This deduplicates candidates across tables
without a shuffle, so each one gets an exact score and is scored only once.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.neighbours.hashing import HashTables, Pairs
from acoledger.llm.sampling import hash_sample
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.joins import SaltSpec, join_lookup
from acoledger.operators.ranking import top_per_group
from acoledger.sources.scratch import materialize

_BATCH_ROWS = 256
_NUM_RANDOM_PAIRS = 20_000
_ENTRY_COLUMNS = {
    "id": "vec_id",
    "vector": "embedding",
    "key": "bucket",
    "earlier_keys": "earlier",
}
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``, keeping the minimum for duplicate ids.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null
    or non-finite component.
    """
    valid_df = embeddings.select("vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
           AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    return aggregate(valid_df, ["bigint(vec_id) AS vec_id"], embedding="min(embedding)")


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    tables: int = 12,
    probes: int = 8,
    target_recall: float = 0.95,
    tuning_queries: int = 200,
    tuning_vectors: int = 1000,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Both inputs need
    ``vec_id`` and ``embedding``; see ``get_valid_vectors`` for how invalid and duplicate rows are
    handled. A query never matches its own id, ties are broken by the smaller id, and shorter
    vectors are zero-padded. Other columns are ignored, and an empty input gives an empty result.

    Every vector is indexed. The slot width and the numbers of hashes, ``tables`` and ``probes``
    (capped at the given values) are tuned to minimize the pairs scored at ``target_recall``.
    Tuning uses the exact neighbours of up to ``tuning_queries`` queries, plus ``tuning_vectors``
    vectors, both sampled by hash. Queries with fewer than ``k`` candidates fall back to exact
    search.
    """
    vectors = materialize(get_valid_vectors(embeddings), "vectors")
    valid_queries = materialize(get_valid_vectors(queries), "queries")
    n_vectors, dimensions, max_norm = vectors.selectExpr(
        "count(*)",
        "max(size(embedding))",
        "sqrt(max(aggregate(embedding, 0D, (so_far, x) -> so_far + double(x) * x)))",
    ).first()
    (query_dimensions,) = valid_queries.selectExpr("max(size(embedding))").first()
    exact_index = HashTables(
        max(dimensions or 1, query_dimensions or 1), max_norm or 1.0
    )

    def search(query_df: DataFrame, index: HashTables) -> DataFrame:
        matches = find_top_k_per_block(vectors, query_df, index, k, block_rows)
        ranked = top_per_group(
            matches, ["query_id"], ["score DESC", "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    query_sample = materialize(
        hash_sample(valid_queries, tuning_queries, "vec_id"), "sample"
    )
    ground_truth = vectors.join(
        F.broadcast(search(query_sample, exact_index)), "vec_id"
    ).toArrow()
    index = exact_index
    if ground_truth.num_rows:
        vector_sample = hash_sample(vectors, tuning_vectors, "vec_id").toArrow()
        pairs = _build_tuning_pairs(
            query_sample.toArrow(), ground_truth, vector_sample, exact_index.dimensions
        )
        max_index = replace(exact_index, tables=tables, probes=probes)
        index = max_index.tuned(
            *pairs, target_recall, max_hashes=n_vectors.bit_length()
        )

    neighbours = materialize(search(valid_queries, index), "neighbours")
    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    fallback_queries = valid_queries.join(
        complete_ids, valid_queries.vec_id == complete_ids.query_id, "left_anti"
    )
    if not index.hashes or fallback_queries.isEmpty():
        return neighbours
    return union_by_name(
        [
            neighbours.join(complete_ids, "query_id", "left_semi"),
            search(fallback_queries, exact_index),
        ]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_tuning_pairs(
    queries: pa.Table, ground_truth: pa.Table, vector_sample: pa.Table, dimensions: int
) -> tuple[np.ndarray, Pairs, Pairs]:
    """Return the query matrix, the true neighbour pairs and random query-vector pairs."""
    queries, vector_sample = queries.sort_by("vec_id"), vector_sample.sort_by("vec_id")
    ground_truth = ground_truth.sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    query_matrix, neighbour_matrix, sample_matrix = (
        _to_matrix(table["embedding"], dimensions)
        for table in (queries, ground_truth, vector_sample)
    )
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    random_indices = np.random.default_rng(0).integers(
        [len(query_matrix), len(sample_matrix)], size=(_NUM_RANDOM_PAIRS, 2)
    )
    return (
        query_matrix,
        Pairs(query_indices, np.arange(len(neighbour_matrix)), neighbour_matrix),
        Pairs(*random_indices.T, sample_matrix),
    )


def _hash_to_buckets(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> Column:
    """Hash each row's ``embedding`` to one array of buckets per hash table."""

    @F.arrow_udf("array<array<long>>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_lists = []
        for start in range(0, len(vectors), _BATCH_ROWS):
            batch = _to_matrix(vectors.slice(start, _BATCH_ROWS), dimensions)
            bucket_lists.extend(np.atleast_3d(hash_fn(batch)).tolist())
        return pa.array(bucket_lists, pa.list_(pa.list_(pa.int64())))

    return compute_buckets("embedding")


def find_top_k_per_block(
    vectors: DataFrame, queries: DataFrame, index: HashTables, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` unseen candidates per block of each probed bucket."""
    hashed = union_by_name(
        df.withColumns(
            {
                "is_query": F.lit(is_query),
                "buckets": _hash_to_buckets(hash_fn, index.dimensions),
            }
        )
        for df, is_query, hash_fn in (
            (vectors, False, index.buckets),
            (queries, True, index.probe_sequences),
        )
    )
    per_table = project(
        materialize(hashed, "hashed"), "*", "posexplode(buckets) AS (table, own)"
    )
    entries = derive_columns(
        per_table, earlier="flatten(slice(buckets, 1, table))", bucket="explode(own)"
    )
    block_counts = aggregate(
        entries,
        ["bucket"],
        vector_blocks=f"int(ceil(count_if(NOT is_query) / {block_rows}))",
        query_blocks=f"int(ceil(count_if(is_query) / {block_rows}))",
    )
    matched_buckets = materialize(
        block_counts.filter("vector_blocks > 0 AND query_blocks > 0"), "buckets"
    )
    entries = join_lookup(
        entries, matched_buckets, ["bucket"], "inner", SaltSpec("vec_id")
    )

    def group_by_block(is_query: bool, side: str, other_side: str):
        block_columns = {
            f"{side}_block": f"pmod(hash(vec_id), {side}_blocks)",
            f"{other_side}_block": f"explode(sequence(0, {other_side}_blocks - 1))",
        }
        side_entries = entries.filter(F.col("is_query") == is_query)
        with_blocks = project(side_entries, **_ENTRY_COLUMNS, **block_columns)
        return with_blocks.groupBy("key", "vector_block", "query_block")

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _find_top_k_matches(query_block, vector_block, index.dimensions, k)

    cogrouped = group_by_block(True, "query", "vector").cogroup(
        group_by_block(False, "vector", "query")
    )
    return cogrouped.applyInArrow(rerank, _MATCHES_SCHEMA)


def _already_probed_mask(query_block: pa.Table, vector_block: pa.Table) -> np.ndarray:
    """Return a query-by-vector mask of the pairs that collided in an earlier hash table."""
    query_keys, vector_keys = (
        pc.list_flatten(block["earlier_keys"]).to_numpy()
        for block in (query_block, vector_block)
    )
    buckets, codes = np.unique(np.append(query_keys, vector_keys), return_inverse=True)
    is_probed = np.zeros((len(buckets), len(query_block)), bool)
    is_probed[
        codes[: len(query_keys)].reshape(len(query_block), -1).T,
        np.arange(len(query_block)),
    ] = True
    return is_probed[codes[len(query_keys) :].reshape(len(vector_block), -1)].any(1).T


def _find_top_k_matches(
    query_block: pa.Table, vector_block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` in one block, skipping pairs seen in an earlier table."""
    vector_block = vector_block.sort_by("id")
    vector_ids = vector_block["id"].to_numpy()
    vectors = _to_matrix(vector_block["vector"], dimensions)
    matches = [(vector_ids[:0], vector_ids[:0], np.zeros(0))]
    for start in range(0, len(query_block) if len(vector_block) else 0, _BATCH_ROWS):
        batch = query_block.slice(start, _BATCH_ROWS)
        query_ids = batch["id"].to_numpy()
        queries = _to_matrix(batch["vector"], dimensions)
        new_pair_mask = ~_already_probed_mask(batch, vector_block) & (
            query_ids[:, None] != vector_ids
        )
        for query_id, query, is_new in zip(query_ids, queries, new_pair_mask):
            # Unlike a BLAS product, einsum's summation order doesn't depend on the row's position.
            scores = np.einsum("vd,d->v", vectors[is_new], query)
            kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            (candidates,) = (scores >= kth_score).nonzero()
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            matches.append(
                (query_id.repeat(len(top_k)), vector_ids[is_new][top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )
