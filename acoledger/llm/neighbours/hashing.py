"""p-stable locality-sensitive hashing (Datar et al., 2004) with multiprobe (Lv et al., 2007).

Stored vectors are scaled by the maximum norm and lifted onto the unit sphere with one extra
coordinate, and queries are normalised. Maximising the inner product is then equivalent to
minimising Euclidean distance (Neyshabur and Srebro, 2015), which Gaussian projections preserve.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from acoledger.llm.calibration import sigmoid

SLOT_WIDTHS = (1.5, 3.0, 6.0)
_PROBE_OFFSETS = np.array([-1, 0, 1])
# With this scale, the logistic function approximates the normal CDF to within 0.01.
_NORMAL_CDF_LOGISTIC_SCALE = 1.702


class Pairs(NamedTuple):
    """Query-vector pairs, given as row indices into the queries and ``vectors``."""

    query_rows: np.ndarray
    vector_rows: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class HashTables:
    """An LSH index of ``tables`` hash tables, each using ``hashes`` random projections.

    Each projection is quantised into slots of size ``width``. ``similarity`` is the expected
    cosine similarity between a query and its neighbours after lifting. With no hashes there is a
    single bucket, so the search is exact.
    """

    dimensions: int
    max_norm: float
    tables: int = 1
    hashes: int = 0
    probes: int = 1
    width: float = 3.0
    similarity: float = 0.5
    seed: int = 0

    def _functions(self) -> list[np.ndarray]:
        """Generate a direction, offset and multiplier for each hash and table.

        The multipliers combine the slots into one bucket ID. Parameters are drawn table by table,
        so an index with fewer tables is a prefix of one with more.
        """
        shape = (self.tables, self.hashes)
        direction_rng, offset_rng, multiplier_rng = np.random.default_rng(
            self.seed
        ).spawn(3)
        params = (
            direction_rng.standard_normal((*shape, self.dimensions + 1)) / self.width,
            offset_rng.random(shape),
            multiplier_rng.integers(2**62, size=shape),
        )
        return [param.swapaxes(0, 1) for param in params]

    def lift_stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)
        return np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each stored vector in each table."""
        directions, offsets, multipliers = self._functions()
        slots = np.floor(np.inner(self.lift_stored(vectors), directions) + offsets)
        return (slots.astype(np.int64) * multipliers).sum(1) + np.arange(self.tables)

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per query and table, most likely to hold a neighbour first.

        Each slot may be perturbed by one. Hashes are independent, so a beam search that keeps the
        best ``probes`` candidates after each hash is exact.
        """
        directions, offsets, multipliers = self._functions()
        expected = (
            self.similarity * np.inner(self.lift_queries(queries), directions) + offsets
        )
        stddev = np.sqrt(max(1 - self.similarity**2, 1e-4)) / self.width
        shape = (len(queries), self.tables, -1)
        costs = np.zeros((len(queries), self.tables, 1))
        buckets = np.zeros(costs.shape, np.int64) + np.arange(self.tables)[:, None]
        for means, factors in zip(
            expected.swapaxes(0, 1)[..., None], multipliers[..., None]
        ):
            slots = np.floor(means).astype(np.int64) + _PROBE_OFFSETS
            lower_cdf, upper_cdf = (
                sigmoid(_NORMAL_CDF_LOGISTIC_SCALE * (edge - means) / stddev)
                for edge in (slots, slots + 1)
            )
            neg_log_probs = -np.log(np.maximum(upper_cdf - lower_cdf, 1e-300))
            costs = (costs[..., None] + neg_log_probs[:, :, None]).reshape(shape)
            buckets = (buckets[..., None] + (slots * factors)[:, :, None]).reshape(
                shape
            )
            top_k = np.argsort(costs, kind="stable")[..., : self.probes]
            costs, buckets = (
                np.take_along_axis(arr, top_k, -1) for arr in (costs, buckets)
            )
        return buckets

    def meeting_rates(self, queries: np.ndarray, *pair_sets: Pairs) -> list[np.ndarray]:
        """Return a matrix of collision rates for each of ``pair_sets``.

        Entry ``[t - 1, p - 1]`` is the fraction of pairs that collide with ``t`` tables and ``p``
        probes, up to this index's ``tables`` and ``probes``.
        """
        probed_buckets = self.probe_sequences(queries)

        def compute_collision_rates(pairs: Pairs) -> np.ndarray:
            hits = (
                probed_buckets[pairs.query_rows]
                == self.buckets(pairs.vectors)[pairs.vector_rows, :, None]
            )
            first_hit = np.where(hits.any(-1), hits.argmax(-1), self.probes)
            min_first_hit = np.minimum.accumulate(first_hit, axis=1)
            return (min_first_hit[..., None] <= np.arange(hits.shape[-1])).mean(0)

        return list(map(compute_collision_rates, pair_sets))

    def tuned(
        self,
        queries: np.ndarray,
        true_pairs: Pairs,
        random_pairs: Pairs,
        min_recall: float,
        max_hashes: int,
    ) -> "HashTables":
        """Return the index that reaches ``min_recall`` with the fewest random collisions.

        Recall is measured on ``true_pairs`` and random collisions on ``random_pairs``. The result
        uses at most this index's tables and probes, and falls back to exact search if no
        configuration reaches the target.
        """
        lifted = self.lift_queries(queries)[true_pairs.query_rows], self.lift_stored(
            true_pairs.vectors
        )
        similarity = float(
            (lifted[0] * lifted[1][true_pairs.vector_rows]).sum(1).mean()
        )
        best_index = replace(self, tables=1, hashes=0)
        min_collision_rate = 1.0
        for width in SLOT_WIDTHS:
            for hashes in range(1, int(max_hashes * width / self.width) + 1):
                index = replace(self, hashes=hashes, width=width, similarity=similarity)
                recalls, collision_rates = index.meeting_rates(
                    queries, true_pairs, random_pairs
                )
                if recalls.max() < min_recall:
                    break
                collision_rates[recalls < min_recall] = np.inf
                if collision_rates.min() <= min_collision_rate:
                    tables, probes = np.add(
                        np.unravel_index(
                            collision_rates.argmin(), collision_rates.shape
                        ),
                        1,
                    )
                    best_index = replace(index, tables=int(tables), probes=int(probes))
                    min_collision_rate = collision_rates.min()
        return best_index
