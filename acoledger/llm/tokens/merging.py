"""Apply a vocabulary's ranked BPE merges to a word's bytes using Spark's higher-order functions.

The result matches tiktoken: a word in the vocabulary becomes a single token, and any other word is
encoded by repeatedly merging the leftmost lowest-ranked pair. A token's rank is its id.
"""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acoledger.llm.expressions import let, prefix_scan, total
from acoledger.sources.tables import create_local_relation

Ranks = Mapping[bytes, int]

_NO_RANK = 2**31 - 1
_STRIDE = 7919
_MAX_SLICE_LENGTH = 2**30
# Bytes are decoded as Latin-1, so the next code point is free as a sentinel at both ends of a word.
_EDGE = 256
_RANK_MAP_SCHEMA = (
    "merges array<map<long, long>>, first_parts array<long>, unmergeable map<binary, int>,"
    " lengths array<int>"
)
_MERGE_STATE_SCHEMA = (
    "struct<kept: array<array<int>>, start: int, width: int, opening: int>"
)


class RankMap(NamedTuple):
    """A vocabulary stored as the single value of the ``literal`` DataFrame, with size metadata.

    ``is_all_merges`` is false if any token can only be produced by a whole-word match.
    """

    literal: DataFrame
    n_buckets: int
    longest_token: int
    is_all_merges: bool

    def word_ids(self, word: Column, literal_value: Column) -> Column:
        """Return the token ids of a non-empty word of any length, given the value of ``literal``."""
        word_bytes = word.cast("binary")

        def merge_chunk(chunk: Column) -> Column:
            tables = (
                F.array(literal_value[name]) for name in ("merges", "first_parts")
            )
            return F.zip_with(
                *tables, lambda a, b: _merge_bytes(chunk, a, b, self.n_buckets)
            )[0]

        merged_ids = _merge_in_chunks(
            word_bytes, merge_chunk, literal_value["lengths"], 4 * self.longest_token
        )
        whole_word_id = literal_value["unmergeable"][word_bytes]
        return F.when(whole_word_id.isNull(), merged_ids).otherwise(
            F.array(whole_word_id)
        )


def _find_merge_parts(token: bytes, ranks: Ranks) -> list[bytes]:
    """Return the two parts of a token's final merge, or more parts if merges cannot produce it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_RANK) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == _NO_RANK:
            break
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def build_rank_map(spark: SparkSession, ranks: Ranks) -> RankMap:
    """Build the lookup tables used to apply the merges.

    A token always forms from the same two parts, so their ids identify a merge. Spark's map lookup
    is a linear scan, so the merges are bucketed into an array of small maps by a hash of the pair.
    The bucket and the left id determine the right id, so the left id alone suffices as the map key.
    """
    sentinel_id = max(ranks.values()) + 1
    rank_by_pair = {}
    lengths = [0] * sentinel_id
    unmergeable = []
    for token, rank in ranks.items():
        lengths[rank] = len(token)
        parts = tuple(ranks[part] for part in _find_merge_parts(token, ranks))
        if len(parts) == 2:
            rank_by_pair[parts] = rank
        elif len(parts) > 2:
            unmergeable.append((token, rank))

    def pack_part(left: int, right: int) -> int:
        return rank_by_pair.get((left, right), _NO_RANK) << 32 | left

    merges = [[] for _ in range(1 << sentinel_id.bit_length())]
    for left, right in rank_by_pair:
        merges[(left * _STRIDE ^ right) % len(merges)].append(
            (left, pack_part(left, right))
        )
    byte_ids = [*(ranks[bytes([byte])] for byte in range(_EDGE)), sentinel_id]
    first_parts = [pack_part(*pair) for pair in product(byte_ids, repeat=2)]
    literal_df = create_local_relation(
        spark, [(merges, first_parts, unmergeable, lengths)], _RANK_MAP_SCHEMA
    )
    return RankMap(
        literal_df.select(F.struct("*")), len(merges), max(lengths), not unmergeable
    )


def _merge_bytes(
    raw_bytes: Column, merges: Column, first_parts: Column, n_buckets: int
) -> Column:
    """Merge bytes into token ids, in time quadratic in the number of bytes.

    Each part is packed into a long: the rank of merging it with the next part in the high bits, and
    its id in the low bits. The first minimum is thus the next merge, which updates only two elements.
    """

    def pack_part(left_id: Column, right_id: Column) -> Column:
        bucket = (left_id * _STRIDE).bitwiseXOR(right_id).bitwiseAND(n_buckets - 1)
        return F.coalesce(merges[bucket][left_id], left_id.bitwiseOR(_NO_RANK << 32))

    def unpack_id(part: Column) -> Column:
        return part.bitwiseAND(_NO_RANK)

    def merge_at(parts: Column, index: Column) -> Column:
        merged_id = F.shiftright(parts[index], 32)
        left_ids = F.array(unpack_id(parts[index - 1]), merged_id)
        right_ids = F.array(merged_id, unpack_id(parts[index + 2]))
        prefix = F.slice(parts, 1, index - 1)
        suffix = F.slice(parts, index + 3, _MAX_SLICE_LENGTH)
        return F.flatten(
            F.array(prefix, F.zip_with(left_ids, right_ids, pack_part), suffix)
        )

    def merge_best_pair(parts: Column, _: Column) -> Column:
        def merge_if_ranked(index: Column) -> Column:
            return F.when(
                parts[index] < _NO_RANK << 32, merge_at(parts, index)
            ).otherwise(parts)

        return let(
            F.array_position(parts, F.array_min(parts)).cast("int") - 1, merge_if_ranked
        )

    def extract_ids(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 2),
            lambda part: unpack_id(part).cast("int"),
        )

    def apply_merges(codes: Column) -> Column:
        next_codes = F.array_append(F.slice(codes, 2, _MAX_SLICE_LENGTH), _EDGE)
        initial_parts = F.zip_with(
            codes, next_codes, lambda a, b: first_parts[a * (_EDGE + 1) + b]
        )
        return F.aggregate(
            F.slice(codes, 4, _MAX_SLICE_LENGTH),
            initial_parts,
            merge_best_pair,
            extract_ids,
        )

    padded = F.concat(
        F.lit(chr(_EDGE)), F.decode(raw_bytes, "ISO-8859-1"), F.lit(chr(_EDGE))
    )
    return let(
        F.transform(F.split(padded, ""), lambda char: F.ascii(char)), apply_merges
    )


def _merge_in_chunks(
    raw_bytes: Column,
    merge_chunk: Callable[[Column], Column],
    lengths: Column,
    initial_width: int,
) -> Column:
    """Compute the result of ``merge_chunk`` on all the bytes, processing a long word in chunks.

    A token sequence is a word's encoding if and only if each adjacent pair, re-encoded alone, is
    unchanged. So the tokens in the first three quarters of a chunk are kept, and the next chunk
    starts after them. If its first token matches the previous chunk's token at that position, all
    adjacent pairs are valid. Otherwise the word is restarted with chunks four times as wide.
    """
    word_length = F.length(raw_bytes)

    def init_state(width: Column) -> Column:
        return F.struct(F.array(), F.lit(1), width, F.lit(None)).cast(
            _MERGE_STATE_SCHEMA
        )

    def get_token_lengths(ids: Column) -> Column:
        return F.transform(ids, lambda token_id: lengths[token_id])

    def update_state(state: Column, ids: Column) -> Column:
        start, width = state["start"], state["width"]

        def append_ids(kept_ids: Column, n_bytes: Column) -> Column:
            return F.struct(
                F.array_append(state["kept"], kept_ids).alias("kept"),
                (start + n_bytes).alias("start"),
                width.alias("width"),
                F.get(ids, F.size(kept_ids)).alias("opening"),
            )

        def take_prefix(end_offsets: Column) -> Column:
            return F.filter(ids, lambda _, i: end_offsets[i] <= width * 0.75)

        prefix_ids = let(
            prefix_scan(get_token_lengths(ids), lambda acc, x: acc + x), take_prefix
        )
        return (
            F.when(ids[0] != state["opening"], init_state(4 * width))
            .when(start + width > word_length, append_ids(ids, width))
            .otherwise(
                let(
                    prefix_ids,
                    lambda prefix: append_ids(
                        prefix, total(get_token_lengths(prefix), "int")
                    ),
                )
            )
        )

    def process_next_chunk(state: Column, _: Column) -> Column:
        ids = merge_chunk(F.substring(raw_bytes, state["start"], state["width"]))
        return F.when(state["start"] > word_length, state).otherwise(
            let(ids, partial(update_state, state))
        )

    # A chunk is four times as wide as the longest token, so each step advances at least half a chunk.
    steps = F.array_repeat(
        F.lit(0), 4 * ((word_length - 1) / initial_width).cast("int") + 1
    )
    return F.flatten(
        F.aggregate(steps, init_state(F.lit(initial_width)), process_next_chunk)["kept"]
    )
