"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

Each text is split into words (``cutting``). Each word is then split by the vocabulary's regex, and
the bytes of each match are merged by a fold over a literal rank map (``merging``). Frequent words
are encoded once and broadcast as a size-limited dictionary; the remaining rare words are encoded
inline. As a result, only word counts are shuffled, never texts or tokens.
"""

import base64
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import (
    find_all_matches,
    rewrite_with_literal,
    text_or_empty,
)
from acoledger.llm.tokens.cutting import (
    WordBatch,
    split_words,
    find_unmergeable_byte_pairs,
)
from acoledger.llm.tokens.merging import RankMap, Ranks, build_rank_map
from acoledger.llm.tokens.splitting import SPLIT_PATTERN
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.sources.scratch import materialize, new_scratch_path
from acoledger.sources.tables import create_local_relation

_MAX_FREQUENT_WORD_LENGTH = 32
_OUTPUT_BATCH_SIZE = 500
_LOOKUP_RESULT_SCHEMA = (
    "struct<ready: array<array<int>>, ready_packed: array<binary>, rare: array<string>>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping of token bytes to rank. A token's rank is its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def _encode_with_fold(vocabulary: RankMap, word: Column, value: Column) -> Column:
    matches = find_all_matches(word, SPLIT_PATTERN)
    return F.flatten(
        F.transform(matches, lambda match: vocabulary.word_ids(match, value))
    )


def _count_word_frequencies(
    texts_df: DataFrame, unmergeable_pairs: np.ndarray | None
) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in split_words(batch["text"], unmergeable_pairs):
                counts = np.bincount(words.indices)
                yield pa.record_batch(
                    {"word": words.dictionary.cast(pa.string()), "uses": counts}
                )

    short_words_df = texts_df.mapInArrow(count_words, "word string, uses long").filter(
        F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    )
    return aggregate(short_words_df, ["word"], uses="sum(uses)")


def _encode_frequent_words(
    word_counts_df: DataFrame, vocabulary: RankMap, limit: int
) -> list[bytes]:
    """Encode up to ``limit`` of the most frequent short words and return the Parquet file contents."""
    # Break ties by hash, since the words that occur exactly twice may alone exceed the limit.
    priority = "uses * 64 + pmod(hash(word), 64)"
    repeated_words_df = project(
        word_counts_df.filter("uses > 1"), "word", priority=priority
    )
    candidates_df = materialize(repeated_words_df, "words")
    histogram_df = derive_columns(
        aggregate(candidates_df, ["priority"], n_words="count(*)"),
        n_as_frequent="sum(n_words) OVER (ORDER BY priority DESC)",
    )
    (cutoff,) = (
        histogram_df.filter(f"n_as_frequent > {limit}").agg(F.max("priority")).first()
    )
    frequent_df = candidates_df.filter(F.col("priority") > (cutoff or 0))
    spark = word_counts_df.sparkSession
    repartitioned_df = frequent_df.repartition(spark.sparkContext.defaultParallelism)
    sorted_df = repartitioned_df.sortWithinPartitions("word").selectExpr(
        "word", "word AS ids"
    )
    encoded_df = rewrite_with_literal(
        sorted_df, "ids", vocabulary.literal, partial(_encode_with_fold, vocabulary)
    )
    path = new_scratch_path(spark, "dictionary")
    encoded_df.write.parquet(path, compression="zstd")
    return [
        file.content for file in spark.read.format("binaryFile").load(path).collect()
    ]


def _split_around_rare_words(
    words: pa.DictionaryArray, ids: pa.ListArray, text_starts: np.ndarray
) -> pa.StructArray:
    """Return each text's ``rare`` words and the runs of ``ready`` ids before, between and after them."""
    rare_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    rare_offsets = np.searchsorted(rare_indices, text_starts)
    run_offsets = ids.offsets.to_numpy()[
        np.sort(np.append(text_starts, rare_indices + 1))
    ]
    buffers = [
        None,
        pa.py_buffer(4 * run_offsets),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    runs = {
        "ready": pa.ListArray.from_arrays(run_offsets, ids.values),
        "ready_packed": pa.Array.from_buffers(
            pa.binary(), len(run_offsets) - 1, buffers
        ),
    }
    first_run_indices = rare_offsets + np.arange(len(text_starts))
    fields = {
        name: pa.ListArray.from_arrays(first_run_indices, values)
        for name, values in runs.items()
    }
    fields["rare"] = pa.ListArray.from_arrays(
        rare_offsets, words.take(rare_indices).cast(pa.string())
    )
    return pa.StructArray.from_arrays(fields.values(), fields)


def _look_up(word_batch: WordBatch, dictionary: pa.Table) -> Iterator[pa.StructArray]:
    """Look up a batch of words in the dictionary and yield the results in smaller batches of texts.

    The hash table is built from the batch's distinct words; the far larger dictionary probes it.
    """
    words, text_starts = word_batch
    distinct_words = words.dictionary.cast(pa.string())
    matched = dictionary.filter(pc.is_in(dictionary["word"], distinct_words))
    known_ids = (
        matched["ids"]
        .combine_chunks()
        .take(pc.index_in(distinct_words, matched["word"]))
    )
    for offset in range(0, len(text_starts) - 1, _OUTPUT_BATCH_SIZE):
        starts = text_starts[offset : offset + _OUTPUT_BATCH_SIZE + 1]
        word_slice = words[starts[0] : starts[-1]]
        yield _split_around_rare_words(
            word_slice, known_ids.take(word_slice.indices), starts - starts[0]
        )


def encode(
    documents: DataFrame, ranks: Ranks, max_frequent_words: int = 1_500_000
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching tiktoken's ``encode_ordinary``.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, the training shard format.
    ``max_frequent_words`` limits the size of the broadcast dictionary, whose words are at most 32
    bytes long, and does not affect the result.

    A null or empty text yields no ids, invalid UTF-8 is replaced, and texts and words are never
    truncated. Rows with a null or duplicate id are preserved, other columns are ignored, and empty
    input gives an empty result.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    vocabulary = build_rank_map(spark, ranks)
    unmergeable_pairs = (
        find_unmergeable_byte_pairs(ranks) if vocabulary.is_all_merges else None
    )
    word_counts_df = _count_word_frequencies(texts_df.select("text"), unmergeable_pairs)
    dictionary_files = _encode_frequent_words(
        word_counts_df, vocabulary, max_frequent_words
    )
    broadcast_files = spark.sparkContext.broadcast(dictionary_files)

    @F.arrow_udf(_LOOKUP_RESULT_SCHEMA)
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files = (
            pq.ParquetFile(pa.BufferReader(content))
            for content in broadcast_files.value
        )
        dictionary = pa.concat_tables(file.read(use_threads=False) for file in files)
        for batch in batches:
            for word_batch in split_words(batch, unmergeable_pairs):
                yield from _look_up(word_batch, dictionary)
            pa.default_memory_pool().release_unused()

    def encode_rare_words(rare_words: Column, value: Column) -> Column:
        return F.transform(
            rare_words, lambda word: _encode_with_fold(vocabulary, word, value)
        )

    lookup_df = texts_df.select("doc_id", look_up_words("text").alias("found")).select(
        "doc_id", "found.*"
    )
    byte_swap_expr = " | ".join(
        f"((id >> {bits}) & 255L) << {24 - bits}" for bits in (0, 8, 16, 24)
    )
    rare_packed_expr = f"unhex(concat_ws('', transform(own, id -> lpad(hex({byte_swap_expr}), 8, '0'))))"
    return project(
        rewrite_with_literal(lookup_df, "rare", vocabulary.literal, encode_rare_words),
        "doc_id",
        ids="""flatten(flatten(
            zip_with(ready, rare, (run, own) -> array(run, coalesce(own, array())))))""",
        packed=f"""binary(array_join(
            zip_with(ready_packed, rare, (run, own) -> string(concat(run, {rare_packed_expr}))), ''))""",
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a ``decoded`` column with the bytes that ``ids`` decodes to; null if ``ids`` is null."""
    tokens = {rank: token for token, rank in ranks.items()}
    pieces = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
    literal_df = create_local_relation(
        encoded_df.sparkSession, [(pieces,)], "pieces array<binary>"
    )
    # array_join only accepts strings, but concatenates them bytewise even if they are invalid UTF-8.
    literal_df = literal_df.select(F.col("pieces").cast("array<string>"))

    def concat_tokens(ids: Column, tokens_by_id: Column) -> Column:
        return F.array_join(
            F.transform(ids, lambda token_id: tokens_by_id[token_id]), ""
        ).cast("binary")

    df = encoded_df.withColumn("decoded", F.col("ids"))
    return rewrite_with_literal(df, "decoded", literal_df, concat_tokens)
