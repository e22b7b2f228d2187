"""Exact token counts, with long texts encoded as overlapping chunks across executors.

A tokenizer splits a text into words from left to right and encodes each word independently. A
chunk that starts mid-text may split its first words incorrectly, but once it starts a word at the
same offset as the full-text encoding, the two agree from there on. The first chunk is correct from
its start, so by induction any word start shared by two adjacent chunks is correct, provided that
truncating the left chunk cannot have moved it. The chunks are merged at that offset.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import text_or_empty
from acoledger.llm.tokens.libraries import Tokenizer, get_tokenizer_class
from acoledger.operators.frames import aggregate, project, union_by_name
from acoledger.operators.joins import join_lookup
from acoledger.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_SCHEMA = "digest string, seam int, start long, is_last boolean, chunk string"
_CHUNK_BOUNDARY_SCHEMA = (
    "digest string, seam int, ending map<long, long>, starting map<long, long>"
)
_WORD_STARTS_TYPE = pa.map_(pa.int64(), pa.int64())
_TEXT_BOUNDARY = -1


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``documents``.

    The count matches what the tokenizer's library returns for the whole ``text``, with no
    special tokens added. Texts longer than ``chunk_chars`` are encoded in chunks that overlap by
    ``overlap`` characters. A text whose chunks cannot be aligned is retried with a larger
    overlap, so only a single very long word can produce a large chunk.

    A null text is treated as empty, and invalid UTF-8 is replaced. Rows with a null or duplicate
    id are preserved, other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    tokenizer_class = get_tokenizer_class(tokenizer_path)
    payload = {"content": Path(tokenizer_path).read_bytes()}
    broadcast_payload = documents.sparkSession.sparkContext.broadcast(payload)

    def load_tokenizer() -> Tokenizer:
        """Cache the tokenizer on the broadcast value, so a worker reuses its word counts across tasks."""
        if "tokenizer" not in broadcast_payload.value:
            broadcast_payload.value["tokenizer"] = tokenizer_class(
                broadcast_payload.value["content"]
            )
        return broadcast_payload.value["tokenizer"]

    @F.arrow_udf("long")
    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for texts in batches:
            yield pa.array(tokenizer.count(texts), pa.int64())

    texts_df = documents.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    )
    texts_df = texts_df.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > chunk_chars
    short_df = texts_df.filter(~is_long).withColumn("n_tokens", count_unchunked("text"))
    long_df = texts_df.filter(is_long).withColumn("digest", F.sha2("text", 256))
    long_counts_df = _count_in_chunks(
        long_df.select("digest", "text"), load_tokenizer, chunk_chars, overlap
    )
    counts_df = union_by_name(
        [
            short_df.drop("text"),
            join_lookup(long_df.drop("text"), long_counts_df, ["digest"]),
        ]
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens")


def _count_in_chunks(
    texts_df: DataFrame,
    load_tokenizer: Callable[[], Tokenizer],
    chunk_chars: int,
    overlap: int,
) -> DataFrame:
    """Compute ``n_tokens`` per ``digest``, retrying unaligned texts with a larger overlap."""
    pending_df, aligned_dfs = texts_df, []
    while True:
        stride = max(chunk_chars, overlap)
        # distinct() deduplicates identical texts, and its shuffle spreads the chunks over the cluster.
        chunks_df = _split_into_chunks(pending_df, stride, overlap).distinct()
        counts_df = materialize(
            _merge_chunk_counts(
                _encode_chunk_boundaries(chunks_df, load_tokenizer, stride, overlap)
            ),
            "token-counts",
        )
        aligned_dfs.append(counts_df.filter("n_tokens IS NOT NULL"))
        unaligned_df = counts_df.filter("n_tokens IS NULL").select("digest")
        if unaligned_df.isEmpty():
            return union_by_name(aligned_dfs)
        pending_df = join_lookup(texts_df, unaligned_df, ["digest"], "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(texts_df: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Start a chunk every ``stride`` characters; ``seam`` is the index of its leading boundary."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, value in zip(batch["digest"].to_pylist(), batch["text"]):
                text = value.as_py()
                starts = range(0, max(len(text) - overlap, 1), stride)
                yield pa.record_batch(
                    {
                        "digest": [digest] * len(starts),
                        "seam": pa.array(range(len(starts)), pa.int32()),
                        "start": list(starts),
                        "is_last": [start == starts[-1] for start in starts],
                        "chunk": [
                            text[start : start + stride + overlap] for start in starts
                        ],
                    }
                )

    return texts_df.mapInArrow(split_batches, _CHUNK_SCHEMA)


def _encode_chunk_boundaries(
    chunks_df: DataFrame,
    load_tokenizer: Callable[[], Tokenizer],
    stride: int,
    overlap: int,
) -> DataFrame:
    """Encode each chunk and emit a row of word starts for each of its two boundaries.

    ``ending`` and ``starting`` map a text offset to the number of chunk tokens before it. The
    start and end of the text have no adjacent chunk, so there one chunk supplies both maps.
    """

    def build_boundary_rows(tokenizer: Tokenizer, row: dict) -> pa.RecordBatch:
        n_tokens, word_starts = tokenizer.encode(row["chunk"], range(overlap, stride))
        # The chunk may end inside a special token, and the preceding word looks ahead into it.
        safe_end = len(row["chunk"]) - tokenizer.longest_special
        stable_starts = [
            (offset, n_before)
            for offset, n_before in word_starts.items()
            if offset < safe_end
        ][:-2]
        head = [
            (row["start"] + offset, n_before)
            for offset, n_before in stable_starts
            if offset < overlap
        ]
        tail = [
            (row["start"] + offset, n_before)
            for offset, n_before in stable_starts
            if offset >= stride
        ]
        sentinel = [(_TEXT_BOUNDARY, 0)]
        start_boundary = (sentinel, sentinel) if row["seam"] == 0 else (None, head)
        end_boundary = (
            ([(_TEXT_BOUNDARY, n_tokens)], sentinel) if row["is_last"] else (tail, None)
        )
        ending, starting = zip(start_boundary, end_boundary)
        return pa.record_batch(
            {
                "digest": [row["digest"]] * 2,
                "seam": pa.array([row["seam"], row["seam"] + 1], pa.int32()),
                "ending": pa.array(ending, _WORD_STARTS_TYPE),
                "starting": pa.array(starting, _WORD_STARTS_TYPE),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer()
            for i in range(batch.num_rows):
                yield build_boundary_rows(tokenizer, batch.slice(i, 1).to_pylist()[0])

    return chunks_df.mapInArrow(encode_batches, _CHUNK_BOUNDARY_SCHEMA)


def _merge_chunk_counts(boundaries_df: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` per ``digest``; null if any two adjacent chunks share no word start.

    Each boundary adds the left chunk's tokens before the shared start and subtracts the right's.
    """
    paired_df = aggregate(
        boundaries_df,
        ["digest", "seam"],
        ending="any_value(ending, true)",
        starting="any_value(starting, true)",
    )
    deltas_df = project(
        paired_df,
        "digest",
        shared="array_max(array_intersect(map_keys(ending), map_keys(starting)))",
        gain="ending[shared] - starting[shared]",
    )
    return aggregate(
        deltas_df, ["digest"], n_tokens="if(count(gain) = count(*), sum(gain), NULL)"
    )
