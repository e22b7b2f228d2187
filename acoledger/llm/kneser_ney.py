"""Two class-conditional, byte-level Kneser-Ney models of words, with shared backoff.

Each byte of a word is predicted from up to seven preceding bytes in that word. These
highest-order n-grams are counted per class and discounted. The discounted probability mass backs
off to lower-order n-grams, whose continuation counts are shared by both classes. A sequence that
is rare or unseen in a class therefore gets the shared probability, and a known stem generalises
to new endings.

Each n-gram is packed into a 64-bit integer, big-endian and left-padded with zeros.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from acoledger.llm.text_blocks import WordBatch, split_at_offsets, iter_text_blocks
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.ranking import over
from acoledger.sources.scratch import materialize

NGRAM_ORDER = 8
# An n-gram seen at most this often in a class is rare and relies entirely on the shared counts.
CLASS_DISCOUNT = 3.0
SHARED_DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")

# These bytes never occur in valid UTF-8.
_WORD_START, _WORD_END = b"\xfe", b"\xff"
_BYTES_AT_ONCE = 1 << 22
_IS_WORD_BYTE = ~np.isin(
    range(256), list(f"\0{string.whitespace}{string.punctuation}".encode())
)
_SUFFIX_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(NGRAM_ORDER + 1)], np.uint64
)


def tokenize_words(texts: pa.Array) -> Iterator[WordBatch]:
    """Split texts on ASCII whitespace and punctuation, yielding one batch per block of texts."""
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b" ", b"")
    for block, text_offsets in iter_text_blocks(padded_texts, _BYTES_AT_ONCE):
        in_word = _IS_WORD_BYTE[block]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        word_offsets = np.append(0, np.cumsum(ends - starts))
        yield WordBatch(
            split_at_offsets(block[in_word], word_offsets),
            np.searchsorted(starts, text_offsets),
        )


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams of an array of words.

    For each occurrence, ``places`` holds its index in ``distinct`` and ``owners`` its word index.
    """

    distinct: np.ndarray
    places: np.ndarray
    owners: np.ndarray


def extract_ngrams(words: pa.Array) -> Ngrams:
    """Extract the longest n-gram ending at each byte of each word and at its end marker."""
    delimited = pc.binary_join_element_wise(
        _WORD_START, words.cast(pa.binary()), _WORD_END, b""
    )
    lengths = pc.binary_length(delimited).to_numpy()
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    starts = np.cumsum(lengths, dtype=np.int32) - lengths
    positions = np.arange(1, len(word_ids) + 1, dtype=np.int32) - starts[word_ids]
    padded = b"".join(
        [bytes(NGRAM_ORDER - 1), *delimited.to_numpy(zero_copy_only=False)]
    )
    ngrams = _SUFFIX_MASKS[np.minimum(positions, NGRAM_ORDER)]
    ngrams &= np.ndarray(len(word_ids), ">u8", padded, strides=1)
    ngram_ids, distinct = pd.factorize(
        ngrams[positions > 1].view(np.int64), size_hint=len(words)
    )
    return Ngrams(distinct, ngram_ids, word_ids[positions > 1])


def get_ngram_contexts(ngrams: np.ndarray) -> np.ndarray:
    """Return the context of each n-gram by dropping its last byte."""
    return (ngrams.view(np.uint64) >> np.uint64(8)).view(np.int64)


class LogRatios(NamedTuple):
    """The output of ``build_log_ratio_table`` as two hash tables for lookups within a task."""

    of_grams: pd.Series
    of_contexts: pd.Series

    @staticmethod
    def of(table: pa.Table) -> "LogRatios":
        ratios = pd.Series(table["log_ratio"].to_numpy(), table["key"].to_numpy())
        is_context = table["is_context"].to_numpy()
        return LogRatios(ratios[~is_context], ratios[is_context])

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood ratio of the toxic model to the ordinary model."""
        distinct, ngram_ids, word_ids = extract_ngrams(words)
        ratios = self.of_grams.reindex(distinct).to_numpy(copy=True)
        is_rare = np.isnan(ratios)
        ratios[is_rare] = self.of_contexts.reindex(
            get_ngram_contexts(distinct[is_rare]), fill_value=0
        )
        return np.bincount(word_ids, ratios[ngram_ids], len(words))


def _count_ngrams_by_class(examples: DataFrame) -> DataFrame:
    """Count highest-order n-grams per class, processing each distinct word once per block."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in range(len(CLASSES)):
                for words, _ in tokenize_words(
                    batch["text"].filter(pc.equal(batch["toxic"], label))
                ):
                    distinct, ngram_ids, word_ids = extract_ngrams(words.dictionary)
                    counts = np.zeros((len(CLASSES), len(distinct)), np.int64)
                    counts[label] = np.bincount(
                        ngram_ids, np.bincount(words.indices)[word_ids]
                    )
                    yield pa.record_batch([distinct, *counts], ["gram", *CLASSES])

    partial_counts_df = examples.mapInArrow(
        count_ngrams, "gram long, ordinary long, toxic long"
    )
    counts_df = aggregate(
        partial_counts_df, ["gram"], **{name: f"sum({name})" for name in CLASSES}
    )
    return derive_columns(counts_df, length="int(ceil(length(hex(gram)) / 2))")


def _ngram_suffix_expr(length: str) -> str:
    return f"gram & shiftrightunsigned(-1L, 64 - 8 * ({length}))"


def _count_continuations(ngrams_df: DataFrame) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram across both classes."""
    suffixes_df = project(ngrams_df, "gram", kept="explode(sequence(2, length))")
    distinct_df = aggregate(
        suffixes_df, [f"{_ngram_suffix_expr('kept')} AS gram", "kept - 1 AS length"]
    )
    count_exprs = dict.fromkeys(CLASSES, "count(*)")
    return aggregate(
        distinct_df,
        [f"{_ngram_suffix_expr('length')} AS gram", "length"],
        **count_exprs,
    )


def build_log_ratio_table(examples: DataFrame) -> DataFrame:
    """Fit both models on ``examples`` and return their log-probability ratios.

    ``examples`` has a ``text`` column and a ``toxic`` label of 0 or 1. Every n-gram is counted.
    For an n-gram that is rare in both classes, the shared probability cancels, leaving the ratio
    of its context's backoff weights. Each row therefore holds the ``log_ratio`` of a common n-gram
    or, if ``is_context`` is true, of all other bytes following its ``key``. The models agree on
    contexts that have no row. No grouping or join key has more than 256 rows.
    """
    ngrams_df = materialize(_count_ngrams_by_class(examples), "class-counts")
    counts_df = union_by_name(
        [
            derive_columns(ngrams_df, discount=f"{CLASS_DISCOUNT}D", is_shared="false"),
            derive_columns(
                _count_continuations(ngrams_df),
                discount=f"{SHARED_DISCOUNT}D",
                is_shared="true",
            ),
        ]
    )
    context = "shiftrightunsigned(gram, 8)"
    mass_exprs = {}
    for name in CLASSES:
        total, total_discount = (
            over(f"sum({n})", ["context"]) for n in (name, f"least({name}, discount)")
        )
        mass_exprs[f"{name}_kept"] = (
            f"greatest({name} - discount, 0) / greatest({total}, 1)"
        )
        mass_exprs[f"{name}_freed"] = (
            f"coalesce(try_divide({total_discount}, {total}), 1)"
        )
    weighted_df = derive_columns(
        derive_columns(counts_df, context=context), **mass_exprs
    )
    is_needed = f"is_shared OR greatest({', '.join(CLASSES)}) > discount"
    discounted_df = materialize(weighted_df.where(is_needed), "discounted")

    probability_exprs = {
        name: f"{name}_kept + {name}_freed * backoff" for name in CLASSES
    }
    order_dfs = []
    for length in range(1, NGRAM_ORDER + 1):
        order_df = discounted_df.where(f"length = {length}")
        if order_dfs:
            backoff_df = project(order_dfs[-1], suffix="gram", backoff="ordinary")
            order_df = derive_columns(
                order_df, suffix=_ngram_suffix_expr("length - 1")
            ).join(backoff_df, "suffix")
        else:
            order_df = derive_columns(order_df, backoff="1 / 256")
        columns = ("gram", "is_shared", "toxic_freed / ordinary_freed AS freed_ratio")
        order_dfs.append(
            materialize(
                project(order_df, *columns, **probability_exprs), "probabilities"
            )
        )

    common_df = union_by_name(order_dfs).where("NOT is_shared")
    ratio_dfs = (
        project(
            common_df,
            key=key,
            is_context=str(key == context),
            log_ratio=f"float(ln({ratio}))",
        )
        for key, ratio in (("gram", "toxic / ordinary"), (context, "freed_ratio"))
    )
    return materialize(union_by_name(ratio_dfs).distinct(), "log-ratios")
