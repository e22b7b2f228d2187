"""Quality filtering based on repetition counts and a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). Unigrams and bigrams are hashed into a fixed number of buckets, and one multinomial is
estimated from trusted documents and another from the whole corpus. A document's score is the mean
log ratio of its n-grams: near zero if it resembles trusted text, and strongly negative if its
n-grams occur in the corpus but not in trusted documents. Only built-in functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import (
    BARE_WORD_PATTERN,
    PUNCTUATION,
    WORD_PATTERN,
    nested_literal,
    let,
    find_all_matches,
    text_or_empty,
    total,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
# Drop a document if its n-grams are, on average, under two thirds as likely in trusted text.
MIN_LOG_RATIO = math.log(2 / 3)

# Captures a sliding window over words joined by single spaces, advancing one word per match.
_WINDOW_PATTERN = rf"\G(?=({' '.join(['[^ ]++'] * WINDOW_WORDS)}))[^ ]++ "


def _ngram_hashes(text: Column) -> Column:
    """Hash all unigrams and bigrams, case-sensitively. A run of punctuation is one token."""
    tokens = find_all_matches(text, f"{BARE_WORD_PATTERN}|[{PUNCTUATION}]+")
    return let(
        F.transform(tokens, lambda token: F.hash(token)),
        lambda unigrams: F.concat(
            unigrams,
            F.transform(
                unigrams, lambda unigram, i: F.hash(F.get(unigrams, i - 1), unigram)
            ),
        ),
    )


def fit_log_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int = 65_536,
    smoothing: float = 5.0,
    max_trusted: int = 200_000,
) -> list[float]:
    """Return each bucket's log probability ratio of trusted text to all ``documents``.

    ``trusted`` lists the ``doc_id`` of high-quality documents. At most ``max_trusted`` of them
    are sampled by hash to bound the broadcast size; the corpus counts include every document.
    Both distributions get pseudo-counts proportional to their size (``smoothing`` per bucket for
    trusted text), so sparse buckets have a ratio near one. With no trusted text, all ratios are one.
    """
    sampled_ids = (
        trusted.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    flagged_documents = documents.select("doc_id", "text").join(
        F.broadcast(sampled_ids.withColumn("is_trusted", F.lit(True))), "doc_id", "left"
    )
    bucket_counts = (
        flagged_documents.select(
            "is_trusted", F.explode(_ngram_hashes(text_or_empty())).alias("ngram")
        )
        .groupBy(F.pmod("ngram", buckets).alias("bucket"))
        .agg(F.count("is_trusted").alias("in_trusted"), F.count("*").alias("in_corpus"))
        .collect()
    )
    n_corpus_ngrams = sum(row.in_corpus for row in bucket_counts)
    trusted_fraction = sum(row.in_trusted for row in bucket_counts) / max(
        n_corpus_ngrams, 1
    )
    log_ratios = [0.0] * buckets
    for bucket, trusted_count, corpus_count in bucket_counts:
        ratio = (trusted_count + smoothing) / (
            corpus_count * trusted_fraction + smoothing
        )
        log_ratios[bucket] = round(math.log(ratio), 4)
    return log_ratios


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    def compute_mean(lookup: Column, ngrams: Column) -> Column:
        log_ratio_sum = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + lookup[F.pmod(ngram, len(log_ratios))],
        )
        return log_ratio_sum / F.greatest(F.size(ngrams), F.lit(1))

    return let(
        nested_literal(log_ratios, "array<double>"),
        lambda lookup: let(
            _ngram_hashes(text), lambda ngrams: compute_mean(lookup, ngrams)
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1))

        return total(F.transform(starts, count_newly_covered))

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        starts = let(F.sort_array(indexed_windows), find_duplicate_starts)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    return let(
        F.regexp_extract_all(F.array_join(words, " "), F.lit(_WINDOW_PATTERN), 1),
        count_from_windows,
    )


def assess_text_quality(
    text: Column, log_ratios: Sequence[float], min_log_ratio: float
) -> Column:
    """Return a struct of quality metrics and filter flags for ``text``; see ``score_quality``."""
    quality_metrics = let(
        find_all_matches(text, WORD_PATTERN),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        ),
    )

    def with_filter_flags(metrics: Column) -> Column:
        base_failed = (metrics["n_words"] < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
        )
        is_kept = ~base_failed & (metrics["log_ratio"] >= min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", is_kept)

    return let(quality_metrics, with_filter_flags)


def score_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Return each row's ``doc_id`` with quality metrics for its full text and two filter flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line), ``n_repeat_words`` (words in five-word windows that
    occur more than once) and ``log_ratio``. ``base_failed`` is true if there are fewer than ten
    words or over 20% of them are repeated. ``kept`` is true if the base rules pass and
    ``log_ratio`` is at least ``min_log_ratio``.

    Null text is treated as empty: all metrics are zero and the row fails. Rows with a null or
    duplicate id are scored normally, other columns are ignored, and empty input produces empty
    output.
    """
    quality = assess_text_quality(text_or_empty(), log_ratios, min_log_ratio)
    return documents.select("doc_id", quality.alias("quality")).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Filter to the rows that ``score_quality`` flags as ``kept``, preserving all columns."""
    return documents.filter(
        assess_text_quality(text_or_empty(), log_ratios, min_log_ratio)["kept"]
    )
