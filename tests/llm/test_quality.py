import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from acoledger.llm.quality import drop_low_quality, fit_log_ratios, score_quality
from acoledger.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    collect_multiset,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BASELINE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_baseline_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "é#",
        "<😀>\t",
        "\r\n",
        "\xa0",
        "&& ",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_corpus(spark, rows)).repartition(2), [0.0]
    )
    assert_native_plan(scored_df)
    assert collect_multiset(scored_df, "doc_id", *BASELINE_COLUMNS) == Counter(
        (k, *reference_metrics(t)) for k, t in rows
    )


def test_log_ratios_match_unhashed_ngram_reference(spark):
    rng = random.Random(2)
    vocabularies = (["the ", "The ", "cat", ". ", " é\n"], ["the ", "$$ ", "BUY ", "!"])
    texts = [" ".join(rng.choices(vocabularies[n % 2], k=n)) for n in range(60)] + [
        None
    ]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[.$!]+", text or "")
        return [*tokens, *pairwise(["start", *tokens])]

    corpus_counts = Counter(gram for text in texts for gram in extract_ngrams(text))
    trusted_counts = Counter(
        gram for text in texts[::4] for gram in extract_ngrams(text)
    )
    trusted_fraction = trusted_counts.total() / corpus_counts.total()

    def mean_log_ratio(text):
        log_ratios = [
            math.log(
                (trusted_counts[g] + 5) / (corpus_counts[g] * trusted_fraction + 5)
            )
            for g in extract_ngrams(text)
        ]
        return sum(log_ratios) / max(len(log_ratios), 1)

    documents = make_corpus(spark, enumerate(texts))
    scored_df = score_quality(
        documents, fit_log_ratios(documents, documents.filter("doc_id % 4 = 0"))
    )
    expected = dict(enumerate(map(mean_log_ratio, texts)))
    assert dict(scored_df.select("doc_id", "log_ratio").collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_keeps_document_at_exact_repetition_threshold(spark):
    def make_text(n_words):
        return "a b c d e - a b c d e " + " ".join(map(str, range(n_words - 11)))

    scored_df = score_quality(
        make_corpus(spark, [(50, make_text(50)), (49, make_text(49))]), [0.0]
    )
    assert set(collect_multiset(scored_df, "doc_id", "n_repeat_words", "kept")) == {
        (50, 10, True),
        (49, 10, False),
    }


def test_drops_corrupted_text_missed_by_baseline_and_keeps_unlabelled_prose(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(60)]
    # Synthetic text, deliberately corrupted.
    corrupted_rows = [
        (doc_id, generate_text(doc_id, 150).replace(" ", " ~~ "))
        for doc_id in range(60, 70)
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, clean_rows + corrupted_rows)
    )
    log_ratios = fit_log_ratios(documents, spark.range(20).toDF("doc_id"))
    filtered_df = drop_low_quality(documents, log_ratios)
    assert filtered_df.columns == documents.columns
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)


def test_applies_only_baseline_rules_without_trusted_documents(spark):
    documents = make_corpus(spark, EDGE_CASE_ROWS)
    log_ratios = fit_log_ratios(documents, spark.range(0).toDF("doc_id"), buckets=64)
    assert score_quality(documents, log_ratios).filter("kept = base_failed").isEmpty()


def test_empty_table(spark):
    empty_df = make_corpus(spark, [])
    assert (
        score_quality(
            empty_df, fit_log_ratios(empty_df, empty_df, buckets=64)
        ).collect()
        == []
    )


def test_predictions_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        documents, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    held_out_df = score_quality(documents, log_ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        held_out_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
