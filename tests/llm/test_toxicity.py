import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from acoledger.llm.kneser_ney import build_log_ratio_table
from acoledger.llm.queries import read_table, toxicity_scores
from acoledger.llm.toxicity import fit_toxicity, compute_mean_log_ratios, score_toxicity
from acoledger.sources.tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, suffixes: str = "aeiou") -> str:
    """Generate text with five words replaced by synthetic toxic terms."""
    rng = random.Random(seed)
    words = generate_text(seed, 200).split()
    for i in rng.sample(range(200), 5):
        words[i] = "Grzk" + rng.choice(suffixes)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 200)
            ),
        )
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)] + [
        (None, 1),
        (1, None),
        (5, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_corpus(spark, rows + [(2, None), (3, "")])),
        create_local_relation(spark, labels, LABELS_SCHEMA),
    )


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\0\t-\r -/:-@\[-`{-~]+", (text or "").lower())


def extract_longest_ngrams(word: str) -> list[bytes]:
    padded = b"\xfe" + word.encode() + b"\xff"
    return [padded[:end][-8:] for end in range(2, len(padded) + 1)]


class ReferenceKneserNey:
    """Pure-Python reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, examples):
        self.own = [defaultdict(Counter), defaultdict(Counter)]
        self.shared = defaultdict(Counter)
        seen = set()
        for label, text in examples:
            for ngram in (
                ngram
                for word in split_normalized_words(text)
                for ngram in extract_longest_ngrams(word)
            ):
                self.own[label][ngram[:-1]][ngram[-1]] += 1
                seen |= {ngram[start:] for start in range(len(ngram) - 1)}
        for ngram in seen:
            self.shared[ngram[1:-1]][ngram[-1]] += 1

    def probability(self, ngram: bytes, counts, discount=3.0) -> float:
        if not ngram:
            return 1 / 256
        next_counts = counts[ngram[:-1]]
        backoff = self.probability(ngram[1:], self.shared, 0.75)
        discounted_count = max(next_counts[ngram[-1]] - discount, 0)
        backoff_mass = sum(min(n, discount) for n in next_counts.values())
        return (
            (discounted_count + backoff_mass * backoff) / next_counts.total()
            if next_counts
            else backoff
        )

    def mean_log_ratio(self, text: str | None) -> float | None:
        def word_log_ratio(word: str) -> float:
            non_toxic_prob, toxic_prob = (
                math.prod(
                    self.probability(ngram, counts)
                    for ngram in extract_longest_ngrams(word)
                )
                for counts in self.own
            )
            return math.log(0.99 * non_toxic_prob + 0.01 * toxic_prob) - math.log(
                non_toxic_prob
            )

        word_counts = Counter(split_normalized_words(text))
        total = sum(n * word_log_ratio(word) for word, n in word_counts.items())
        return total / word_counts.total() if word_counts else None


def test_mean_log_ratios_match_reference_with_broadcast_and_join(spark):
    examples = [
        (n % 2, generate_toxic_text(n).lower() if n % 2 else generate_text(n, 200))
        for n in range(30)
    ]
    examples += [(0, ""), (1, " . ")]
    reference = ReferenceKneserNey(examples)
    for context in (b"\xfe", b"\xfegrz", b"badefig", b"unheard"):
        probabilities = (
            reference.probability(context + bytes([byte]), reference.own[1])
            for byte in range(256)
        )
        assert sum(probabilities) == pytest.approx(1)

    log_ratio_table = build_log_ratio_table(
        create_local_relation(spark, examples, "toxic int, text string")
    )
    texts = [
        generate_toxic_text(1),
        generate_toxic_text(90, "xyz"),
        generate_text(91, 300),
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    expected = pytest.approx(
        dict(enumerate(map(reference.mean_log_ratio, texts))), abs=1e-7
    )
    documents = make_corpus(spark, enumerate(texts))
    assert (
        dict(compute_mean_log_ratios(documents, log_ratio_table).collect()) == expected
    )
    assert (
        dict(
            compute_mean_log_ratios(
                documents, log_ratio_table, max_broadcast_rows=0
            ).collect()
        )
        == expected
    )


def test_classifies_unseen_texts_and_inflections(spark, model):
    rows = [
        (0, generate_text(900, 200)),
        (0, generate_text(901, 8)),
        (1, generate_toxic_text(902)),
        (1, generate_toxic_text(903, "xyz")),
    ]
    rows.append((1, "grzka " * 50))
    for row in score_toxicity(make_corpus(spark, rows), model).collect():
        assert (row.score >= 0.5) == row.doc_id


def test_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(7, 20_000)
    scores = score_toxicity(
        make_corpus(spark, [(0, long_text), (1, long_text + " grzka")]), model
    )
    ratios = dict(scores.select("doc_id", "log_ratio").collect())
    assert ratios[1] > ratios[0]


def test_edge_case_rows(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in rows)
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0.0}
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_single_class_model_scores_zero(spark):
    documents = make_corpus(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(
        documents, create_local_relation(spark, [(6, 0)], LABELS_SCHEMA)
    )
    assert set(collect_multiset(score_toxicity(documents, model), "score")) == {(0.0,)}


def test_held_out_auc_and_error_rates_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    rows = labelled_df.dropna(subset="toxic").collect()
    non_toxic_scores, toxic_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (0, 1)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() >= 0.95
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 0] <= 0.2 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
