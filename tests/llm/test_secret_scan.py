"""Tests for secret detection and redaction. All passwords, tokens and keys are synthetic."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from acoledger.llm.queries import secret_scan
from acoledger.llm.secret_scan.markov import fit_secret_model, transition_probabilities
from acoledger.llm.secret_scan.samples import build_labelled_samples
from acoledger.llm.secret_scan.spans import Scanner, find_secrets, redact_secrets
from acoledger.sources.tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

SAMPLES_SCHEMA = "value string, is_secret boolean"
BASE62 = string.ascii_letters + string.digits
BASELINE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_baseline_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, meets_min_length) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if meets_min_length(match)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def key(seed: int, length: int, alphabet: str = BASE62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 50)) for n in range(100, 400)]
    documents = with_conflicting_columns(make_corpus(spark, rows))
    return Scanner(fit_secret_model(build_labelled_samples(documents, 5_000)))


def compute_flagged_rate(scanner, values) -> float:
    return np.mean([bool(spans) for spans in scanner.spans(list(values))])


def test_baseline_spans_match_reference(spark, scanner):
    rng = random.Random(0)
    fragments = [
        *(
            "token",
            "Secret",
            "PASSWD",
            "password",
            "api_key",
            "apiKey",
            "ſecret",
            "toKen",
        ),
        *("=", ":", " = ", '"', "'", '": "', " ", "\n", "😀", "é", "-", ".", "x"),
        *(
            "AKIA",
            "AKIA0123456789ABC",
            "D",
            "0123abcd",
            "89ef",
            "f",
            "hunter2",
            "token=",
        ),
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n % 50))) for n in range(1500)
    ]
    results = find_secrets(
        with_conflicting_columns(make_corpus(spark, rows)), scanner
    ).collect()
    assert Counter(
        (doc_id, tuple(tuple(span)[:3] for span in spans if span.kind != "random"))
        for doc_id, spans in results
    ) == Counter((doc_id, find_baseline_spans(text)) for doc_id, text in rows)
    assert {span.kind for _, spans in results for span in spans} == {
        *BASELINE_RULES,
        "random",
    }


def test_transition_probabilities_sum_to_one_and_reflect_counts():
    counts = np.zeros((67, 67, 67))
    counts[1, 2, 3] = 1000
    probabilities = transition_probabilities(counts)
    assert probabilities.sum(-1) == pytest.approx(np.ones((67, 67)))
    p_observed, p_same_class, p_other_class = probabilities[1, 2, [3, 4, 60]]
    assert p_observed > 0.5 > p_same_class > 100 * p_other_class > 0


def test_batched_evidence_equals_max_substring_score(scanner):
    values = [
        "",
        "a",
        "read_the_file",
        key(1, 20),
        f"user/profile/{key(2, 24)}/edit",
        key(3, 9),
    ]

    def max_substring_score(value):
        step_scores = scanner.model.steps(value)
        offsets = range(len(value) + 1)
        return max(step_scores[start:end].sum() for start in offsets for end in offsets)

    assert list(scanner.model.evidence(values)) == list(
        map(max_substring_score, values)
    )


@pytest.mark.parametrize(
    "alphabet",
    [BASE62, BASE62 + "+/", "0123456789ABCDEF", string.ascii_lowercase + string.digits],
)
def test_detects_unseen_keys(scanner, alphabet):
    assert (
        compute_flagged_rate(scanner, (key(seed, 32, alphabet) for seed in range(2000)))
        >= 0.98
    )


def test_low_false_positive_rate_on_unseen_identifiers(spark, scanner):
    objects = (
        spark,
        spark.sparkContext,
        spark.range(1),
        np,
        np.testing,
        pytest,
        __builtins__,
    )
    identifiers = {name for obj in objects for name in dir(obj) if len(name) >= 16}
    assert len(identifiers) > 100
    assert compute_flagged_rate(scanner, identifiers) <= 0.01


def test_learns_secret_patterns_from_labelled_samples(spark):
    rows = [(key(n, 30, "ab" if n % 2 else "xz"), n % 2 == 1) for n in range(200)]
    edge_case_rows = [
        (None, True),
        ("", False),
        ("abababababab", None),
        ("é ü", True),
        rows[0],
    ]
    scanner = Scanner(
        fit_secret_model(
            create_local_relation(spark, rows + edge_case_rows, SAMPLES_SCHEMA), 150
        )
    )
    assert [len(spans) for spans in scanner.spans(["abba" * 5, "xzzx" * 5])] == [1, 0]
    with pytest.raises(ValueError, match="both secrets and ordinary"):
        fit_secret_model(create_local_relation(spark, rows[:1], SAMPLES_SCHEMA))


def test_redacts_secrets_and_preserves_clean_text(spark, scanner):
    redactions = {
        '😀 token = "correct-horse-battery" é': '😀 token = "[SECRET]" é',
        f"secret={key(1, 40, '0123456789abcdef')};": "secret=[SECRET];",
        f"Authorization: Bearer {key(2, 32)}.": "Authorization: Bearer [SECRET].",
        f"SESSION_COOKIE={key(3, 42, BASE62 + '+/')}== ok": "SESSION_COOKIE=[SECRET] ok",
        f"{generate_text(1, 30_000)} {key(4, 200_000)}": f"{generate_text(1, 30_000)} [SECRET]",
    }
    clean_texts = [
        "getCustomerAccountBalanceById(MAXIMUM_RETRY_ATTEMPTS, snapshot_2024_03_15)",
        "Donaudampfschifffahrtsgesellschaft INTERNATIONALIZATION password=short",
        " ".join(filler * 30 for filler in ("-", "_", "/", "+----", "x", "=")),
        "https://example.org/guides/getting-started/installing-on-windows",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    texts = [*redactions, *clean_texts]
    documents = with_conflicting_columns(make_corpus(spark, enumerate(texts)))
    redacted_df = redact_secrets(documents, scanner)
    assert redacted_df.dtypes == documents.dtypes
    expected = [
        (doc_id, redactions.get(text, text)) for doc_id, text in enumerate(texts)
    ]
    assert sorted(collect_multiset(redacted_df, "doc_id", "text")) == expected


def test_empty_table(spark):
    empty_df = make_corpus(spark, [])
    scanner = Scanner(fit_secret_model(build_labelled_samples(empty_df, 100)))
    assert (
        find_secrets(empty_df, scanner).collect()
        == redact_secrets(empty_df, scanner).collect()
        == []
    )


def test_model_adds_no_spans_to_plain_prose(spark, data_root):
    results = secret_scan(spark, str(data_root / "sf0.01")).collect()
    assert sum(row.n_assign for row in results) > 0
    assert not [
        row
        for row in results
        if row.n_added and not row.n_assign + row.n_access + row.n_hex
    ]
