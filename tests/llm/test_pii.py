"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from acoledger.llm.boosting import fit_trees, predict_log_odds, build_log_odds_sql
from acoledger.llm.pii.examples import generate_synthetic_examples
from acoledger.llm.pii.redaction import find_pii, fit_pii_model, redact_pii
from acoledger.sources.tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    collect_multiset,
    make_corpus,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(t, 10)) for t in luhn_terms) % 10 == 0
    )


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[200:], labels[200:], n_trees=10, depth=3)
    scores = predict_log_odds(trees, features[:200])
    assert ((scores > 0) == labels[:200]).mean() > 0.93
    features_df = create_local_relation(
        spark, [(row,) for row in features[:200].tolist()], "x array<double>"
    )
    sql_rows = features_df.selectExpr(
        f"{build_log_odds_sql(trees, 'x')} AS score"
    ).collect()
    assert [row.score for row in sql_rows] == pytest.approx(scores)


def test_baseline_spans_match_reference(spark, model):
    rng = random.Random(0)
    fragments = [
        *(
            "a@b.c",
            "@",
            "x_",
            ".",
            "-",
            " ",
            "+",
            "(",
            ")",
            "😀",
            "é",
            "\n",
            "1",
            "0",
            "255",
            "256",
        ),
        *(
            "10.0.0.1",
            "4111 1111 1111 1111",
            "+1 (202) 555-0100",
            "000000000000",
            "00000000000007",
        ),
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(800)
    ]
    spans_df = find_pii(
        with_conflicting_columns(make_corpus(spark, rows)).repartition(4), model
    )
    assert_native_plan(spans_df)
    assert Counter(
        (doc_id, tuple(tuple(span)[:3] for span in spans if span.is_base))
        for doc_id, spans in spans_df.collect()
    ) == Counter((doc_id, find_baseline_spans(text)) for doc_id, text in rows)


def test_redacts_pii_by_format_and_context(spark, model):
    redactions = {
        "😀 mail ann@example.com﻿ or 10.0.0.1.": "😀 mail [EMAIL]﻿ or [IP].",
        "10.0.0.1@example.com": "[EMAIL]",
        "ring (415) 555-0134 today": "ring [PHONE] today",
        "my phone is 4155550134": "my phone is [PHONE]",
        "SSN 536-22-8741.": "SSN [NATIONAL_ID].",
        "ann [at] example [dot] com": "[EMAIL]",
        "pay to DE89370400440532013000 soon": "pay to [BANK_ACCOUNT] soon",
        "and password=0a1b2c3d4e5f607182 then": "and password=[SECRET] then",
        "a@b.cc " * 5000: "[EMAIL] " * 5000,
    }
    clean_texts = [
        "order 4155550134 has shipped",
        "on 2024-03-15 at 10:45:30, version 2.0, pages 12-19",
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "tracking number 4111 1111 1111 1112 and 300.1.2.3",
        "Donaudampfschifffahrtsgesellschaft INTERNATIONALIZATION",
        "7" * 50_000 + " " + "a" * 50_000 + "@",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    texts = [*redactions, *clean_texts]
    documents = with_conflicting_columns(
        make_corpus(spark, enumerate(texts))
    ).repartition(4)
    redacted_df = redact_pii(documents, model)
    assert redacted_df.dtypes == documents.dtypes
    assert sorted(collect_multiset(redacted_df, "doc_id", "text", "n_chars")) == [
        (
            (doc_id, redactions[text], len(redactions[text]))
            if text in redactions
            else (doc_id, text, None)
        )
        for doc_id, text in enumerate(texts)
    ]


def test_fully_redacts_secrets_of_any_length(spark, model):
    rng = random.Random(1)
    alphanumerics = string.ascii_letters + string.digits
    templates = (
        "Authorization: Bearer {} ok",
        "sent as Bearer {}.",
        "with token={} and more",
    )
    tokens = [
        "".join(rng.choices(alphanumerics + symbols, k=length - 1)) + "x"
        for length in (200, 201, 260, 2000, 100_000)
        for symbols in ("", "+/", "-_.")
    ]
    rows = [
        (doc_id, template.format(token))
        for doc_id, template in enumerate(templates)
        for token in tokens
    ]
    redacted_df = redact_pii(make_corpus(spark, rows).repartition(4), model)
    expected = {
        (doc_id, template.format("[SECRET]"))
        for doc_id, template in enumerate(templates)
    }
    assert set(collect_multiset(redacted_df, "doc_id", "text")) == expected


def test_empty_table(spark, model):
    assert redact_pii(make_corpus(spark, []), model).collect() == []
