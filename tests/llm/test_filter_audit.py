import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from acoledger.llm.filter_audit import CorpusFilter, audit_filters, get_standard_filters
from acoledger.llm.queries import filter_interactions
from acoledger.sources.tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    with_conflicting_columns,
    split_words,
)
from tests.support.comparison import SqlResults, assert_same_rows
from tests.support.session import without_broadcasts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(row, rows) -> set[str]:
    doc_id, text = row[0], row[1] or ""
    words = split_words(text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (k, doc_id) and k < doc_id and (t or "") == text
            for k, t, _ in rows
        ),
    }
    return {name for name, failed in checks.items() if failed}


def reference_filter_audit(rows, labels) -> Counter:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [(row[2] or "", row[0], get_failed_filters(row, rows)) for row in rows]
    steps, totals = [], Counter()
    for lang in {doc_lang for doc_lang, _, _ in evaluated}:
        for order in permutations("ABCDE"):
            remaining = lang_docs = [
                (doc_id, failed)
                for doc_lang, doc_id, failed in evaluated
                if doc_lang == lang
            ]
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_redundant = sum(name in failed for _, failed in lang_docs) - len(
                    removed
                )
                n_unique = sum(failed == {name} for _, failed in lang_docs)
                losses = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                counts = (len(remaining), len(removed), n_redundant, n_unique, *losses)
                steps.append((name, lang, "".join(order), step, *counts))
                totals[lang, name] += len(removed)
    return Counter(
        (lang, *rest, totals[lang, name], name) for name, lang, *rest in steps
    )


def make_boundary_rows():
    """Generate texts on both sides of every filter threshold, with duplicates across languages."""
    rng = random.Random(0)

    def make_text():
        n_words = rng.choice([5, 99, 100])
        n_distinct = rng.choice([3, 4, 79, 80, 100])
        word_template = rng.choice(["w{:08}", "W{:08}", "WW{:07}", "É{:08}"])
        words = (word_template.format(i % n_distinct) + " " for i in range(n_words))
        return "".join(words).replace("0", rng.choice("000#|"), 1)

    languages = ["en", "de", "", None]
    rows = [
        (rng.randrange(10, 300), make_text(), rng.choice(languages)) for _ in range(250)
    ]
    return rows + rows[:5] + [(*row, "odd") for row in EDGE_CASE_ROWS]


def test_metrics_match_reference_for_every_filter_order(spark):
    rows = make_boundary_rows()
    labels = [(n, n % 2, int(n % 3 == 0)) for n in range(200)]
    labels += [(11, 1, 1), (11, 1, 1), (None, 1, 1), (250, None, None)]
    documents = with_conflicting_columns(
        create_local_relation(spark, rows, DOCUMENTS_SCHEMA)
    )
    labels_df = with_conflicting_columns(
        create_local_relation(spark, labels, LABELS_SCHEMA), keep=("quality", "toxic")
    )
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    with without_broadcasts(spark):
        audit = audit_filters(
            documents, get_standard_filters(), "lang", labels_df, losses
        )
        assert collect_multiset(audit) == reference_filter_audit(rows, labels)


def test_two_filters_match_hand_computed_metrics(spark):
    rows = [
        (1, "a", "x"),
        (2, "a", "x"),
        (3, "long", "x"),
        (4, "long", "x"),
        (5, "b", "x"),
    ]
    filters = {"short": F.length("text") < 2, "copy": CorpusFilter.LATER_COPY}
    assert sorted(
        collect_multiset(
            audit_filters(create_local_relation(spark, rows, DOCUMENTS_SCHEMA), filters)
        )
    ) == [
        ("x", "copy>short", 1, 3, 2, 0, 1, 3, "copy"),
        ("x", "copy>short", 2, 1, 2, 1, 2, 5, "short"),
        ("x", "short>copy", 1, 2, 3, 0, 2, 5, "short"),
        ("x", "short>copy", 2, 1, 1, 1, 1, 3, "copy"),
    ]


def test_empty_input_and_invalid_arguments(spark):
    empty_df = create_local_relation(spark, [], DOCUMENTS_SCHEMA)
    assert audit_filters(empty_df, get_standard_filters()).collect() == []
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(empty_df, {})
    with pytest.raises(ValueError, match="need labels"):
        audit_filters(empty_df, get_standard_filters(), losses={"lost": F.lit(True)})


def test_job_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = SqlResults(sf_dir)["filter_interactions"]
    assert_same_rows(filter_interactions(spark, sf_dir).toArrow(), expected)
