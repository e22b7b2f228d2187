"""End-to-end pipeline tests. The corpus and its email addresses are synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from acoledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 120), "ab"[doc_id % 2]) for doc_id in range(100, 140)
]
DEFECTIVE_ROWS = [
    (200, CLEAN_ROWS[0][1], "a"),
    (201, CLEAN_ROWS[2][1].upper().replace("É", "é").replace("Ñ", "ñ"), "a"),
    (202, generate_text(202, 120).replace(" ", " ~~ "), "a"),
    (203, generate_text(203, 120) + " ann@example.com", "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [(*row, None) for row in EDGE_CASE_ROWS]
    documents = with_conflicting_columns(
        make_corpus(spark, CLEAN_ROWS + DEFECTIVE_ROWS + edge_case_rows)
    )
    documents.coalesce(2).write.parquet(str(path / "documents.parquet"))
    trusted_ids = [*range(100, 120), EDGE_CASE_ROWS[-1][0]]
    labels = documents.filter(documents.doc_id.isin(trusted_ids)).selectExpr(
        "doc_id", "1 AS quality"
    )
    labels.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_applies_every_stage(spark, folder):
    row_counts = collect_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256"
    )

    def count_copies(doc_id, text):
        return row_counts[doc_id, sha256(text.encode()).hexdigest()]

    # Source a has the highest weight, so each of its documents is sampled twice.
    assert all(
        count_copies(doc_id, text) == 2
        for doc_id, text, source in CLEAN_ROWS
        if source == "a"
    )
    assert count_copies(203, generate_text(203, 120) + " [EMAIL]") == 2
    assert count_copies(*EDGE_CASE_ROWS[-1]) >= 1
    assert not {doc_id for doc_id, _ in row_counts} & {1, 2, 3, 4, 7, -8, 200, 201, 202}


def test_empty_table_preserves_schema_between_stages(spark, folder):
    df = empty_df = materialize(with_conflicting_columns(make_corpus(spark, [])))
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == empty_df.dtypes
        df = materialize(stage(spark, df, folder))
    assert df.isEmpty()
