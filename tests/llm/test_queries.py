"""Check each job's schema and output against hand-computed values on a tiny corpus.

All addresses in the corpus are synthetic.
"""

import struct
from hashlib import sha256

import pytest

from acoledger.llm.__main__ import main
from acoledger.llm.queries import JOBS
from acoledger.sources.tables import create_local_relation
from tests.llm.support import make_corpus

LONG_TEXT = "0123456789" * 5
TEXTS = {
    0: None,
    1: "Hello world",
    2: f"é{LONG_TEXT}",
    3: f"a{LONG_TEXT}b",
    4: "é a@b.cc (415) 555-0134",
}


def sha256_hex(content: bytes) -> str:
    return sha256(content).hexdigest()


# Maps each job to the schema of its leading columns and one expected output row.
EXPECTED = {
    "token_counts": (
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
        (1, 11, 2, False),
    ),
    "page_main_text": (
        "page_id long, url string, text string, n_chars long",
        (1, "u", "T\né & b", 7),
    ),
    "simhash_groups": (
        "doc_id long, fingerprint string, component_id long",
        (0, "0" * 16, 0),
    ),
    "pii_spans": (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string,"
        " spans string",
        (4, 1, 0, 0, 0, sha256_hex(b"email:2:8"), "email:2:8,phone:9:23"),
    ),
    "source_mix": (
        "doc_id long, size long, source_size long, target double, taken long",
        (0, 0, 8, 12.0, 0),
    ),
    "quality_rules": (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean",
        (1, 2, 10, 0, 0, 0, True, False),
    ),
    "repeated_passages": (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        (3, 52, 50, 1, sha256_hex(b"ab")),
    ),
    "toxicity_scores": (
        "doc_id long, held_out boolean, score double, predicted int",
        (0, False, 0.0, 0),
    ),
    "embedding_neighbours": (
        "query_id long, rank int, vec_id long, score double",
        (20, 1, 1, 11.0),
    ),
    "bpe_round_trip": (
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
        (1, 2, sha256_hex(struct.pack("<2I", 15496, 995)), sha256_hex(b"Hello world")),
    ),
    "secret_scan": (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        (2, 0, 0, 1, sha256_hex(b"hex:1:51"), "hex:1:51"),
    ),
    "infilled_documents": (
        "doc_id long, n long, form string, prefix_chars long, middle_chars long,"
        " output_sha256 string, restored_sha256 string",
        (0, 0, "plain", None, None, sha256_hex(b""), sha256_hex(b"")),
    ),
    "filter_interactions": (
        "part string, filter_order string, step int, kept long, removed long, redundant long,"
        " unique_fails long, good_lost long, toxic_lost long, shapley long",
        ("", "BACDE", 2, 0, 5, 0, 5, 1, 0, 600),
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tiny")
    page = (
        1,
        "u",
        "<nav><a href=/>Home</a></nav><article><h1>T</h1><p>é &amp;  b</article>",
    )
    vectors = [(20, [1.0, 2.0]), (1, [3.0, 4.0])]
    tables = {
        "documents": make_corpus(spark, TEXTS.items()),
        "labels": create_local_relation(
            spark, [(1, 1, 0)], "doc_id long, quality int, toxic int"
        ),
        "pages": create_local_relation(
            spark, [page], "page_id long, url string, html string"
        ),
        "embeddings": create_local_relation(
            spark, vectors, "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("job", JOBS)
def test_cli_job_writes_expected_schema_and_row(spark, folder, tmp_path, job):
    main([job, "--input", folder, "--output", str(tmp_path / "rows")])
    result_df = spark.read.parquet(str(tmp_path / "rows"))
    expected_schema, expected_row = EXPECTED[job]
    assert (
        result_df.dtypes[: len(expected_row)]
        == create_local_relation(spark, [], expected_schema).dtypes
    )
    assert expected_row in [row[: len(expected_row)] for row in result_df.collect()]
