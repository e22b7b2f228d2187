import random
import string
import struct
from collections import Counter
from itertools import pairwise

import pytest
import tiktoken
from pyspark.sql import functions as F

from acoledger.llm.tokens import bpe, splitting
from acoledger.llm.tokens.libraries import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from tests.llm.test_token_counts import make_edge_case_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def collect_token_ids(encoded) -> dict:
    return {row.doc_id: row.ids for row in encoded.collect()}


def make_mixed_script_rows():
    rng = random.Random(5)
    fragments = [
        *"aest é'ßñ’”—€…٣²漢字я😀$%*.\n\xa0\u3000\u0301",
        "'re",
        " caf",
        "ción",
    ]
    return [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(2000)]


def make_long_word_rows():
    rng = random.Random(3)
    alphabets = [
        "a",
        " ",
        "ab",
        "=-",
        "ACGT",
        "0123456789",
        "etaoinshr",
        "漢字語",
        "\n ",
    ]
    lengths = [2, 3, 7, 511, 512, 513, 1500]
    words = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    long_random_word = "".join(rng.choices(string.ascii_lowercase, k=40_000))
    return list(
        enumerate([*words, "z" * 100_001, long_random_word, "\u9fff's x \U0001e4f0's"])
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = bpe.read_ranks(resolve_vocabulary_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = (
        EDGE_CASE_ROWS
        + make_edge_case_rows(500, 30)
        + make_mixed_script_rows()
        + make_long_word_rows()
    )
    documents = with_conflicting_columns(make_corpus(spark, rows)).repartition(4)
    encoded = bpe.encode(documents, ranks, max_frequent_words=50)
    result = bpe.decode(encoded, ranks).select("doc_id", "packed", "decoded")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert len(plan) < 50_000 and "_literal" not in plan and plan.count("look_up(") == 1

    def make_expected_row(doc_id, text):
        token_ids = reference.encode_ordinary(text or "")
        return (
            doc_id,
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (text or "").encode(),
        )

    actual = Counter(
        (doc_id, bytes(packed), bytes(text))
        for doc_id, packed, text in result.collect()
    )
    assert actual == Counter(make_expected_row(*row) for row in rows)


def test_long_words_match_tiktoken_with_adversarial_ranks(spark):
    rng = random.Random(4)
    random_tokens = {
        "".join(rng.choices("bc", k=rng.randint(2, 4))): None for _ in range(40)
    }
    # Ranks decrease along the alphabet, so a word's last letter determines its first token.
    descending_pairs = map("".join, reversed(list(pairwise(string.ascii_uppercase))))
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [
        token.encode()
        for token in ("aaa", "aa", "xyz", *random_tokens, *descending_pairs)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    words = [
        *("xyz", "xyzxyz"),
        *("a" * length for length in (16, 17, 510, 513)),
        *("".join(rng.choices("abcbc", k=length)) for length in range(1, 300)),
        *(
            string.ascii_uppercase[:length] * repeats
            for length in range(15, 27)
            for repeats in (1, 9)
        ),
    ]
    reference = tiktoken.Encoding(
        "odd", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = bpe.encode(make_corpus(spark, enumerate(words)), ranks)
    assert collect_token_ids(encoded) == dict(
        enumerate(map(reference.encode_ordinary, words))
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        (splitting.LETTER, r"\p{L}"),
        (splitting.NUMBER, r"\p{N}"),
        (rf"(?U)[^\s{splitting.LETTER}{splitting.NUMBER}]", r"[^\s\p{L}\p{N}]"),
    ],
    ids=["letters", "numbers", "symbols"],
)
def test_character_classes_match_tiktoken_for_all_code_points(spark, ours, theirs):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "class", pat_str=theirs, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chars = F.array_join(F.regexp_extract_all("text", F.lit(ours), 0), "")
    (actual,) = make_corpus(spark, [(1, text)]).select(matched_chars).first()
    assert set(actual) == set(reference.decode(reference.encode_ordinary(text)))


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    encoded = bpe.encode(
        make_corpus(spark, [(1, "abc"), (2, "aaa"), (3, "abab")]).repartition(1), ranks
    )
    assert (
        "hashpartitioning"
        not in encoded._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_token_ids(encoded) == {1: [97, 256], 2: [258, 97], 3: [257, 257]}
    assert bpe.encode(make_corpus(spark, []), ranks).collect() == []


def test_batch_encoding_preserves_document_boundaries(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    rows = [
        (doc_id, f"ab {doc_id} ab" * (doc_id % 3) if doc_id % 7 else None)
        for doc_id in range(1700)
    ]
    encoded = bpe.encode(make_corpus(spark, rows).repartition(1), ranks)
    assert collect_token_ids(encoded) == {
        doc_id: list((text or "").encode()) for doc_id, text in rows
    }


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    path = tmp_path / "partial.tiktoken"
    path.write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not a byte-level vocabulary"):
        bpe.read_ranks(str(path))
