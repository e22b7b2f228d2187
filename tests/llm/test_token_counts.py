import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acoledger.llm.tokens import cutting, word_table
from acoledger.llm.tokens.counting import count_tokens
from acoledger.llm.tokens.libraries import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
# Synthetic fragments that place tokenizer edge cases on either side of a split boundary.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n ",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "'",
        "'s",
        "'ll",
        "l",
        "s",
        "re",
    ),
    *(" the", "word", " 123", "4", "...", "😀", "é", "é", "İ", "漢字", "<|", "|>"),
    *("<|endoftext|>", "<|startoftext|>", "<s>", " and", " of", " a"),
]


def make_reference_counter(vocabulary_name: str):
    path = resolve_vocabulary_path(vocabulary_name)
    if vocabulary_name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected_counts(rows, vocabulary_name):
    count = make_reference_counter(vocabulary_name)
    return Counter(
        (doc_id, len((text or "").encode()), count(text or "")) for doc_id, text in rows
    )


def make_edge_case_rows(num_rows: int, max_fragments: int):
    rng = random.Random(max_fragments)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, max_fragments))))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = make_edge_case_rows(300, 200)
    counts = count_tokens(
        make_corpus(spark, rows),
        resolve_vocabulary_path(name),
        chunk_chars=97,
        overlap=64,
    )
    assert collect_multiset(counts) == expected_counts(rows, name)


def test_cached_word_counts_match_full_text_counts(spark):
    rows = make_edge_case_rows(2000, 30)
    assert collect_multiset(
        count_tokens(make_corpus(spark, rows), resolve_vocabulary_path(BYTE_BPE))
    ) == expected_counts(rows, BYTE_BPE)


def test_cache_splits_only_at_pre_tokenizer_boundaries_and_evicts_words(monkeypatch):
    monkeypatch.setattr(cutting, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(word_table, "_GENERATION_BYTES", 9000)
    pre_tokenize = Tokenizer.from_file(
        resolve_vocabulary_path(BYTE_BPE)
    ).pre_tokenizer.pre_tokenize_str
    rng, cache_misses = random.Random(0), Counter()
    fragments = [*FRAGMENTS, *"\u3000\u2003\u2028\u1680\r.,!?", "ß", "à"]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(3000)]

    def sum_squared_lengths(words):
        cache_misses.update(words)
        return [
            sum(len(piece) ** 2 for piece, _ in pre_tokenize(word)) for word in words
        ]

    counts = word_table.TokenCountCache(sum_squared_lengths).count(
        pa.array(texts).slice(7)
    )
    assert cache_misses[" the"] < 10 < sum(n > 1 for n in cache_misses.values())
    assert list(counts) == sum_squared_lengths(texts[7:])


def test_chunk_overlap_grows_to_span_long_words(spark):
    rows = [
        (1, generate_text(1, 50) + " " + "ab" * 150 + " " + generate_text(2, 300)),
        (2, "z" * 1500),
        (3, "x" + " " * 700 + generate_text(3, 100)),
    ]
    counts = count_tokens(
        make_corpus(spark, rows), resolve_vocabulary_path(BYTE_BPE), 128, 48
    )
    assert collect_multiset(counts) == expected_counts(rows, BYTE_BPE)


def test_edge_case_rows(spark):
    documents = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[-1:])
    )
    counts = count_tokens(documents, resolve_vocabulary_path(BYTE_BPE))
    assert collect_multiset(counts) == expected_counts(
        EDGE_CASE_ROWS + EDGE_CASE_ROWS[-1:], BYTE_BPE
    )


def test_empty_table(spark):
    assert (
        count_tokens(
            make_corpus(spark, []), resolve_vocabulary_path(BYTE_BPE)
        ).collect()
        == []
    )


def test_rejects_unknown_vocabulary_file_type(spark):
    with pytest.raises(ValueError, match="expected a .json or .model"):
        count_tokens(
            make_corpus(spark, []), resolve_vocabulary_path("byte_bpe_50k.tiktoken")
        )
