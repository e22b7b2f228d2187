"""A common interface for the ``tokenizers`` and ``sentencepiece`` libraries."""

import os
import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from acoledger.llm.tokens.cutting import SPLIT_PUNCTUATION
from acoledger.llm.tokens.word_table import TokenCountCache

_TEXT_BATCH_SIZE = 256


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class EncodedText(NamedTuple):
    """A text's token count and the word starts near its two ends.

    ``word_starts`` maps a word's character offset to the number of tokens before it. A word is a
    span that the tokenizer encodes independently of its neighbours.
    """

    n_tokens: int
    word_starts: dict[int, int]


def _find_boundary_tokens(
    n_tokens: int, get_start_offset: Callable[[int], int], interior: range
) -> chain[int]:
    """Return the indices of tokens that start outside ``interior``, excluding the first token."""
    indices = range(1, n_tokens)
    head_end, tail_start = (
        bisect_left(indices, offset, key=get_start_offset)
        for offset in (interior.start, interior.stop)
    )
    return chain(indices[:head_end], indices[tail_start:])


class JsonTokenizer:
    """A ``tokenizers`` model, without added special tokens, truncation or padding."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.post_processor = None
        special_tokens = self._model.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in special_tokens), default=0
        )
        pre_tokenizer = self._model.pre_tokenizer
        can_split_words = (
            self._model.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in special_tokens
            )
            and not any(
                re.search(rf"[\s{SPLIT_PUNCTUATION}]", token.content)
                for token in special_tokens
            )
        )
        self._words = TokenCountCache(self._lengths) if can_split_words else None

    def _lengths(self, texts: list[str]) -> list[int]:
        batches = (
            texts[i : i + _TEXT_BATCH_SIZE]
            for i in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        encoded = (
            self._model.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return list(map(len, chain.from_iterable(encoded)))

    def count(self, texts: pa.StringArray) -> np.ndarray | list[int]:
        return (
            self._words.count(texts)
            if self._words
            else self._lengths(texts.to_pylist())
        )

    def encode(self, text: str, interior: range) -> EncodedText:
        encoding = self._model.encode(text, add_special_tokens=False)
        get_word = encoding.token_to_word
        get_span = encoding.token_to_chars
        boundary_tokens = _find_boundary_tokens(
            len(encoding), lambda i: get_span(i)[0], interior
        )
        word_start_tokens = (
            i for i in boundary_tokens if get_word(i) != get_word(i - 1)
        )
        # Normalisation can turn one character into two words, with no offset between them.
        word_starts = {
            get_span(i)[0]: i
            for i in word_start_tokens
            if get_span(i - 1)[1] <= get_span(i)[0]
        }
        return EncodedText(len(encoding), word_starts)


class SentencePieceTokenizer:
    """A ``sentencepiece`` model whose pieces never span two words (the library's default)."""

    _WORD_MARK = "▁"

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self.longest_special = max(map(len, pieces))

    def count(self, texts: pa.StringArray) -> list[int]:
        return [len(self._model.encode(text.as_py())) for text in texts]

    def encode(self, text: str, interior: range) -> EncodedText:
        encoding = self._model.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        word_starts = {
            offsets[i][0]: i
            for i in _find_boundary_tokens(
                len(pieces), lambda i: offsets[i][0], interior
            )
            if pieces[i][0] == self._WORD_MARK and pieces[i - 1][-1] != self._WORD_MARK
        }
        return EncodedText(len(pieces), word_starts)


Tokenizer = JsonTokenizer | SentencePieceTokenizer


def get_tokenizer_class(path: str) -> type[Tokenizer]:
    """Return the tokenizer class for a ``.json`` or ``.model`` file."""
    classes = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    suffix = Path(path).suffix
    if suffix not in classes:
        raise ValueError(f"expected a .json or .model tokenizer, got {path}")
    return classes[suffix]
