"""Vectorised word splitting that processes a batch of texts as a single byte array.

Byte-level BPE never merges a character with the whitespace that follows it, or a letter with the
punctuation that follows it. Splitting at those positions leaves the tokens unchanged and yields
highly repetitive words, so the split pattern and the merges only need to run on the distinct ones.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from acoledger.llm.text_blocks import WordBatch, split_at_offsets, iter_text_blocks

SPLIT_PUNCTUATION = '!"#$%&()*,.:;?'
_BYTES_AT_ONCE = 12 << 20
_STOP, _BLANK = 1, 2


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(SPLIT_PUNCTUATION.encode())], byte_classes[list(b" \n")] = (
        _STOP,
        _BLANK,
    )
    return byte_classes


def _build_split_class_table() -> np.ndarray:
    """Map a character's last two bytes to a bitmask of the byte classes that start a word after it."""
    split_classes = np.full((256, 256), _BLANK, np.uint8)
    for char in map(chr, range(0x3001)):
        *leading_bytes, last_byte = char.encode()
        if char.isspace() or char.isalpha() and len(leading_bytes) < 2:
            suffix_index = (
                leading_bytes[-1] if leading_bytes else slice(None)
            ), last_byte
            split_classes[suffix_index] = _STOP | _BLANK if char.isalpha() else 0
    return split_classes


_KINDS = _build_byte_class_table()
_CUT_FROM = _build_split_class_table()


def find_unmergeable_byte_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask of the byte pairs that occur in no token and where no contraction can start."""
    unmergeable_pairs = np.ones((256, 256), bool)
    for pair in {pair for token in tokens for pair in pairwise(token)}:
        unmergeable_pairs[pair] = False
    unmergeable_pairs[:, ord("'")] = False
    return unmergeable_pairs


def split_words(
    texts: pa.StringArray, unmergeable_pairs: np.ndarray | None = None
) -> Iterator[WordBatch]:
    """Split non-null texts into words, yielding one batch per block of texts.

    Given the mask from ``find_unmergeable_byte_pairs``, also split next to non-ASCII characters
    where no merge can cross. This turns long compounds and unspaced scripts into short, common words.
    """
    for block, text_offsets in iter_text_blocks(texts, _BYTES_AT_ONCE):
        candidates = np.flatnonzero(block[2:] <= ord(max(SPLIT_PUNCTUATION)))
        is_boundary = np.zeros(len(block) + 1, bool)
        is_boundary[2:][candidates] = (
            _KINDS[block[2:][candidates]]
            & _CUT_FROM[block[candidates], block[1:][candidates]]
        )
        if unmergeable_pairs is not None:
            non_ascii = np.flatnonzero(block[2:-1] >= 0x80) + 2
            candidates = np.append(
                non_ascii[block[non_ascii] >= 0xC0],
                non_ascii[block[non_ascii + 1] < 0x80] + 1,
            )
            can_end_word = _CUT_FROM[block[candidates - 2], block[candidates - 1]] > 0
            is_boundary[candidates] |= (
                can_end_word
                & unmergeable_pairs[block[candidates - 1], block[candidates]]
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        yield WordBatch(
            split_at_offsets(block, word_offsets),
            np.searchsorted(word_offsets, text_offsets),
        )
