"""Read an Arrow batch of texts as byte arrays, a few megabytes at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class WordBatch(NamedTuple):
    """The words of a batch of texts in order, with each text's start index and the final end."""

    occurrences: pa.DictionaryArray
    text_starts: np.ndarray


def iter_text_blocks(
    texts: pa.Array, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of about ``block_bytes`` of whole, non-null texts, with the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_bytes, prepend=-1))
    for start, end in zip(block_starts, [*block_starts[1:], len(texts)]):
        block_offsets = offsets[start : end + 1]
        yield np.frombuffer(data_buffer, np.uint8)[
            block_offsets[0] : block_offsets[-1]
        ], block_offsets - block_offsets[0]


def split_at_offsets(block: np.ndarray, offsets: np.ndarray) -> pa.DictionaryArray:
    """Return the byte slices between consecutive ``offsets`` as a dictionary-encoded array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
