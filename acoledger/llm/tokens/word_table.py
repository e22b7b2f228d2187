"""Byte-level BPE token counting with a cache, so that each distinct word is encoded once."""

from collections.abc import Callable
from itertools import compress, repeat

import numpy as np
import pyarrow as pa

from acoledger.llm.tokens.cutting import split_words

_GENERATION_BYTES = 1 << 26
_ENTRY_BYTES = 80


class TokenCountCache:
    """Counts the tokens in texts, caching the per-word results of ``count_words``.

    The cache has two generations of about 64 MB each. When the newer one is full the older one is
    dropped, so a word is evicted only after going unused for a whole generation.
    """

    def __init__(self, count_words: Callable[[list[str]], list[int]]):
        self._count_words = count_words
        self._newer: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}
        self._newer_bytes = 0

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text. The texts must be non-null."""
        totals = [np.zeros(0, np.int64)]
        for words, text_starts in split_words(texts):
            counts = self._look_up(
                words.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            prefix_sums = np.append(0, np.cumsum(counts[words.indices.to_numpy()]))
            totals.append(np.diff(prefix_sums[text_starts]))
        return np.concatenate(totals)

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        if self._newer_bytes > _GENERATION_BYTES:
            self._older, self._newer, self._newer_bytes = self._newer, {}, 0
        counts = np.fromiter(
            map(self._newer.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = list(compress(words, (counts < 0).tolist()))
        miss_counts = np.fromiter(
            map(self._older.pop, misses, repeat(-1)), np.int64, len(misses)
        )
        uncached_words = compress(misses, (miss_counts < 0).tolist())
        miss_counts[miss_counts < 0] = self._count_words(
            list(map(bytes.decode, uncached_words))
        )
        self._newer.update(zip(misses, miss_counts.tolist()))
        self._newer_bytes += sum(map(len, misses)) + _ENTRY_BYTES * len(misses)
        counts[counts < 0] = miss_counts
        return counts
