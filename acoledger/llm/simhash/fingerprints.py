"""64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a signed long with the bits that are set in more than half of the shingle hashes.

    Only A-Z are lowercased and only ASCII whitespace separates words. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a long column, treating null as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(values, pa.int64())

    return simhash(text.cast("binary"))
