"""Deterministic, size-limited sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversample in the pre-filter so that enough rows remain despite sampling variance.
_OVERSAMPLING_FACTOR = 1.5


def hash_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return up to ``limit`` rows with the smallest key hash, independent of partitioning.

    Rows are pre-filtered by hash, so the final top-k processes about ``limit`` rows in total
    rather than that many per partition. ``df`` is scanned twice.
    """
    fraction = _OVERSAMPLING_FACTOR * (limit + 100) / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(limit)
