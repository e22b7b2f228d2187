"""Group rows into slabs of a few megabytes, for steps that process many texts as one array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from acoledger.operators.frames import derive_columns
from acoledger.sources.scratch import materialize

_SLAB_BITS = 22


def assign_slabs(df: DataFrame) -> DataFrame:
    """Add each row's byte offset (``position``) and ``slab`` id, and materialize the result.

    ``bytes`` must be non-null. Every byte gets a unique position, with a one-byte gap after each
    row. A row belongs to the 4 MB slab in which it starts. Positions depend on row order, so they
    are materialized to keep them stable.
    """

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_position = TaskContext.get().partitionId() << 40
        for batch in batches:
            row_sizes = pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64) + 1
            yield batch.append_column(
                "position", pa.array(next_position + np.cumsum(row_sizes) - row_sizes)
            )
            next_position += int(row_sizes.sum())

    positioned_df = df.mapInArrow(
        assign_positions, StructType([*df.schema]).add("position", "long")
    )
    return materialize(
        derive_columns(positioned_df, slab=f"shiftright(position, {_SLAB_BITS})"),
        "slabs",
    )
