"""Streaming jobs for incoming workbook cells."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from acoledger.plans.staging.feeds import CELL_KEY_COLUMNS, stage_workbook_cells
from acoledger.plans.workbooks.series import get_latest_deliveries, get_series_workbooks
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.tables import COMPACT_PARQUET_OPTIONS
from acoledger.streaming.landing import LandingZone


def ingest_workbook_cells(landing: LandingZone, table_path: str) -> StreamingQuery:
    """Deduplicate and cast incoming cells, and append them to a staging Parquet table exactly once.

    A workbook may be reloaded at any time, so every cell key stays in the state store. The cost
    of a batch is proportional to its size, since the target table is never read.
    """
    new_cells = landing.read("workbook_cells").dropDuplicates(
        ["sheet", *CELL_KEY_COLUMNS]
    )
    writer = stage_workbook_cells(new_cells).writeStream.format("parquet")
    return landing.start(writer.options(path=table_path, **COMPACT_PARQUET_OPTIONS))


def track_latest_deliveries(
    landing: LandingZone, register: MergedTable
) -> StreamingQuery:
    """Maintain the latest workbook and the workbook count for each sheet series in ``register``."""
    register = register.by_year("performance_year")
    workbook_log = landing.log("workbooks", register).by_year("performance_year")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        workbooks = get_series_workbooks(batch_df)
        partitions = workbook_log.add_distinct(workbooks)
        register.replace_parts(
            get_latest_deliveries(workbook_log.read_parts(partitions, workbooks)),
            partitions,
        )

    register.open(
        get_latest_deliveries(
            get_series_workbooks(landing.empty_batch("workbook_cells"))
        )
    )
    return landing.start(
        landing.read("workbook_cells").writeStream.foreachBatch(upsert_batch)
    )
