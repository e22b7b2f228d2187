"""Ingestion of a delivery directory of sheet files into the raw layer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acoledger.operators.frames import aggregate, project, union_by_name
from acoledger.session import map_concurrently
from acoledger.sources.folders import Folder
from acoledger.sources.raw import RawTables
from acoledger.sources.schemas import (
    OPTIONAL_SHEETS,
    SHEET_SCHEMAS,
    SHEETS_BY_FEED,
    to_ddl,
)
from acoledger.sources.tables import create_local_relation


class SheetSpec(NamedTuple):
    """A sheet expected in a delivery, and the raw cell table (feed) it belongs to."""

    name: str
    feed: str
    is_optional: bool = False

    @property
    def schema(self) -> str:
        return to_ddl(SHEET_SCHEMAS[self.name])


SHEET_CONTRACT = tuple(
    SheetSpec(sheet, feed, sheet in OPTIONAL_SHEETS)
    for feed, sheets in SHEETS_BY_FEED.items()
    for sheet in sheets
)


def _read_delivered_sheet(spark: SparkSession, spec: SheetSpec, path: str) -> DataFrame:
    """Read a sheet with its contract schema, accepting ``file_date`` as a string or a date."""
    schema = SHEET_SCHEMAS[spec.name]
    source_types = {
        name.lower(): sql_type for name, sql_type in spark.read.parquet(path).dtypes
    }
    if missing_columns := [column for column in schema if column not in source_types]:
        raise ValueError(f"{path} lacks columns: {', '.join(missing_columns)}")
    if source_types["file_date"] != "date":
        return spark.read.schema(spec.schema).parquet(path)
    df = spark.read.schema(to_ddl({**schema, "file_date": "DATE"})).parquet(path)
    return df.withColumn("file_date", df["file_date"].cast("string"))


def load_delivery(
    spark: SparkSession,
    delivery_dir: str,
    raw_dir: str,
    contract: Sequence[SheetSpec] = SHEET_CONTRACT,
    layout: str = "{name}.parquet",
) -> DataFrame:
    """Overwrite the raw sheets under ``raw_dir`` with a delivery and return a per-sheet report.

    ``layout`` is the path template for a sheet's Parquet file or directory in ``delivery_dir``.
    A missing column or required sheet fails the load before anything is written; a missing
    optional sheet is written as an empty table. Each sheet is written as a standalone table in
    a ``sheet=`` partition directory of its cell table, so jobs benefit from partition pruning.
    """
    paths = {
        spec.name: f"{delivery_dir}/{layout.format(**spec._asdict())}"
        for spec in contract
    }
    delivered = {name for name, path in paths.items() if Folder(spark, path).exists()}
    missing = [
        spec.name
        for spec in contract
        if not spec.is_optional and spec.name not in delivered
    ]
    if missing:
        raise FileNotFoundError(
            f"{delivery_dir} lacks required relations: {', '.join(missing)}"
        )

    def read_sheet(spec: SheetSpec) -> DataFrame:
        if spec.name not in delivered:
            return create_local_relation(spark, [], spec.schema)
        return _read_delivered_sheet(spark, spec, paths[spec.name])

    sheet_dfs = dict(
        zip(contract, map_concurrently(spark, read_sheet, contract), strict=True)
    )

    def write_sheet(spec: SheetSpec) -> None:
        partition_path = f"{raw_dir}/{spec.feed}.parquet/sheet={spec.name}"
        sheet_dfs[spec].write.mode("overwrite").parquet(partition_path)

    map_concurrently(spark, write_sheet, contract)

    raw_tables = RawTables(spark, raw_dir)
    feeds = dict.fromkeys(spec.feed for spec in contract)
    loaded_cells = union_by_name(
        project(raw_tables.read(feed), table_name="sheet") for feed in feeds
    )
    expected_sheets = create_local_relation(
        spark,
        [(spec.name, spec.is_optional, spec.name in delivered) for spec in contract],
        "table_name STRING, is_optional BOOLEAN, was_delivered BOOLEAN",
    )
    row_counts = aggregate(loaded_cells, ["table_name"], cells="count(*)")
    report = expected_sheets.join(row_counts, "table_name", "left")
    return project(report, *expected_sheets.columns, row_count="coalesce(cells, 0)")
