"""Helpers for reading, writing and registering tables, and for creating local relations."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acoledger.sources.folders import Folder, replacement
from acoledger.sources.tasks import bounded_tasks

DESCRIPTION_FILE = "_DESCRIPTION"
_SCHEMA_FILE = "_SCHEMA"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet v2 pages use delta encoding for IDs and strings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def write_files(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str | None = None,
) -> None:
    """Write ``frame`` as compact Parquet files, using tasks of bounded size."""
    # Amounts and rates are too high-cardinality to benefit from dictionary encoding.
    encoding_options = {
        f"parquet.enable.dictionary#{column}": "false"
        for column, data_type in frame.dtypes
        if data_type.startswith(("double", "decimal"))
    }
    with bounded_tasks(frame):
        frame.write.save(
            path,
            "parquet",
            mode,
            partition_by,
            **COMPACT_PARQUET_OPTIONS,
            **encoding_options,
        )


def create_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path``, which must not exist, and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_split_tables(
    frame: DataFrame, path: str, column: str, values: Sequence[str]
) -> list[tuple[str, str]]:
    """Write one table per value of ``column`` in a single pass; return (value, subdirectory) pairs.

    Values must not need path escaping. The tables omit the partition column, and a value with
    no rows gets an empty table with the remaining columns.
    """
    write_files(frame, path, column)
    partitions = [(value, f"{column}={value}") for value in values]
    for _, subdir in partitions:
        if not (Folder(frame.sparkSession, path) / subdir).exists():
            frame.drop(column).limit(0).write.parquet(f"{path}/{subdir}")
    return partitions


def write_table(
    frame: DataFrame,
    path: str,
    description: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``frame`` and a schema sidecar file to a new ``path``, and read the table back."""
    table_dir = Folder(frame.sparkSession, path)
    write_files(frame, path, partition_by)
    if partition_by and not list_partitions(table_dir):
        frame.limit(0).write.parquet(path, mode="append")
    table_dir.mark(_SCHEMA_FILE, frame.schema.json())
    if description:
        table_dir.mark(DESCRIPTION_FILE, description)
    return read_table(frame.sparkSession, path)


def replace_table(
    frame: DataFrame,
    path: str,
    description: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``frame`` to a staging directory, swap it in at ``path``, and read it back."""
    with replacement(Folder(frame.sparkSession, path)) as staging_dir:
        write_table(frame, staging_dir.path, description, partition_by)
    return read_table(frame.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, preserving the partition column's type, position and comment."""
    schema_json = Folder(spark, path).read_mark(_SCHEMA_FILE)
    if schema_json is None:
        return spark.read.parquet(path)
    schema = StructType.fromJson(json.loads(schema_json))
    df = spark.read.schema(schema).parquet(path)
    if df.columns == schema.names:
        return df
    partition_column = df.columns[-1]
    return df.withMetadata(partition_column, schema[partition_column].metadata).select(
        schema.names
    )


def list_partitions(table_dir: Folder) -> dict[str | None, Folder]:
    """Map each partition value to its directory. Assumes one partition column and no escaping."""
    partitions = {
        name.partition("=")[2]: table_dir / name
        for name in table_dir.names()
        if "=" in name
    }
    return {
        None if value == _NULL_PARTITION else value: subdir
        for value, subdir in partitions.items()
    }


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog. Other table types raise, so no data is deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    source: str,
    **options: str,
) -> None:
    """Register existing files as an external table, replacing any previous registration."""
    unregister_table(spark, name)
    spark.catalog.createTable(name, Folder(spark, path).uri, source, schema, **options)


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few config rows. Scanning it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
