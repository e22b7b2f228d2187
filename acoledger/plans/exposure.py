"""Registers a build in the SQL catalog, switching all tables to the new version atomically.

The ``_versions`` database holds each table, partitioned by version, and the single-row view
``current_version``. Each layer exposes its tables as views filtered to that version, so new
partitions stay invisible to readers until a single statement switches all tables.
"""

import zlib

from pyspark.sql import SparkSession

from acoledger.functions.text import literal
from acoledger.plans.catalog import (
    LAYER_BY_TABLE,
    LAYERS,
    PARTITION_COLUMN_BY_TABLE,
    STAGING_LAYER,
)
from acoledger.plans.descriptions import get_table_description
from acoledger.plans.staging.feeds import STAGING_SPECS
from acoledger.plans.staging.views import create_catalog_views
from acoledger.session import map_concurrently
from acoledger.sources.folders import Folder
from acoledger.sources.raw import RawTables
from acoledger.sources.tables import unregister_table, list_partitions
from acoledger.sources.versions import Version

VERSIONS_LAYER = "_versions"
_CATALOG = "catalog"


def get_database_name(environment: str, layer: str) -> str:
    """Return a layer's database name, prefixed with the environment outside production."""
    return layer if environment == "prod" else f"{environment}_{layer.lstrip('_')}"


def _create_or_alter_view(
    spark: SparkSession, view_name: str, comment: str, query: str
) -> None:
    """Create a view or alter it in place, since replacing it would briefly make it unavailable."""
    if (
        spark.catalog.tableExists(view_name)
        and spark.catalog.getTable(view_name).tableType == "VIEW"
    ):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
    else:
        unregister_table(spark, view_name)
        spark.sql(f"CREATE VIEW {view_name} COMMENT {literal(comment)} AS {query}")


def _build_version_literal(version: Version) -> str:
    return literal(f"{version.number}-{version.token}")


def _register_table_version(version: Version, table_name: str, database: str) -> str:
    """Register a table's partitions for ``version`` and return a query over all its versions."""
    spark = version.root.spark
    schema = version.read(table_name).schema
    table_folder = Folder(spark, version.path(table_name))
    partition_columns = ["_version"]
    partition_folders = {f"_version = {_build_version_literal(version)}": table_folder}
    if partition_column := PARTITION_COLUMN_BY_TABLE.get(table_name):
        partition_columns.append(partition_column)
        partition_folders = {
            f"_version = {_build_version_literal(version)}, {partition_column} = {literal(value)}": folder
            for value, folder in list_partitions(table_folder).items()
        }
    table_ddl = f"({schema.toDDL()}, _version STRING) USING parquet PARTITIONED BY ({', '.join(partition_columns)})"
    # A schema change creates a new table, so earlier versions stay readable.
    backing_table = f"{database}.{table_name}_{zlib.crc32(table_ddl.encode()):08x}"
    location = literal((version.root / f"{_CATALOG}/{VERSIONS_LAYER}/{table_name}").uri)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} {table_ddl} LOCATION {location}"
    )
    partition_clauses = [
        f"PARTITION ({spec}) LOCATION {literal(folder.uri)}"
        for spec, folder in partition_folders.items()
    ]
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    return f"SELECT {', '.join(schema.names)} FROM {backing_table}"


def register_in_catalog(
    version: Version, raw_tables: RawTables, environment: str
) -> None:
    """Register the tables of ``version``, plus a view per staged sheet and feed of ``raw_tables``.

    If interrupted before the version switch, SQL readers still see the previous version.
    """
    spark = raw_tables.spark
    layers = (VERSIONS_LAYER, STAGING_LAYER, *LAYERS)
    databases = {layer: get_database_name(environment, layer) for layer in layers}
    for layer, database in databases.items():
        location = literal((version.root / f"{_CATALOG}/{layer}").uri)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    current_version_view = f"{databases[VERSIONS_LAYER]}.current_version"

    def register_table_and_build_query(table_name: str) -> str:
        all_versions_query = _register_table_version(
            version, table_name, databases[VERSIONS_LAYER]
        )
        return f"{all_versions_query} WHERE _version = (TABLE {current_version_view})"

    def create_layer_views(table_name: str) -> None:
        if table_name in view_queries:
            view_name = f"{databases[LAYER_BY_TABLE[table_name]]}.{table_name}"
            _create_or_alter_view(
                spark,
                view_name,
                get_table_description(table_name),
                view_queries[table_name],
            )
        elif raw_tables.has(table_name):
            create_catalog_views(raw_tables, table_name, databases[STAGING_LAYER])

    view_queries = dict(
        zip(
            LAYER_BY_TABLE,
            map_concurrently(spark, register_table_and_build_query, LAYER_BY_TABLE),
            strict=True,
        )
    )
    version_query = f"SELECT {_build_version_literal(version)} AS version"
    _create_or_alter_view(
        spark, current_version_view, "The version that the layers show", version_query
    )
    map_concurrently(spark, create_layer_views, [*STAGING_SPECS, *LAYER_BY_TABLE])
