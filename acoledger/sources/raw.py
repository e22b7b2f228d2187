"""The raw layer: the payer's files and the member tables, as delivered."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acoledger.functions.text import literal
from acoledger.operators.frames import derive_columns, project, union_by_name
from acoledger.sources import csv_files
from acoledger.sources.folders import Folder
from acoledger.sources.schemas import (
    OPTIONAL_SHEETS,
    SCHEMAS,
    SHEET_SCHEMAS,
    SHEETS_BY_FEED,
    to_ddl,
)
from acoledger.sources.tables import register_table

FORMATS = ("parquet", "orc", "csv", "catalog")


@dataclass(frozen=True)
class RawTables:
    """A reader for the raw tables at a given location.

    For file formats, table ``name`` is the file or directory ``<location>/<name>.<format>``.
    For the ``catalog`` format, ``location`` is a database. Either cell table may instead be
    stored as one table per sheet. A single-ACO deployment may omit the ``aco_id`` column from
    its Parquet, ORC or catalog member tables and set it here instead.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    aco_id: str | None = None

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown input format {self.format!r}; use one of {FORMATS}"
            )
        if not self.location:
            raise ValueError("an input location is required")

    def has(self, name: str) -> bool:
        return self._exists(name) or bool(self._separate_sheets(name))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or with its source schema if none is declared."""
        if sheets := self._separate_sheets(name):
            sheet_dfs = (
                derive_columns(self._scan(sheet), sheet=literal(sheet))
                for sheet in sheets
            )
            return union_by_name(self._conform(df, name) for df in sheet_dfs)
        return (
            self._conform(self._scan(name), name)
            if name in SCHEMAS
            else self._scan(name)
        )

    def register(self, name: str, database: str) -> str:
        """Expose a table to catalog views and return the table name or subquery to select from."""
        if sheets := self._separate_sheets(name):
            columns = ", ".join(SHEET_SCHEMAS[sheets[0]])
            sheet_queries = (
                f"SELECT {literal(sheet)} AS sheet, {columns} FROM {self.register(sheet, database)}"
                for sheet in sheets
            )
            return f"({' UNION ALL '.join(sheet_queries)})"
        if self.format == "catalog":
            return self._address(name)
        external_table = f"{database}.raw_{name}"
        path = self._address(name)
        schema = self._scan(name).schema
        register_table(
            self.spark, external_table, path, schema, self.format, **self._options
        )
        return external_table

    @property
    def _options(self) -> dict[str, str]:
        return csv_files.READ_OPTIONS if self.format == "csv" else {}

    def _address(self, name: str) -> str:
        if self.format == "catalog":
            return f"{self.location}.{name}"
        return f"{self.location}/{name}.{self.format}"

    def _exists(self, name: str) -> bool:
        if self.format == "catalog":
            return self.spark.catalog.tableExists(self._address(name))
        return Folder(self.spark, self._address(name)).exists()

    def _separate_sheets(self, name: str) -> list[str]:
        """Return the per-sheet tables for a missing cell table, if all required sheets exist."""
        if name not in SHEETS_BY_FEED or self._exists(name):
            return []
        existing_sheets = [
            sheet for sheet in SHEETS_BY_FEED[name] if self._exists(sheet)
        ]
        return (
            existing_sheets
            if set(SHEETS_BY_FEED[name]) <= {*existing_sheets, *OPTIONAL_SHEETS}
            else []
        )

    def _scan(self, name: str) -> DataFrame:
        if self.format == "catalog":
            return self.spark.table(self._address(name))
        schema = SCHEMAS.get(name) or SHEET_SCHEMAS.get(name)
        schema_ddl = to_ddl(schema) if schema else None
        return self.spark.read.load(
            self._address(name), self.format, schema_ddl, **self._options
        )

    def _conform(self, df: DataFrame, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if self.format != "catalog" and not self.aco_id and df.columns == list(schema):
            return df
        column_exprs = {
            column: f"CAST({column} AS {sql_type})"
            for column, sql_type in schema.items()
        }
        if self.aco_id and "aco_id" in schema:
            aco_id_expr = (
                column_exprs["aco_id"]
                if "aco_id" in map(str.lower, df.columns)
                else "NULL"
            )
            column_exprs["aco_id"] = f"coalesce({aco_id_expr}, {literal(self.aco_id)})"
        return project(df, **column_exprs)
