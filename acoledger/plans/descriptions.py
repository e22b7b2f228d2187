"""Descriptions of published tables and columns, loaded from ``descriptions.toml``."""

import tomllib
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@cache
def _load_descriptions() -> dict[str, dict[str, str]]:
    return tomllib.loads(
        Path(__file__).with_suffix(".toml").read_text(encoding="utf-8")
    )


def get_table_description(table_name: str) -> str:
    """Return a published table's description, which states its grain."""
    return _load_descriptions()["tables"][table_name]


def get_column_description(column: str) -> str:
    """Return a column's description, or derive it from its base column and suffix or prefix."""
    descriptions = _load_descriptions()
    if column in descriptions["columns"]:
        return descriptions["columns"][column]
    for suffix, qualifier in descriptions["suffixes"].items():
        if column.endswith(suffix):
            return f"{get_column_description(column.removesuffix(suffix))}; {qualifier}"
    for prefix, qualifier in descriptions["prefixes"].items():
        if column.startswith(prefix):
            return f"{get_column_description(column.removeprefix(prefix))}; {qualifier}"
    raise KeyError(f"descriptions.toml does not describe {column}")


def add_column_comments(df: DataFrame) -> DataFrame:
    """Add comment metadata to every column. It is preserved in Parquet files and the catalog."""
    metadata_by_column = {
        column: {"comment": get_column_description(column)} for column in df.columns
    }
    return df.select(
        [
            F.col(name).alias(name, metadata=metadata)
            for name, metadata in metadata_by_column.items()
        ]
    )
