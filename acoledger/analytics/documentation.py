"""Data catalog generated from the tables of a completed build."""

from pyspark.sql import DataFrame

from acoledger.functions.text import literal
from acoledger.operators.frames import aggregate, project, union_by_name
from acoledger.plans.catalog import LAYER_BY_TABLE
from acoledger.sources.folders import Folder
from acoledger.sources.tables import DESCRIPTION_FILE, create_local_relation
from acoledger.sources.versions import Version

_METADATA_COLUMNS = ("layer", "table_name", "column_name", "data_type")
_DESCRIPTION_COLUMNS = ("table_description", "column_description")


def build_column_catalog(build: Version) -> DataFrame:
    """List each published column's type, stored description and null count, scanning each table once."""
    spark = build.root.spark
    column_rows = []
    count_dfs = []
    for table_name, df in build.read_all(LAYER_BY_TABLE).items():
        description = Folder(spark, build.path(table_name)).read_mark(DESCRIPTION_FILE)
        column_rows += [
            (
                LAYER_BY_TABLE[table_name],
                table_name,
                *name_and_type,
                description,
                field.metadata.get("comment"),
                position,
            )
            for position, (field, name_and_type) in enumerate(zip(df.schema, df.dtypes))
        ]
        non_null_counts = (
            f"array({', '.join(f'count({column})' for column in df.columns)})"
        )
        count_dfs.append(
            aggregate(
                df,
                [],
                table_name=literal(table_name),
                n="count(*)",
                filled=non_null_counts,
            )
        )
    schema = (
        ", ".join(
            f"{column} STRING" for column in (*_METADATA_COLUMNS, *_DESCRIPTION_COLUMNS)
        )
        + ", position INT"
    )
    column_stats = create_local_relation(spark, column_rows, schema).join(
        union_by_name(count_dfs), "table_name"
    )
    return project(
        column_stats,
        *_METADATA_COLUMNS,
        "n AS row_count",
        "n - filled[position] AS null_rows",
        *_DESCRIPTION_COLUMNS,
    )
