"""Expose staged feeds as views: ``stg_<sheet>`` per worksheet, ``stg_<feed>`` for other feeds."""

from pyspark.sql import DataFrame

from acoledger.plans.staging.feeds import STAGING_SPECS
from acoledger.sources.raw import RawTables


def _get_view_filters(feed: str) -> dict[str, str]:
    spec = STAGING_SPECS[feed]
    if spec.table_codes:
        return {
            f"stg_{sheet}": f"table_code = '{code}'"
            for sheet, code in spec.table_codes.items()
        }
    return {f"stg_{sheet}": f"sheet = '{sheet}'" for sheet in spec.sheets} or {
        f"stg_{feed}": "true"
    }


def create_temp_views(raw_tables: RawTables, feed: str) -> DataFrame:
    """Create a feed's temporary views and return the full staged DataFrame."""
    staged_df = STAGING_SPECS[feed](raw_tables.read(feed))
    for view, condition in _get_view_filters(feed).items():
        staged_df.filter(condition).createOrReplaceTempView(view)
    return staged_df


def create_catalog_views(raw_tables: RawTables, feed: str, database: str) -> None:
    """Create a feed's views in ``database``, where other sessions can read them."""
    relation = raw_tables.register(feed, database)
    select_list = STAGING_SPECS[feed].select_list(
        raw_tables.spark.sql(f"SELECT * FROM {relation}").columns
    )
    staging_sql = f"SELECT {', '.join(select_list)} FROM {relation}"
    for view, condition in _get_view_filters(feed).items():
        view_sql = f"SELECT * FROM ({staging_sql}) WHERE {condition}"
        raw_tables.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {view_sql}")
