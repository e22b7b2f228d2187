"""Copy the raw tables, injecting synthetic data quality issues typical of real deliveries."""

from pathlib import Path

import duckdb

from acoledger.sources.schemas import SCHEMAS

_NON_NULLABLE_COLUMNS = {
    *(
        "aco_id",
        "sheet",
        "row_num",
        "row_label",
        "row_kind",
        "column_label",
        "submission_id",
    ),
    *("file_path", "directory_name", "file_name", "column_group_label"),
    *(
        "member_month_id",
        "member_month_sk",
        "person_id",
        "data_source",
        "year_month",
        "year_nbr",
    ),
    *("delivery_id", "is_latest_delivery"),
}
_TABLES_WITH_REQUIRED_YEAR = (
    "settlement_cells",
    "aco_agreements",
    "settlement_population",
)
_TABLES_WITH_UNIQUE_ROWS = ("aco_agreements", "member_months")


def inject_nulls_and_duplicates(source: Path, target: Path) -> str:
    """Null out about 1 in 500 values, duplicate about 1 in 40 rows and randomize row order.

    Changes are seeded by each row's hash, so identical rows stay identical.
    """
    connection = duckdb.connect()
    for name in (*SCHEMAS, "quality_rosters"):
        table = connection.read_parquet(str(source / f"{name}.parquet"))
        required_columns = _NON_NULLABLE_COLUMNS | (
            {"performance_year"} if name in _TABLES_WITH_REQUIRED_YEAR else set()
        )
        select_list = ", ".join(
            (
                column
                if column in required_columns
                else f"if(hash(seed || '{column}') % 500 = 0, NULL, {column}) AS {column}"
            )
            for column in table.columns
        )
        copies_expr = (
            "1" if name in _TABLES_WITH_UNIQUE_ROWS else "if(hash(t) % 40 = 0, 2, 1)"
        )
        seeded_query = f"SELECT *, hash(t)::VARCHAR AS seed, unnest(range({copies_expr})) AS copy FROM t"
        dirty_table = table.query(
            "t", f"SELECT {select_list} FROM ({seeded_query}) ORDER BY hash(seed, copy)"
        )
        dirty_table.write_parquet(str(target / f"{name}.parquet"))
    return str(target)
