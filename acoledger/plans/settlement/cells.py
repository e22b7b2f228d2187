"""Derive settlement cell addresses, rank submissions, and map cells to fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.functions.text import first_match, normalized, is_in, map_literal
from acoledger.operators.frames import derive_columns, project
from acoledger.operators.ranking import rank_versions
from acoledger.plans.keys import ACO_YEAR_KEY, SHEET_ROW_SALT, DELIVERY_KEY
from acoledger.plans.settlement.fields import (
    ADDRESS_COLUMNS,
    FIELD_COLUMNS,
    TABLE_A2_BLOCKS,
    WEIGHTED_AVERAGE,
    build_field_mapping,
)
from acoledger.plans.workbooks.labels import (
    BENCHMARK_YEARS,
    LISTED_COHORT_EXPR,
    Labels,
    with_listed_cohort,
)

# Column headers of the settlement sheets, and the payer's placeholders for empty cells.
COLUMN_KEYS = {
    **{header: header for header in (*BENCHMARK_YEARS, "PY", "BENCHMARK")},
    "PERFORMANCE YEAR": "PY",
    "BENCHMARK PERIOD": "BENCHMARK_PERIOD",
}
PLACEHOLDERS = ("", "-", "–")


def add_cell_addresses(staged_df: DataFrame, labels: Labels) -> DataFrame:
    """Derive each cell's address columns from its labels and flag placeholder values."""
    title_expr = normalized("block_label")
    block_expr = first_match(
        {
            key: f"contains({title_expr}, '{text}')"
            for key, text in TABLE_A2_BLOCKS.items()
        }
    )
    summary_row_expr = first_match(
        {
            "total": "row_kind IN ('CODE', 'TOTAL')",
            WEIGHTED_AVERAGE: (
                f"table_code = 'A1' AND {normalized('row_label')} = 'WEIGHTED AVERAGE'"
            ),
        }
    )
    header_expr = map_literal(normalized("column_label"), COLUMN_KEYS)
    return derive_columns(
        with_listed_cohort(staged_df, labels),
        section_key=f"if(table_code = 'A2', {block_expr}, section_code)",
        enrollment_type=f"coalesce({summary_row_expr}, {LISTED_COHORT_EXPR})",
        column_key=f"coalesce({normalized('column_code')}, {header_expr})",
        is_placeholder=f"coalesce({is_in('trim(value_text)', PLACEHOLDERS)}, true)",
    ).drop("listed_cohort")


def rank_copies(cells_df: DataFrame) -> DataFrame:
    """Rank submissions per ACO-year by status (released, unknown, embargoed), then latest first."""
    priority_expr = "CASE is_embargoed WHEN false THEN 2 WHEN true THEN 0 ELSE 1 END"
    order_by = ("release", *DELIVERY_KEY)
    ranked_df = rank_versions(
        derive_columns(cells_df, release=priority_expr),
        ACO_YEAR_KEY,
        order_by,
        SHEET_ROW_SALT,
    )
    return derive_columns(
        ranked_df, is_preferred_submission="submission_rank = 1"
    ).drop("release")


def map_fields(cells_df: DataFrame) -> DataFrame:
    """Left-join cells to the field mapping, treating null and empty section keys as equal."""
    key_exprs = {"section": "coalesce(section_key, '')"}
    mapping_df = derive_columns(
        build_field_mapping(cells_df.sparkSession), **key_exprs
    ).drop("section_key")
    join_keys = [
        "section" if column == "section_key" else column for column in ADDRESS_COLUMNS
    ]
    return (
        derive_columns(cells_df, **key_exprs)
        .join(F.broadcast(mapping_df), join_keys, "left")
        .drop("section")
    )


def settlement_values(addressed_df: DataFrame) -> DataFrame:
    """Add each cell's mapped field and submission rank, and select the published columns."""
    return project(
        map_fields(rank_copies(addressed_df)),
        *ACO_YEAR_KEY,
        *("submission_id", "is_embargoed", "file_date"),
        *("submission_rank", "is_preferred_submission"),
        *ADDRESS_COLUMNS,
        *("block_label", "group_label", "section_code"),
        *("column_group_label", "column_code", "column_label", "is_placeholder"),
        *("section_label", "row_label", "value_text", "value_numeric"),
        *("file_path", "directory_name", "file_name", "row_num"),
        *FIELD_COLUMNS,
    )


def filter_mapped_cells(values_df: DataFrame) -> DataFrame:
    """Return the cells that map to a field, across all submissions."""
    return project(
        values_df.filter("field_name IS NOT NULL"),
        *ACO_YEAR_KEY,
        *("file_path", "is_preferred_submission", "row_num"),
        *ADDRESS_COLUMNS,
        *FIELD_COLUMNS,
        *("value_text", "value_numeric", "is_placeholder"),
    )
