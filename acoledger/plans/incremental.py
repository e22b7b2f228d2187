"""Incremental refresh of the current savings table for ACO-years that received new workbooks."""

from pyspark.sql import DataFrame

from acoledger.functions.parsing import to_year
from acoledger.functions.text import first_match
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.joins import join_lookup
from acoledger.operators.ranking import over
from acoledger.plans.keys import ACO_YEAR_KEY, SHEET_ROW_SALT, QUARTER_KEY
from acoledger.plans.ledger import Ledger
from acoledger.plans.projection.figures import WORKBOOK_KEY
from acoledger.plans.projection.savings import CURRENT_SAVINGS_COLUMNS
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.scratch import materialize_compact

_SUBMISSION_COLUMNS = ("benchmark_submission_id", "quarterly_submission_id")
_MERGE_REPORT_COLUMNS = (
    *_SUBMISSION_COLUMNS,
    "mean_projected_updated_benchmark",
    "projected_savings_percentage",
    "savings_status",
)


class SavingsTable:
    """``projected_savings_current`` without its settlement columns, maintained by incremental merges.

    ``ledger`` supplies the agreements and lookups; the workbook cells are passed in.
    """

    def __init__(self, table: MergedTable, ledger: Ledger):
        self.table = table.by_year("performance_year")
        self.ledger = ledger

    def publish(self, raw_cells: DataFrame) -> None:
        """Fully rebuild the table from all workbook cells loaded so far."""
        self.table.replace(self._current_savings(raw_cells))

    def refresh(self, loaded_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
        """Merge the changes from ``new_cells`` and return the merge action for every quarter.

        Previously loaded cells of ACOs with no new cells are filtered out during the scan.
        A quarter is deleted when a newer benchmark supersedes its own but cannot be calculated.
        """
        affected_acos = aggregate(new_cells, ["aco_id"])
        existing_cells = join_lookup(
            loaded_cells, affected_acos, ["aco_id"], "left_semi", SHEET_ROW_SALT
        )
        affected_workbooks = materialize_compact(
            _find_affected_workbooks(existing_cells, new_cells), "affected"
        )
        affected_years = aggregate(affected_workbooks, ACO_YEAR_KEY)
        affected_files = aggregate(affected_workbooks, WORKBOOK_KEY)
        affected_cells = join_lookup(
            union_by_name([existing_cells, new_cells]),
            affected_files,
            WORKBOOK_KEY,
            "left_semi",
            SHEET_ROW_SALT,
        )
        recomputed_df = self._current_savings(affected_cells).join(
            affected_years, list(ACO_YEAR_KEY), "left_semi"
        )
        updates_df = materialize_compact(recomputed_df, "savings")

        self.table.open(updates_df)
        before_df = materialize_compact(
            project(self.table.read(), *QUARTER_KEY, *_SUBMISSION_COLUMNS), "before"
        )
        self.table.merge(updates_df, affected_years)
        return _build_merge_report(before_df, self.table.read())

    def _current_savings(self, raw_cells: DataFrame) -> DataFrame:
        projections = self.ledger.replacing(
            workbook_cells=raw_cells
        ).current_projections
        return project(projections, *CURRENT_SAVINGS_COLUMNS)


def _find_affected_workbooks(
    loaded_cells: DataFrame, new_cells: DataFrame
) -> DataFrame:
    """Return all workbooks of the ACO-years that depend on a file with new cells."""
    key_exprs = ("aco_id", "performance_year AS year_text", "file_path")
    flagged_cells = union_by_name(
        [
            project(loaded_cells, *key_exprs, is_new="false"),
            project(new_cells, *key_exprs, is_new="true"),
        ]
    )
    workbooks = project(
        aggregate(
            flagged_cells,
            ("aco_id", "year_text", "file_path"),
            has_new="bool_or(is_new)",
        ),
        "aco_id",
        "file_path",
        performance_year=to_year("year_text"),
        file_changed=over("bool_or(has_new)", WORKBOOK_KEY),
    )
    flagged_workbooks = derive_columns(
        workbooks, year_changed=over("bool_or(file_changed)", ACO_YEAR_KEY)
    )
    return project(flagged_workbooks.filter("year_changed"), *ACO_YEAR_KEY, "file_path")


def _build_merge_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    submissions_struct = f"struct({', '.join(_SUBMISSION_COLUMNS)})"
    old_df = project(before_df, *QUARTER_KEY, old_sources=submissions_struct)
    new_df = project(
        after_df, *QUARTER_KEY, *_MERGE_REPORT_COLUMNS, new_sources=submissions_struct
    )
    action_expr = first_match(
        {
            "inserted": "old_sources IS NULL",
            "deleted": "new_sources IS NULL",
            "updated": "old_sources != new_sources",
        },
        "kept",
    )
    joined_df = old_df.join(new_df, list(QUARTER_KEY), "full")
    return project(
        joined_df,
        *QUARTER_KEY,
        f"{action_expr} AS merge_action",
        *_MERGE_REPORT_COLUMNS,
    )
