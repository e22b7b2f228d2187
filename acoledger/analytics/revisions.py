"""Changes between successive versions of a payer workbook."""

from pyspark.sql import DataFrame

from acoledger.functions.text import first_match, normalized
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import join_lookup
from acoledger.operators.ranking import descending, list_versions, over
from acoledger.plans.keys import SHEET_ROW_SALT, DELIVERY_KEY, PAIRING_KEY, QUARTER_KEY
from acoledger.plans.workbooks.series import SERIES_KEYS, add_series_keys

_CELL_LABEL_COLUMNS = (
    "section_code",
    "section_label",
    "row_label",
    "column_group_label",
    "column_label",
)


def compute_delivery_drift(savings_projections: DataFrame) -> DataFrame:
    """Compute the change in each quarter's projection between consecutive calculable benchmark deliveries."""
    projection_struct = (
        "struct(benchmark_submission_id, savings_status, "
        "mean_projected_updated_benchmark AS benchmark, projected_savings_percentage AS rate)"
    )
    with_previous = derive_columns(
        savings_projections.filter("is_calculable"),
        previous=over(
            f"lag({projection_struct})", QUARTER_KEY, descending("benchmark_recency")
        ),
    )
    return project(
        with_previous.filter("previous IS NOT NULL"),
        *PAIRING_KEY,
        "previous.benchmark_submission_id AS previous_submission_id",
        "savings_status",
        previous_savings_status="previous.savings_status",
        benchmark_change="mean_projected_updated_benchmark - previous.benchmark",
        savings_percentage_change="projected_savings_percentage - previous.rate",
        status_changed="NOT savings_status <=> previous.savings_status",
    )


def diff_sheet_versions(staged_cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the cells added, removed or changed in numeric value in each sheet's latest version.

    Cells are matched by label because row positions can change between versions.
    """
    versions = derive_columns(
        list_versions(workbooks, SERIES_KEYS, DELIVERY_KEY),
        issues=over("count(*)", SERIES_KEYS),
    )
    latest_two_versions = versions.filter("issues > 1 AND submission_rank <= 2")
    versioned_cells = join_lookup(
        add_series_keys(staged_cells),
        latest_two_versions,
        (*SERIES_KEYS, *DELIVERY_KEY),
        "inner",
        SHEET_ROW_SALT,
    )
    cell_values = aggregate(
        versioned_cells,
        (
            *SERIES_KEYS,
            *(f"{normalized(label)} AS {label}" for label in _CELL_LABEL_COLUMNS),
        ),
        newest_issue="min(submission_rank)",
        oldest_issue="max(submission_rank)",
        old_value="max(value_numeric) FILTER (WHERE submission_rank = 2)",
        new_value="max(value_numeric) FILTER (WHERE submission_rank = 1)",
    )
    change_kind = first_match(
        {
            "added": "oldest_issue = 1",
            "removed": "newest_issue = 2",
            "changed": "NOT old_value <=> new_value",
        }
    )
    changes = project(
        cell_values,
        *SERIES_KEYS,
        *_CELL_LABEL_COLUMNS,
        f"{change_kind} AS change_kind",
        "old_value",
        "new_value",
    )
    return changes.filter("change_kind IS NOT NULL")
