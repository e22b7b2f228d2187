"""Peer comparison of each ACO's reported spending and utilization."""

from pyspark.sql import DataFrame

from acoledger.functions.arithmetic import as_double, safe_divide
from acoledger.functions.text import normalized, is_in
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.ranking import rank_within_group
from acoledger.plans.keys import QUARTER_KEY
from acoledger.plans.workbooks.labels import NATIONAL_VARIANT, UNMAPPED
from acoledger.sources.scratch import materialize

_COHORT_METRIC = "total_expenditures_per_capita"
_METRICS = (
    _COHORT_METRIC,
    "component_expenditures_per_beneficiary",
    "additional_utilization_rates",
)
_LINE_ITEM_KEY = (*QUARTER_KEY, "metric", "line_item")


def compare_to_peers(quarterly_expenditures: DataFrame) -> DataFrame:
    """Compare the latest quarterly line items with all-ACO and national values, and rank the ACOs.

    If a report has two national columns, the 12-month one takes precedence, even when it is null.
    """
    cells = derive_columns(
        quarterly_expenditures.filter(
            f"""is_latest_submission AND performance_year IS NOT NULL AND period IS NOT NULL
                AND {is_in("metric", _METRICS)} AND column_variant != '{UNMAPPED}'
                AND NOT enrollment_type <=> '{UNMAPPED}'"""
        ),
        line_item=f"if(metric = '{_COHORT_METRIC}', enrollment_type, {normalized('row_label')})",
    )
    column_values = aggregate(
        cells,
        (*_LINE_ITEM_KEY, "column_variant", "column_label"),
        figure=as_double("max(value_numeric)"),
    )
    national_sort_key = (
        "struct(NOT contains(upper(column_label), '12-MONTH'), column_label)"
    )
    line_items = aggregate(
        column_values,
        _LINE_ITEM_KEY,
        aco_value="max(figure) FILTER (WHERE column_variant = 'aco_specific')",
        all_acos_value="max(figure) FILTER (WHERE column_variant = 'all_mssp_acos')",
        national_value=(
            f"min_by(figure, {national_sort_key}) FILTER (WHERE column_variant = '{NATIONAL_VARIANT}')"
        ),
    )
    peer_group_key = [column for column in _LINE_ITEM_KEY if column != "aco_id"]
    return project(
        rank_within_group(
            materialize(line_items, "lines"), peer_group_key, "aco_value"
        ),
        *line_items.columns,
        ratio_to_all_acos=safe_divide("aco_value", "all_acos_value"),
        ratio_to_national=safe_divide("aco_value", "national_value"),
        peer_count="n_ranked",
        peer_rank="rank",
    )
