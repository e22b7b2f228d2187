"""The published tables, their dependencies and their output paths."""

from collections.abc import Iterable

STAGING_LAYER = "_stg_input_layer"

LAYERS = {
    "_int_input_layer": (
        "benchmark_historical",
        "benchmark_acpt",
        "benchmark_trend",
        "benchmark_risk_scores",
        "expenditures_annual",
        "expenditures_quarterly",
        "expenditures_regional",
        "member_month_risk",
        "settlement_values",
        "settlement_member_month_risk",
        "settlement_risk_ratio",
    ),
    "input_layer": (
        "projected_benchmark_by_type",
        "projected_benchmark_by_type_current",
        "projected_savings",
        "projected_savings_current",
        "settlement_outcome",
        "settlement_risk",
        "settlement_historical_benchmark",
        "settlement_renormalization",
    ),
    "semantic_layer": ("benchmark_aco_quarter", "member_month_benchmark"),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# The largest fact table is usually queried one year at a time.
PARTITION_COLUMN_BY_TABLE = {"member_month_benchmark": "performance_year"}

# The upstream published tables that each table depends on.
TABLE_DEPENDENCIES = {
    "benchmark_risk_scores": {"benchmark_historical"},
    "settlement_outcome": {"settlement_values"},
    "settlement_risk": {"settlement_values"},
    "settlement_historical_benchmark": {"settlement_values"},
    "settlement_renormalization": {"settlement_values"},
    "settlement_risk_ratio": {
        "settlement_member_month_risk",
        "settlement_risk",
        "settlement_historical_benchmark",
    },
    "projected_benchmark_by_type": {
        "benchmark_historical",
        "benchmark_acpt",
        "expenditures_annual",
        "expenditures_quarterly",
        "expenditures_regional",
        "settlement_outcome",
    },
    "projected_benchmark_by_type_current": {"projected_benchmark_by_type"},
    "projected_savings": {"projected_benchmark_by_type"},
    "projected_savings_current": {"projected_savings"},
    "benchmark_aco_quarter": {
        "projected_savings_current",
        "projected_benchmark_by_type_current",
        "member_month_risk",
        "benchmark_risk_scores",
        "settlement_risk_ratio",
    },
    "member_month_benchmark": {"benchmark_aco_quarter"},
}

_WORKBOOK_TABLES = tuple(
    name
    for name in LAYERS["_int_input_layer"]
    if name.startswith(("benchmark_", "expenditures_"))
)
# Table groups that a rebuild can select. Staging has only views, which are recreated on every run.
TABLE_GROUPS = {
    STAGING_LAYER: (),
    **LAYERS,
    "workbooks": _WORKBOOK_TABLES,
    "projections": tuple(
        name for name in LAYER_BY_TABLE if name.startswith("projected_")
    ),
    "members": tuple(name for name in LAYER_BY_TABLE if name.startswith("member_")),
    "settlements": tuple(
        name for name in LAYER_BY_TABLE if name.startswith("settlement_")
    ),
}

# The tables that directly depend on each setting.
DIRECT_CONSUMERS = {
    "cap": ("settlement_risk_ratio", "benchmark_aco_quarter"),
    "msr_bands": ("projected_savings",),
    "cohort_labels": (*_WORKBOOK_TABLES, "settlement_values"),
    "aco_id": tuple(LAYER_BY_TABLE),
}


def with_dependents(table_names: Iterable[str]) -> set[str]:
    """Return the given tables and all their direct and transitive dependents."""
    selected = set(table_names)
    while (
        new_dependents := {
            name
            for name, dependencies in TABLE_DEPENDENCIES.items()
            if dependencies & selected
        }
        - selected
    ):
        selected |= new_dependents
    return selected


def get_table_relative_path(table_name: str) -> str:
    """Return a published table's path relative to the output folder."""
    return f"{LAYER_BY_TABLE[table_name]}/{table_name}"
