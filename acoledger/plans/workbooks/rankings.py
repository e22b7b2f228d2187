"""Submission rankings for all seven workbook tables, with one row per table and workbook."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from acoledger.functions.text import literal
from acoledger.operators.casting import cast_columns
from acoledger.operators.frames import (
    aggregate,
    derive_columns,
    project,
    union_by_name,
    unpivot_rows,
)
from acoledger.operators.ranking import list_versions
from acoledger.plans.keys import ACO_YEAR_KEY, DELIVERY_KEY, QUARTER_KEY
from acoledger.plans.staging.feeds import WORKBOOK_DELIVERY_TYPES
from acoledger.plans.workbooks import labels

# Window partition keys: workbooks that share these values are ranked against each other.
RANKING_KEYS = ("model_name", *ACO_YEAR_KEY, "window_key")

# Table name -> (cell filter, ranking partition key in addition to ACO and year).
_RANKED_TABLE_SPECS = {
    "benchmark_historical": (labels.IS_HISTORICAL, "NULL"),
    "benchmark_acpt": (labels.IS_ACPT, "NULL"),
    "benchmark_trend": (labels.IS_TREND, "NULL"),
    "benchmark_risk_scores": (labels.IS_RISK_SCORE, "NULL"),
    "expenditures_annual": (labels.IS_ANNUAL, "benchmark_year"),
    "expenditures_quarterly": (labels.IS_QUARTERLY, "period"),
    "expenditures_regional": (labels.IS_REGIONAL, "period"),
}


def _ranking_key_exprs(table_name: str) -> dict[str, str]:
    _, window_key = _RANKED_TABLE_SPECS[table_name]
    return {
        "model_name": literal(table_name),
        "window_key": f"CAST({window_key} AS STRING)",
    }


def build_rankings_from_cells(raw_cells: DataFrame) -> DataFrame:
    """Compute the rankings a build would publish in one scan, without building the tables."""
    workbooks = aggregate(
        raw_cells.filter(
            " OR ".join(
                f"({predicate})" for predicate, _ in _RANKED_TABLE_SPECS.values()
            )
        ),
        (*QUARTER_KEY, "benchmark_year", *DELIVERY_KEY),
        **{
            name: f"bool_or({predicate})"
            for name, (predicate, _) in _RANKED_TABLE_SPECS.items()
        },
    )
    unpivoted = unpivot_rows(
        cast_columns(workbooks, WORKBOOK_DELIVERY_TYPES),
        (*ACO_YEAR_KEY, *DELIVERY_KEY),
        (
            {**_ranking_key_exprs(name), "is_in_table": name}
            for name in _RANKED_TABLE_SPECS
        ),
    )
    ranked = list_versions(unpivoted.filter("is_in_table"), RANKING_KEYS, DELIVERY_KEY)
    return derive_columns(ranked, is_latest_submission="submission_rank = 1")


def build_rankings_from_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract the distinct rankings from the published tables."""
    columns = (*ACO_YEAR_KEY, *DELIVERY_KEY, "submission_rank", "is_latest_submission")
    cells = union_by_name(
        project(tables[name], *columns, **_ranking_key_exprs(name))
        for name in _RANKED_TABLE_SPECS
    )
    return cells.distinct()
