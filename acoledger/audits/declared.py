"""Data quality constraints for every staged and published table.

Constraints are composed from shared rules: keys are unique, key and lineage columns are
not null, and categorical columns contain only accepted values.
"""

from collections.abc import Sequence

from acoledger.functions.cohorts import COHORTS
from acoledger.functions.parsing import is_full_match
from acoledger.functions.text import is_in
from acoledger.operators.constraints import (
    Constraint,
    RowRule,
    UniqueKey,
    require_accepted_values,
    require_condition,
    require_not_null,
)
from acoledger.plans.keys import (
    ACO_YEAR_KEY,
    MEMBER_MONTH_KEY,
    PAIRING_KEY,
    QUARTER_KEY,
)
from acoledger.plans.members.assignment import MONTHLY_SCORE, TYPE_SCORE
from acoledger.plans.members.identity import ROUTE_NAMES
from acoledger.plans.members.months import COHORT_SOURCES
from acoledger.plans.projection.savings import CURRENT_FLAGS
from acoledger.plans.risk.ratios import MIXED_BASIS, SCORE_BASES
from acoledger.plans.settlement.cells import PLACEHOLDERS
from acoledger.plans.settlement.fields import FACT_TABLES, WEIGHTED_AVERAGE
from acoledger.plans.settlement.population import COHORT_YEAR_KEYS
from acoledger.plans.staging.feeds import CELL_KEY_COLUMNS
from acoledger.plans.workbooks import labels
from acoledger.plans.workbooks.labels import AGREEMENT_YEARS, BENCHMARK_YEARS, UNMAPPED
from acoledger.sources.schemas import SETTLEMENT_SHEETS

_ROW_TYPES = (*COHORTS, "aged_disabled", "total")

COHORT_RULE = require_accepted_values("enrollment_type", COHORTS)
ROW_KIND_RULE = require_accepted_values("row_kind", ("CODE", "DETAIL", "TOTAL"))
HISTORICAL_COLUMN_RULE = require_accepted_values(
    "by_label", (*BENCHMARK_YEARS, "Benchmark")
)
MSR_TYPE_RULE = require_accepted_values("msr_type", ("Variable", "Fixed"))
AGREEMENT_YEAR_RULE = require_accepted_values(
    "acpt_performance_year_label", AGREEMENT_YEARS
)

_BENCHMARK_YEAR_RULE = require_accepted_values("by_label", BENCHMARK_YEARS)
_CROSSWALK_SOURCE_RULE = require_accepted_values(
    "mbi_crosswalk_source", ROUTE_NAMES.values()
)
_SCORE_SOURCE_RULE = require_accepted_values(
    "risk_score_source", (TYPE_SCORE, MONTHLY_SCORE)
)

WORKBOOK_CELL_KEY = UniqueKey(("sheet", *CELL_KEY_COLUMNS))
SETTLEMENT_CELL_KEY = UniqueKey(("table_code", *CELL_KEY_COLUMNS))
SETTLED_MONTH_KEY = UniqueKey((*ACO_YEAR_KEY, "bene_mbi_id", "year_month"))
# A person may have two plans in a month, so duplicates on this legacy key are only a warning.
PERSON_MONTH_KEY = UniqueKey(("aco_id", "member_month_sk"), severity="warn")


def _build_parsing_rules(markers: Sequence[str], numeric_pattern: str) -> list[RowRule]:
    """Require placeholder markers and percentages to parse to null, and numeric text to a number."""
    trimmed_text = "trim(value_text)"
    is_marker = f"{is_in(trimmed_text, markers)} OR endswith({trimmed_text}, '%')"
    looks_numeric = is_full_match(trimmed_text, rf"(?=\D*+\d){numeric_pattern}")
    return [
        require_condition("marker_parsed", "value_numeric IS NULL", where=is_marker),
        require_condition(
            "number_unparsed", "value_numeric IS NOT NULL", where=looks_numeric
        ),
    ]


WORKBOOK_PARSING_RULES = _build_parsing_rules(("", "-", "N/A"), r"[\d.+-]++")
_SETTLEMENT_PARSING_RULES = _build_parsing_rules(
    (*PLACEHOLDERS, "N/A", "NA", "Y", "N"), r"(?:[+-]*+[\d.,]++|[\d.+-]++[eE][\d.+-]*+)"
)


def _primary_key_constraints(
    key: Sequence[str], *extra_not_null: str
) -> list[Constraint]:
    return [UniqueKey(tuple(key)), *require_not_null(*key, *extra_not_null)]


def _null_propagation_rule(output_column: str, *input_columns: str) -> RowRule:
    any_null = " OR ".join(f"{column} IS NULL" for column in input_columns)
    return require_condition(
        f"{output_column} is null with its inputs",
        f"({output_column} IS NULL) = ({any_null})",
    )


_SUBMISSION_KEY = ("aco_id", "submission_id")
_SUBMISSION_RANK_COLUMNS = (*_SUBMISSION_KEY, "submission_rank", "is_latest_submission")
_CELL_LOCATION_CONSTRAINTS = require_not_null(
    *_SUBMISSION_KEY, "file_path", "row_num", "row_label", "column_label"
)
_STAGED_CELL_CONSTRAINTS = [
    *_CELL_LOCATION_CONSTRAINTS,
    *require_not_null("directory_name", "file_name"),
]
_PROJECTION_COLUMNS = (
    *("quarterly_submission_id", "acpt_performance_year_label"),
    *("is_agreement_defaulted", "is_settled"),
)
_SAVINGS_STATUS_CONSTRAINTS = [
    *require_not_null("msr_type"),
    MSR_TYPE_RULE,
    require_accepted_values("msr_basis_applied", ("fixed", "variable")),
    require_accepted_values("savings_status", ("above_msr", "below_msr", "no_savings")),
]
_EXPENDITURE_LABEL_CONSTRAINTS = [
    *require_not_null("metric", "column_variant"),
    require_accepted_values(
        "metric",
        (*labels.SECTION_METRICS.values(), *labels.HEADLINE_METRICS.values(), UNMAPPED),
    ),
    require_accepted_values(
        "column_variant",
        (*labels.COLUMN_VARIANTS.values(), labels.NATIONAL_VARIANT, UNMAPPED),
    ),
]


def _ranked_cell_constraints(
    header_column: str, *extra_not_null: str
) -> list[Constraint]:
    return [
        *_primary_key_constraints(
            ("file_path", "row_num", header_column),
            *_SUBMISSION_RANK_COLUMNS,
            "row_label",
            *extra_not_null,
        ),
        require_accepted_values("enrollment_type", (*_ROW_TYPES, UNMAPPED)),
    ]


def _benchmark_cell_constraints(
    header_column: str, accepted_values_rule: RowRule
) -> list[Constraint]:
    return [
        *_ranked_cell_constraints(header_column, "section_code", "enrollment_type"),
        accepted_values_rule,
    ]


def _current_projection_constraints(
    key: Sequence[str], metric_column: str
) -> list[Constraint]:
    return _primary_key_constraints(
        key,
        "benchmark_submission_id",
        metric_column,
        f"{metric_column}_pmpm",
        *_PROJECTION_COLUMNS,
    )


def _reported_value_constraints(
    key: Sequence[str], *extra_not_null: str
) -> list[Constraint]:
    return _primary_key_constraints(key, "submission_id", "file_path", *extra_not_null)


TABLE_CONSTRAINTS: dict[str, list[Constraint]] = {
    "cohort_labels": [
        *_primary_key_constraints(["row_label_upper"], *labels.COHORT_COLUMNS),
        require_accepted_values("enrollment_type", _ROW_TYPES),
    ],
    "msr_bands": [*require_not_null("msr_at_low", "msr_at_high")],
    "aco_agreements": [
        *_primary_key_constraints(ACO_YEAR_KEY, "msr_type"),
        MSR_TYPE_RULE,
        AGREEMENT_YEAR_RULE,
    ],
    "stage_workbook_cells": [
        UniqueKey(CELL_KEY_COLUMNS),
        *_STAGED_CELL_CONSTRAINTS,
        *WORKBOOK_PARSING_RULES,
    ],
    "stage_settlement_cells": [
        UniqueKey(CELL_KEY_COLUMNS),
        *_STAGED_CELL_CONSTRAINTS,
        *require_not_null("performance_year", "row_kind"),
        ROW_KIND_RULE,
        *_SETTLEMENT_PARSING_RULES,
    ],
    "benchmark_historical": _benchmark_cell_constraints(
        "by_label", HISTORICAL_COLUMN_RULE
    ),
    "benchmark_trend": _benchmark_cell_constraints("by_label", _BENCHMARK_YEAR_RULE),
    "benchmark_acpt": _benchmark_cell_constraints(
        "column_label", require_accepted_values("py_label", AGREEMENT_YEARS)
    ),
    "benchmark_risk_scores": [
        *_primary_key_constraints(
            ("file_path", "enrollment_type", "by_label"), *_SUBMISSION_RANK_COLUMNS
        ),
        COHORT_RULE,
        _BENCHMARK_YEAR_RULE,
    ],
    "expenditures_annual": [
        *_ranked_cell_constraints("column_label", "benchmark_year"),
        *_EXPENDITURE_LABEL_CONSTRAINTS,
        require_accepted_values("benchmark_year_label", BENCHMARK_YEARS),
    ],
    "expenditures_quarterly": [
        *_ranked_cell_constraints("column_label", "period"),
        *_EXPENDITURE_LABEL_CONSTRAINTS,
    ],
    "expenditures_regional": [
        *_ranked_cell_constraints("column_label", "period", "enrollment_type"),
        *require_not_null("metric", "period_type", "is_latest_quarter"),
        require_accepted_values(
            "metric", (*labels.REGIONAL_METRICS.values(), UNMAPPED)
        ),
        require_accepted_values(
            "period_type", (*labels.PERIOD_TYPES.values(), UNMAPPED)
        ),
    ],
    "member_month_risk": [
        *_primary_key_constraints(MEMBER_MONTH_KEY, "is_assigned"),
        *(COHORT_RULE, _CROSSWALK_SOURCE_RULE, _SCORE_SOURCE_RULE),
        require_accepted_values("enrollment_type_source", COHORT_SOURCES),
    ],
    "settlement_values": [
        SETTLEMENT_CELL_KEY,
        UniqueKey(
            ("file_path", "fact", "field_name", "enrollment_type"),
            "field_name IS NOT NULL",
        ),
        *_CELL_LOCATION_CONSTRAINTS,
        *require_not_null(
            "performance_year", "submission_rank", "is_preferred_submission"
        ),
        *require_not_null(
            "table_code", "row_kind", "enrollment_type", "is_placeholder"
        ),
        require_accepted_values("table_code", SETTLEMENT_SHEETS.values()),
        require_accepted_values(
            "enrollment_type", (*_ROW_TYPES, WEIGHTED_AVERAGE, UNMAPPED)
        ),
        require_accepted_values("fact", FACT_TABLES),
    ],
    "settlement_member_month_risk": [
        *_primary_key_constraints(SETTLED_MONTH_KEY.columns, "enrollment_type"),
        *(COHORT_RULE, _CROSSWALK_SOURCE_RULE),
    ],
    "settlement_risk_ratio": [*_primary_key_constraints(COHORT_YEAR_KEYS), COHORT_RULE],
    "projected_benchmark_by_type": [
        *_primary_key_constraints(
            (*PAIRING_KEY, "enrollment_type"), *CURRENT_FLAGS, *_PROJECTION_COLUMNS
        ),
        *(COHORT_RULE, AGREEMENT_YEAR_RULE),
    ],
    "projected_benchmark_by_type_current": [
        *_current_projection_constraints(
            (*QUARTER_KEY, "enrollment_type"), "projected_updated_benchmark_expenditure"
        ),
        COHORT_RULE,
    ],
    "projected_savings": [
        *_primary_key_constraints(PAIRING_KEY, *CURRENT_FLAGS, *_PROJECTION_COLUMNS),
        *_SAVINGS_STATUS_CONSTRAINTS,
    ],
    "projected_savings_current": [
        *_current_projection_constraints(
            QUARTER_KEY, "mean_projected_updated_benchmark"
        ),
        *_SAVINGS_STATUS_CONSTRAINTS,
    ],
    "settlement_outcome": _reported_value_constraints(
        ACO_YEAR_KEY, "settlement_delivery_count"
    ),
    "settlement_risk": [
        *_reported_value_constraints(COHORT_YEAR_KEYS),
        require_accepted_values("enrollment_type", (*COHORTS, WEIGHTED_AVERAGE)),
    ],
    "settlement_historical_benchmark": [
        *_reported_value_constraints(COHORT_YEAR_KEYS),
        COHORT_RULE,
    ],
    "settlement_renormalization": [
        *_reported_value_constraints(COHORT_YEAR_KEYS),
        COHORT_RULE,
    ],
    "benchmark_aco_quarter": [
        *_primary_key_constraints(
            QUARTER_KEY,
            "quarter_num",
            "benchmark_submission_id",
            "is_current_projection",
        ),
        *require_not_null("risk_score_cap", "cap_upper_bound", "is_settled"),
        require_accepted_values("py_risk_score_basis", (*SCORE_BASES, MIXED_BASIS)),
        require_condition(
            "only a binding cap scales", "is_cap_binding = (cap_factor != 1)"
        ),
        require_condition(
            "only a binding cap parts the methods",
            "is_cap_binding OR risk_adjusted_benchmark_method_difference = 0",
        ),
        _null_propagation_rule("cap_factor", "aggregate_risk_ratio"),
        _null_propagation_rule(
            "risk_adjusted_benchmark", "risk_adjusted_benchmark_uncapped", "cap_factor"
        ),
        _null_propagation_rule(
            "risk_adjusted_benchmark_cms", "risk_adjusted_benchmark"
        ),
    ],
    "member_month_benchmark": [
        *_primary_key_constraints(
            ["member_month_id"],
            "member_month_sk",
            *MEMBER_MONTH_KEY,
            "performance_year",
        ),
        *require_not_null("is_assigned", "has_benchmark", "is_settled"),
        *(PERSON_MONTH_KEY, COHORT_RULE, _SCORE_SOURCE_RULE),
        require_condition(
            "a benchmark has a flat rate",
            "has_benchmark = (flat_benchmark_pmpm IS NOT NULL)",
        ),
        require_condition(
            "a risk ratio needs a score",
            "risk_ratio IS NULL",
            where="risk_score IS NULL",
        ),
        _null_propagation_rule(
            "risk_adjusted_benchmark_pmpm",
            "enrollment_type_benchmark_pmpm",
            "risk_ratio",
        ),
        _null_propagation_rule(
            "risk_adjusted_benchmark_pmpm_capped",
            "risk_adjusted_benchmark_pmpm",
            "cap_factor",
        ),
    ],
}
