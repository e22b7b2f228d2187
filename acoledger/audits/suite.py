"""Run a suite of data quality checks and report the status of each."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from acoledger.audits import (
    assignment,
    constraints,
    copies,
    members,
    projections,
    settlement,
    sheets,
    workbooks,
)
from acoledger.audits.findings import ERROR, WARN
from acoledger.operators.frames import aggregate
from acoledger.plans.ledger import Ledger
from acoledger.session import map_concurrently
from acoledger.sources.tables import create_local_relation, replace_table
from acoledger.sources.tasks import bounded_tasks

log = logging.getLogger(__name__)

Check = Callable[[Ledger], DataFrame]

STANDARD_CHECKS: dict[str, Check] = {
    "audit_staged_sheet_markers": sheets.staged_sheet_markers,
    "audit_typed_sheet_markers": sheets.typed_sheet_markers,
    "audit_unmapped_labels": sheets.unmapped_labels,
    "audit_delivery_ranking": workbooks.delivery_ranking,
    "audit_benchmark_year_labels": workbooks.benchmark_year_labels,
    "audit_regional_quarters": workbooks.regional_quarters,
    "audit_risk_score_grid": workbooks.risk_score_grid,
    "audit_agreements": projections.agreements,
    "audit_delivery_pairing": projections.delivery_pairing,
    "audit_projection_consistency": projections.projection_consistency,
    "audit_member_assignment": assignment.member_assignment,
    "audit_settlement_cells": settlement.settlement_cells,
    "audit_settlement_identities": settlement.settlement_identities,
    "audit_required_columns": constraints.required_columns,
    "audit_duplicate_keys": constraints.repeated_keys,
    "audit_value_rules": constraints.value_rules,
    "reconcile_member_fact": members.member_fact,
    "reconcile_member_rates": members.member_rates,
    "reconcile_person_years": members.person_years,
    "reconcile_member_settlement": members.member_settlement,
    "reconcile_settlement_risk": settlement.settlement_risk,
    "reconcile_settlement_copies": copies.settlement_copies,
}
ALL_CHECKS = {
    **STANDARD_CHECKS,
    "audit_declared_constraints": constraints.declared_constraints,
}


def run_checks(
    ledger: Ledger,
    checks: Mapping[str, Check] = STANDARD_CHECKS,
    findings_dir: str | None = None,
) -> DataFrame:
    """Return one row per check with its error and warning counts and status (error, warn or pass).

    A failing check does not stop the others. A check that raises is logged and reported as
    an error with null counts. If ``findings_dir`` is set, each check's offending rows are
    written to a subfolder named after the check.
    """

    def run_check(name: str) -> tuple[str, int | None, int | None, str]:
        try:
            findings_df = checks[name](ledger).filter("severity IS NOT NULL")
            if findings_dir:
                findings_df = replace_table(findings_df, f"{findings_dir}/{name}")
            count_exprs = {
                level: f"count_if(severity = '{level}')" for level in (ERROR, WARN)
            }
            with bounded_tasks(findings_df):
                error_count, warning_count = aggregate(
                    findings_df, [], **count_exprs
                ).first()
        except Exception:
            log.exception("check %s could not run", name)
            return name, None, None, ERROR
        return (
            name,
            error_count,
            warning_count,
            ERROR if error_count else WARN if warning_count else "pass",
        )

    # Submit in reverse order so the later checks, which read the largest tables, start first.
    results = map_concurrently(ledger.spark, run_check, reversed(checks))
    schema = "audit_name STRING, error_rows BIGINT, warn_rows BIGINT, status STRING"
    return create_local_relation(ledger.spark, reversed(results), schema)
