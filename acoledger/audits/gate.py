"""Quality gate that releases facts for valid ACO-years and quarantines those that fail an audit.

A release is one version of a ``VersionedFolder``, with the tables ``findings`` and, for each
fact, ``released_<fact>`` and ``quarantined_<fact>``. The tables are committed atomically, so no
row is ever missing, duplicated, or both released and quarantined.
"""

from pyspark.sql import DataFrame

from acoledger.audits.findings import ERROR, WARN
from acoledger.audits.suite import STANDARD_CHECKS
from acoledger.functions.text import literal
from acoledger.operators.frames import aggregate, project, union_by_name
from acoledger.operators.joins import SaltSpec, join_lookup
from acoledger.plans.descriptions import add_column_comments
from acoledger.plans.keys import ACO_YEAR_KEY, PERSON_SALT
from acoledger.plans.ledger import Ledger
from acoledger.plans.settings import settings_of, store_lookup_tables
from acoledger.session import map_concurrently
from acoledger.sources.scratch import materialize
from acoledger.sources.tables import create_split_tables, write_files
from acoledger.sources.versions import Version, VersionedFolder

# A swapped sheet cannot be attributed to one year, so these audits quarantine all years of the ACO.
ACO_WIDE_AUDITS = ("audit_staged_sheet_markers", "audit_typed_sheet_markers")
GATING_AUDITS = (
    *ACO_WIDE_AUDITS,
    "audit_delivery_ranking",
    "audit_benchmark_year_labels",
    "audit_agreements",
    "audit_delivery_pairing",
    "audit_projection_consistency",
    "audit_settlement_identities",
)
FINDINGS_TABLE = "findings"
RELEASED, QUARANTINED = PLACES = ("released", "quarantined")
SAVINGS = "projected_savings_current"
MEMBERS = "member_month_benchmark"
_SALTS = {MEMBERS: PERSON_SALT, SAVINGS: SaltSpec("period", 1)}


def _get_normalized_findings(ledger: Ledger, audit_name: str) -> DataFrame:
    """Return an audit's errors and warnings in a common schema, with audit-specific columns as JSON."""
    findings_df = STANDARD_CHECKS[audit_name](ledger).filter("severity IS NOT NULL")
    detail_columns = ", ".join(
        column
        for column in findings_df.columns
        if column not in (*ACO_YEAR_KEY, "severity")
    )
    is_aco_wide = audit_name in ACO_WIDE_AUDITS
    return project(
        findings_df,
        "aco_id",
        performance_year="int(NULL)" if is_aco_wide else "performance_year",
        is_aco_wide=str(is_aco_wide),
        severity="severity",
        details=f"to_json(struct({detail_columns}))",
    )


def get_quarantine_scope(findings_df: DataFrame) -> DataFrame:
    """Return the years to quarantine for each ACO with an error.

    ``all_years_held`` is true if every year is quarantined; otherwise ``held_years`` lists them.
    """
    return aggregate(
        findings_df.filter(f"severity = '{ERROR}'"),
        ["aco_id"],
        all_years_held="bool_or(is_aco_wide)",
        held_years="collect_set(performance_year)",
    )


def with_release_destination(
    fact_df: DataFrame, quarantine_scope_df: DataFrame, salt: SaltSpec
) -> DataFrame:
    """Add a ``place`` column, 'released' or 'quarantined', based on ``get_quarantine_scope`` output."""
    is_quarantined = "all_years_held OR array_contains(held_years, performance_year)"
    return project(
        join_lookup(fact_df, quarantine_scope_df, ["aco_id"], salt=salt),
        *fact_df.columns,
        place=f"if({is_quarantined}, '{QUARANTINED}', '{RELEASED}')",
    )


def publish_release(ledger: Ledger, output_dir: str) -> Version:
    """Build and audit both fact tables, and commit them as the next version of ``output_dir``.

    Each fact is computed once, and a single write produces its released and quarantined tables.
    """
    ledger.plan_storing(*ledger.SHARED_STEPS)
    with VersionedFolder(ledger.spark, output_dir).run("gated release") as run:
        tables = {
            FINDINGS_TABLE: run.table(FINDINGS_TABLE),
            **store_lookup_tables(ledger, run),
        }

        def audit_or_prepare(name: str) -> None:
            if name in GATING_AUDITS:
                write_files(
                    _get_normalized_findings(ledger, name),
                    f"{run.path(FINDINGS_TABLE)}/audit_name={name}",
                )
            else:
                ledger.prepare(name)

        def write_fact(fact_name: str) -> None:
            routed_df = with_release_destination(
                add_column_comments(ledger[fact_name]),
                quarantine_scope_df,
                _SALTS[fact_name],
            )
            for destination, folder in create_split_tables(
                routed_df, run.path(fact_name), "place", PLACES
            ):
                tables[f"{destination}_{fact_name}"] = run.table(
                    f"{fact_name}/{folder}"
                )

        map_concurrently(ledger.spark, audit_or_prepare, [*_SALTS, *GATING_AUDITS])
        quarantine_scope_df = materialize(
            get_quarantine_scope(ledger.spark.read.parquet(run.path(FINDINGS_TABLE))),
            "holds",
        )
        map_concurrently(ledger.spark, write_fact, _SALTS)
        return run.commit(tables, settings_of(ledger))


def build_release_report(version: Version) -> DataFrame:
    """Summarize a release's findings and its released and quarantined row counts per ACO-year."""
    grain_by_fact = {SAVINGS: "quarters", MEMBERS: "member_months"}
    count_columns = {
        f"{destination}_{fact_name}": f"{destination}_{grain}"
        for fact_name, grain in grain_by_fact.items()
        for destination in PLACES
    }
    tables = version.read_all([FINDINGS_TABLE, *count_columns])
    rate_columns = {f"{RELEASED}_{MEMBERS}": "risk_adjusted_benchmark_pmpm_capped"}
    row_counts_df = aggregate(
        union_by_name(
            project(
                tables[name],
                *ACO_YEAR_KEY,
                held_in=literal(name),
                rate=rate_columns.get(name, "NULL"),
            )
            for name in count_columns
        ),
        ACO_YEAR_KEY,
        **{
            column: f"count_if(held_in = '{name}')"
            for name, column in count_columns.items()
        },
        released_benchmark_total="sum(rate)",
    )
    finding_counts_df = aggregate(
        tables[FINDINGS_TABLE],
        (
            "aco_id AS its_aco",
            "performance_year AS its_year",
            "is_aco_wide",
            "audit_name",
        ),
        errors=f"count_if(severity = '{ERROR}')",
        warnings=f"count_if(severity = '{WARN}')",
    )
    join_condition = (row_counts_df.aco_id == finding_counts_df.its_aco) & (
        finding_counts_df.is_aco_wide
        | (row_counts_df.performance_year == finding_counts_df.its_year)
    )
    audit_aggs = {
        "error_rows": "coalesce(sum(errors), 0)",
        "warn_rows": "coalesce(sum(warnings), 0)",
        "failed_audits": (
            "nullif(array_join(sort_array(collect_set(if(errors > 0, audit_name, NULL))), ','), '')"
        ),
    }
    report_df = aggregate(
        row_counts_df.join(finding_counts_df, join_condition, "left"),
        row_counts_df.columns,
        **audit_aggs,
    )
    return project(
        report_df,
        *ACO_YEAR_KEY,
        *audit_aggs,
        *count_columns.values(),
        "released_benchmark_total",
    )
