"""Deduplicate overlapping assignment lists to one row per ACO, person and month.

Each year's package of lists also restates earlier months using a different risk model. A
month therefore counts as assigned only if its list reports that month's year and is
pinned, meaning it comes from the earliest package that reports that year.
"""

from pyspark.sql import DataFrame

from acoledger.functions.cohorts import flag_to_cohort
from acoledger.functions.parsing import to_year
from acoledger.functions.text import first_match
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.joins import join_lookup
from acoledger.operators.month_runs import (
    RUN_COLUMNS,
    deduplicate_months,
    pack_months,
    unpack_months,
)
from acoledger.operators.ranking import ascending, descending, over
from acoledger.plans.keys import ACO_PERSON_KEY, PERSON_SALT
from acoledger.plans.members.identity import CROSSWALK_SOURCE, DIRECT, attach_person
from acoledger.sources.schemas import COHORT_SCORE_COLUMNS, MONTHLY_SCORE_COLUMNS

TYPE_SCORE = "assignment_list_type_score"
MONTHLY_SCORE = "assignment_list_monthly_score"

LIST_FILE_KEY = ("aco_id", "file_name")
REPORT_YEAR_DIGITS = "lpad(CAST(report_year AS STRING), 4, '0')"

_REPORT_PACKAGE_YEAR_EXPR = "report_year * 10000 + package_year"
_GOVERNING_ROW_ORDER = [
    *descending("is_assigned", "file_date", "is_direct", "file_name", "bene_mbi_id"),
    *descending(
        "enroll_flag", "risk_score", "assignment_type", "new_enrollee", "hcc_version"
    ),
    *ascending("score_column"),
]
_GOVERNING_ROW_EXPRS = {
    "alr_bene_mbi_id": "bene_mbi_id",
    "mbi_crosswalk_source": CROSSWALK_SOURCE,
    "alr_file_name": "file_name",
    "alr_file_date": "file_date",
    "is_assigned": "is_assigned",
    "enroll_flag": "enroll_flag",
    "score_column_type": flag_to_cohort("score_column"),
    "risk_score": "risk_score",
    "risk_score_source": first_match(
        {TYPE_SCORE: "score_column > 0", MONTHLY_SCORE: "risk_score IS NOT NULL"}
    ),
    "new_enrollee": "new_enrollee",
    "assignment_type": "assignment_type",
    "hcc_version": "hcc_version",
}


def _substring_after(column: str, token: str, length: int) -> str:
    return f"substr({column}, nullif(instr({column}, '{token}'), 0) + {len(token)}, {length})"


def parse_package_year(file_name_col: str) -> str:
    """Return SQL that parses a list's package year from the ``.Dyy`` stamp in its file name."""
    return to_year(f"concat('20', {_substring_after(file_name_col, '.D', 2)})")


def parse_report_year(file_name_col: str) -> str:
    """Return SQL for the year in an annual or quarterly list's file name, else its package year."""
    year_expr = f"coalesce({_substring_after(file_name_col, '.AALR.Y', 4)}, {_substring_after(file_name_col, '.QALR.', 4)})"
    return f"coalesce({to_year(year_expr)}, {parse_package_year(file_name_col)})"


def _is_in_report_year(month_col: str) -> str:
    return f"startswith({month_col}, {REPORT_YEAR_DIGITS})"


def _filter_identified_rows(assignments_df: DataFrame) -> DataFrame:
    """Keep rows with a beneficiary ID. Rows without one never affect the results."""
    return assignments_df.filter("current_bene_mbi_id IS NOT NULL")


def _with_list_years(lists_df: DataFrame) -> DataFrame:
    file_name_col = "file_name"
    return derive_columns(
        lists_df,
        package_year=parse_package_year(file_name_col),
        report_year=parse_report_year(file_name_col),
    )


def get_dated_lists(runs_df: DataFrame) -> DataFrame:
    """Return one row per ACO and list in ``list_runs``, with ``package_year`` and ``report_year``."""
    return _with_list_years(aggregate(runs_df, LIST_FILE_KEY))


def flag_pinned_lists(lists_df: DataFrame) -> DataFrame:
    """Add ``is_pinned``, true for lists from the earliest package per ACO and report year."""
    min_package_year = over("min(package_year)", ["aco_id", "report_year"])
    return derive_columns(
        lists_df, is_pinned=f"coalesce(package_year = {min_package_year}, false)"
    )


def assignment_packages(assignments_df: DataFrame) -> DataFrame:
    """Return each list's years, pinned flag, total row count and report-year row count."""
    yearly_counts_df = aggregate(
        _filter_identified_rows(assignments_df),
        (*LIST_FILE_KEY, "left(bene_member_month, 4) AS calendar_year"),
        listed="count(*)",
    )
    return aggregate(
        flag_pinned_lists(_with_list_years(yearly_counts_df)),
        (*LIST_FILE_KEY, "package_year", "report_year", "is_pinned"),
        row_count="sum(listed)",
        own_year_rows=f"sum(if({_is_in_report_year('calendar_year')}, listed, 0))",
    )


def list_runs(assignments_df: DataFrame) -> DataFrame:
    """Pack rows with a beneficiary ID into month runs, reducing the 16 score columns to one.

    Newer lists have one score column per cohort, and ``score_column`` is the cohort flag of
    the first non-null one. Older lists have one score column per month.
    """
    cohort_cases = " ".join(
        f"WHEN {column} IS NOT NULL THEN {flag}"
        for flag, column in enumerate(COHORT_SCORE_COLUMNS, start=1)
    )
    month_cases = " ".join(
        f"WHEN '{column[-2:]}' THEN {column}" for column in MONTHLY_SCORE_COLUMNS
    )
    scored_df = project(
        derive_columns(
            _filter_identified_rows(assignments_df),
            month_digits="substr(bene_member_month, 5, 2)",
        ),
        *LIST_FILE_KEY,
        "file_date",
        "enroll_flag",
        "assignment_type",
        "new_enrollee",
        "hcc_version",
        bene_mbi_id="current_bene_mbi_id",
        year_month="bene_member_month",
        score_column=f"CASE {cohort_cases} END",
        risk_score=f"coalesce({', '.join(COHORT_SCORE_COLUMNS)}, CASE month_digits {month_cases} END)",
    )
    return pack_months(scored_df)


def get_candidate_runs(runs_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Return the ``list_runs`` rows that have a non-null month and match a known person."""
    return attach_person(
        runs_df.filter("base_month IS NOT NULL"), directory_df, "inner"
    )


def governing_runs(candidates_df: DataFrame, lists_df: DataFrame) -> DataFrame:
    """Select the highest-priority candidate per ACO, person and month.

    ``lists_df`` must hold all lists with their package and report years. Assigned rows rank
    first, then the latest list, then direct ID matches. The remaining tie-breakers only make
    the result deterministic.
    """
    # Aggregate to one row per ACO, which stays broadcastable at scales where one per list would not.
    pinned_years_df = aggregate(
        flag_pinned_lists(lists_df).filter("is_pinned"),
        ["aco_id"],
        pinned=f"collect_set({_REPORT_PACKAGE_YEAR_EXPR})",
    )
    is_pinned = f"array_contains(pinned, {_REPORT_PACKAGE_YEAR_EXPR}) IS TRUE"
    flagged_df = project(
        _with_list_years(
            join_lookup(candidates_df, pinned_years_df, ["aco_id"], salt=PERSON_SALT)
        ),
        "* EXCEPT (pinned)",
        is_assigned=f"{is_pinned} AND {_is_in_report_year('base_month')}",
        is_direct=f"route = {DIRECT}",
    )
    deduplicated_df = deduplicate_months(
        flagged_df, ACO_PERSON_KEY, _GOVERNING_ROW_ORDER
    )
    return project(
        deduplicated_df,
        *ACO_PERSON_KEY,
        *RUN_COLUMNS,
        "package_year",
        "report_year",
        **_GOVERNING_ROW_EXPRS,
    )


def best_assignment_rows(governing_runs_df: DataFrame) -> DataFrame:
    """Unpack governing runs into one row per ACO, person and month."""
    return unpack_months(
        governing_runs_df, "aco_id", "person_id", "year_month", *_GOVERNING_ROW_EXPRS
    )
