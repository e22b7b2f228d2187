"""Reconcile enrollment from one governing list per month with person-level assignment.

An enrollment feed sources each ACO-month from a single list, whereas assignment uses every
pinned list for the month's year. This module reports where and why the two counts differ.
"""

from pyspark.sql import DataFrame

from acoledger.functions.parsing import is_full_match, to_year
from acoledger.functions.text import first_match, to_sql_literals
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.joins import join_lookup
from acoledger.operators.month_runs import pack_months, filter_months, unpack_months
from acoledger.operators.ranking import ascending, descending, first_per_group, over
from acoledger.plans.keys import ACO_PERSON_KEY, MBI_SALT
from acoledger.plans.members.assignment import (
    LIST_FILE_KEY,
    parse_package_year,
    parse_report_year,
)
from acoledger.plans.members.identity import attach_person
from acoledger.sources.scratch import materialize

# File name predicate for each list kind, highest priority first.
LIST_KINDS = {
    "benchmark_year": "contains(file_name, '.AALR.Y')",
    **{f"Q{n}": f"file_name RLIKE '[.]QALR[.][0-9]{{4}}Q{n}'" for n in (4, 3, 2, 1)},
    "initial": "contains(file_name, '.AALR.')",
    "other": "true",
}
_ACO_MONTH_KEY = ("aco_id", "year_month")
_LIST_YEAR_KEY = (*LIST_FILE_KEY, "base_month")
_HAS_VALID_MONTHS = is_full_match("base_month", "[0-9]{4}01")
_GOVERNING_LIST_ORDER = [
    *ascending(parse_package_year("file_name")),
    *ascending(f"array_position(array({to_sql_literals(LIST_KINDS)}), list_kind)"),
    *descending("file_name"),
]
_MONTH_MASK_COLUMNS = ("enrolled", "unresolved", "assigned")
# For each metric, the bitmask of months in which a person or unresolved ID is counted.
_MONTH_MASK_BY_METRIC = {
    "enrolled_persons": "enrolled",
    "unresolved_ids": "unresolved",
    "assigned_persons": "assigned",
    "enrolled_only": "enrolled & ~assigned",
    "assigned_only": "assigned & ~enrolled",
}


def select_governing_lists(list_runs_df: DataFrame) -> DataFrame:
    """Select one list per ACO and valid month, by earliest package and then list kind priority."""
    lists_df = aggregate(
        list_runs_df.filter(_HAS_VALID_MONTHS), _LIST_YEAR_KEY, months="bit_or(months)"
    )
    candidates_df = derive_columns(
        unpack_months(lists_df, *LIST_FILE_KEY, "year_month"),
        list_kind=first_match(LIST_KINDS),
        file_count=over("count(*)", _ACO_MONTH_KEY),
        is_off_year=f"({parse_report_year('file_name')} = {to_year('left(year_month, 4)')}) IS NOT TRUE",
    )
    return first_per_group(candidates_df, _ACO_MONTH_KEY, _GOVERNING_LIST_ORDER)


def governing_list_gap(
    list_runs_df: DataFrame, directory_df: DataFrame, assigned_df: DataFrame
) -> DataFrame:
    """Return each ACO-month's governing list with enrolled versus assigned person counts.

    Both sides are combined into one row of month bitmasks per person and year, and are exploded
    into months only on the map side of the final aggregation.
    """
    governing_lists_df = materialize(
        select_governing_lists(list_runs_df), "governing-lists"
    )
    governed_months_df = project(
        pack_months(governing_lists_df.select(*LIST_FILE_KEY, "year_month")),
        *_LIST_YEAR_KEY,
        governed="months",
    )
    listed_df = project(list_runs_df, *_LIST_YEAR_KEY, "bene_mbi_id", "months")
    enrolled_df = filter_months(
        join_lookup(listed_df, governed_months_df, _LIST_YEAR_KEY, "inner", MBI_SALT),
        "governed",
    )
    person_year_key = (*ACO_PERSON_KEY, "base_month")
    combined_df = union_by_name(
        [
            project(
                attach_person(enrolled_df, directory_df),
                *person_year_key,
                unknown_id="if(person_id IS NULL, bene_mbi_id, NULL)",
                enrolled="if(person_id IS NULL, 0, months)",
                unresolved="if(person_id IS NULL, months, 0)",
            ),
            project(
                assigned_df.filter(_HAS_VALID_MONTHS),
                *person_year_key,
                assigned="months",
            ),
        ]
    )
    mask_exprs = {
        column: f"coalesce(bit_or({column}), 0)" for column in _MONTH_MASK_COLUMNS
    }
    person_masks_df = aggregate(
        combined_df, (*person_year_key, "unknown_id"), **mask_exprs
    )
    month_index = "int(right(year_month, 2)) - 1"
    counts_df = aggregate(
        unpack_months(
            derive_columns(person_masks_df, months=" | ".join(_MONTH_MASK_COLUMNS)),
            *_ACO_MONTH_KEY,
            *_MONTH_MASK_COLUMNS,
        ),
        _ACO_MONTH_KEY,
        **{
            metric: f"sum(getbit({mask}, {month_index}))"
            for metric, mask in _MONTH_MASK_BY_METRIC.items()
        },
    )
    return project(
        governing_lists_df.join(counts_df, list(_ACO_MONTH_KEY)),
        *(
            *_ACO_MONTH_KEY,
            "file_count",
            "file_name AS governing_file_name",
            "list_kind",
        ),
        *("is_off_year", *_MONTH_MASK_BY_METRIC),
    )
