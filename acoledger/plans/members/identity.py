"""Resolve beneficiary IDs (MBIs), which the payer can reissue, to person IDs in the claims data."""

from pyspark.sql import DataFrame

from acoledger.functions.text import map_literal
from acoledger.operators.frames import aggregate, project, union_by_name
from acoledger.operators.joins import join_null_safe
from acoledger.operators.ranking import descending, first_per_group

# Routes for resolving an MBI to a person, highest priority first.
DIRECT, VIA_CLAIMS, VIA_EXCLUSIONS = range(3)
ROUTE_NAMES = {
    DIRECT: "direct",
    VIA_CLAIMS: "cclf_beneficiary_xref",
    VIA_EXCLUSIONS: "excluded_beneficiary_mbi_xref",
}
CROSSWALK_SOURCE = map_literal("route", ROUTE_NAMES)

# The claims crosswalk has no dates, so its rows are effectively ordered by current_mbi alone.
LATEST_LINK_ORDER = descending(
    "performance_year", "report_month", "file_date", "file_path", "current_mbi"
)


def known_persons(member_months_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``person_id`` values across all ACOs."""
    return aggregate(member_months_df.filter("person_id IS NOT NULL"), ["person_id"])


def crosswalk_links(
    claims_xref_df: DataFrame, staged_exclusion_xref_df: DataFrame
) -> DataFrame:
    """Union the non-null ``previous_mbi`` to ``current_mbi`` mappings, tagged with their ``route``."""
    claims_links_df = project(
        claims_xref_df,
        previous_mbi="prvs_num",
        current_mbi="crnt_num",
        route=str(VIA_CLAIMS),
    )
    exclusion_links_df = project(
        staged_exclusion_xref_df,
        "performance_year",
        "report_month",
        "file_date",
        "file_path",
        previous_mbi="previous_bene_mbi",
        current_mbi="current_bene_mbi",
        route=str(VIA_EXCLUSIONS),
    )
    links_df = union_by_name([claims_links_df, exclusion_links_df])
    return links_df.filter("previous_mbi IS NOT NULL AND current_mbi IS NOT NULL")


def person_directory(persons_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Map each resolvable ``bene_mbi_id`` to one known person via its highest-priority ``route``.

    Only the latest mapping per ID in each crosswalk is used, and only one hop is followed.
    """
    latest_links_df = first_per_group(
        links_df, ["previous_mbi", "route"], LATEST_LINK_ORDER
    )
    mappings_df = project(
        latest_links_df, "route", bene_mbi_id="previous_mbi", person_id="current_mbi"
    )
    candidates_df = union_by_name(
        [
            project(
                persons_df, "person_id", bene_mbi_id="person_id", route=str(DIRECT)
            ),
            join_null_safe(mappings_df, persons_df, ["person_id"], "left_semi"),
        ]
    )
    return first_per_group(candidates_df, ["bene_mbi_id"], ["route"])


def attach_person(
    df: DataFrame, directory_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``person_id`` and ``route`` by joining to the person directory on ``bene_mbi_id``.

    Both sides are large, so neither is replicated; adaptive query execution handles skewed keys.
    """
    return join_null_safe(df, directory_df, ["bene_mbi_id"], how)


def resolve_person(
    assignments_df: DataFrame, population_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Resolve each distinct MBI in the assignment lists or settlement population to a person."""
    all_ids_df = union_by_name(
        [
            project(assignments_df, bene_mbi_id="current_bene_mbi_id"),
            project(population_df, "bene_mbi_id"),
        ]
    )
    distinct_ids_df = all_ids_df.filter("bene_mbi_id IS NOT NULL").distinct()
    return project(
        distinct_ids_df.join(directory_df, "bene_mbi_id", "left"),
        "bene_mbi_id",
        "person_id",
        mbi_crosswalk_source=CROSSWALK_SOURCE,
    )
