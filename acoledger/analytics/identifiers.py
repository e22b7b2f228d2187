"""Multi-hop resolution of beneficiary IDs through the crosswalks."""

from pyspark.sql import DataFrame

from acoledger.operators.frames import aggregate, project
from acoledger.operators.graph import connected_components, follow_chains
from acoledger.operators.joins import join_null_safe
from acoledger.operators.ranking import first_per_group
from acoledger.plans.members.identity import LATEST_LINK_ORDER
from acoledger.sources.scratch import materialize


def resolve_id_chains(links: DataFrame, persons: DataFrame) -> DataFrame:
    """Resolve each reissued ID to its final ID, preferring the claims crosswalk at every hop."""
    successors = first_per_group(
        links.filter("previous_mbi != current_mbi"),
        ["previous_mbi"],
        ["route", *LATEST_LINK_ORDER],
    )
    chains = follow_chains(
        project(successors, node="previous_mbi", successor="current_mbi")
    )
    known_persons = project(persons, terminal="person_id", is_known="true")
    return project(
        join_null_safe(chains, known_persons, ["terminal"]),
        previous_mbi="node",
        final_mbi="terminal",
        hops="CAST(hops AS INT)",
        is_cyclic="terminal IS NULL",
        is_known_person="is_known IS NOT NULL",
    )


def build_identity_groups(links: DataFrame, persons: DataFrame) -> DataFrame:
    """Group linked IDs into connected components. Known persons in the same group are duplicates."""
    components = connected_components(project(links, a="previous_mbi", b="current_mbi"))
    known_persons = project(persons, node="person_id", is_known="true")
    grouped_ids = materialize(components.join(known_persons, "node", "left"), "groups")
    group_sizes = aggregate(
        grouped_ids, ["component"], group_size="count(*)", known="count(is_known)"
    )
    return project(
        join_null_safe(grouped_ids, group_sizes, ["component"]),
        "node AS mbi",
        "component AS group_id",
        "group_size",
        known_person_count="known",
    )
