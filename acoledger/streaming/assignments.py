"""Streaming upserts from incoming assignment lists."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from acoledger.plans.members import assignment
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.scratch import materialize_compact
from acoledger.streaming.landing import LandingZone


def upsert_assignments(
    landing_zone: LandingZone, id_crosswalk: DataFrame, table: MergedTable
) -> StreamingQuery:
    """Upsert the highest-precedence assignment row per ACO, person and month into ``table``.

    A late-arriving list from an earlier package takes precedence for a whole year, even for
    people it does not include, so a previously superseded row may be selected again. Candidates
    are therefore logged as run-length encoded month ranges, and each batch recomputes the
    affected partitions of the years it covers or reports on.
    ``id_crosswalk`` maps IDs to people and must not change for the lifetime of the table.
    """
    id_crosswalk = materialize_compact(id_crosswalk, "directory")
    table = table.by_year("left(year_month, 4)")
    list_log = landing_zone.log("lists", table)
    candidate_log = landing_zone.log("candidates", table).by_year("left(base_month, 4)")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        runs = assignment.list_runs(batch_df).persist()
        lists = assignment.get_dated_lists(runs).persist()
        candidates = assignment.get_candidate_runs(runs, id_crosswalk).persist()
        try:
            all_lists = list_log.read_parts(list_log.add_distinct(lists), lists)
            report_partitions = table.by_year(assignment.REPORT_YEAR_DIGITS).parts_of(
                lists
            )
            affected_partitions = sorted(
                {*candidate_log.add_distinct(candidates), *report_partitions}
            )
        finally:
            for cached_df in (candidates, lists, runs):
                cached_df.unpersist()
        logged_candidates = candidate_log.read_parts(affected_partitions, candidates)
        selected_runs = assignment.governing_runs(logged_candidates, all_lists)
        # A run and its months share a partition, so explode runs after the final shuffle.
        monthly_assignments = assignment.best_assignment_rows(
            candidate_log.gathered(selected_runs)
        )
        table.replace_parts(monthly_assignments, affected_partitions, are_gathered=True)

    empty_runs = assignment.list_runs(landing_zone.empty_batch("assignment_months"))
    empty_selected_runs = assignment.governing_runs(
        assignment.get_candidate_runs(empty_runs, id_crosswalk),
        assignment.get_dated_lists(empty_runs),
    )
    table.open(assignment.best_assignment_rows(empty_selected_runs))
    return landing_zone.start(
        landing_zone.read("assignment_months").writeStream.foreachBatch(upsert_batch)
    )
