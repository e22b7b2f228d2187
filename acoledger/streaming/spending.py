"""Streaming aggregation of spending from incoming paid member-months."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from acoledger.functions.arithmetic import as_double, sum_money
from acoledger.functions.parsing import to_year
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.ranking import first_per_group
from acoledger.plans.keys import ACO_YEAR_KEY
from acoledger.plans.projection.savings import LATEST_QUARTER_ORDER
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.scratch import materialize_compact
from acoledger.streaming.landing import LandingZone

_ACO_MONTH_KEYS = ("aco_id", "year_month")


def _aggregate_monthly_totals(member_months: DataFrame) -> DataFrame:
    return aggregate(
        member_months,
        _ACO_MONTH_KEYS,
        member_month_count="count(*)",
        paid_count="count(medical_paid)",
        medical_paid=sum_money("medical_paid"),
    )


def _join_benchmark_rates(totals: DataFrame, rates: DataFrame) -> DataFrame:
    totals_with_year = derive_columns(
        totals, performance_year=to_year("left(year_month, 4)")
    )
    return project(
        totals_with_year.join(rates, list(ACO_YEAR_KEY), "left"),
        *totals.columns,
        "flat_benchmark_pmpm",
        variance_to_flat=f"{as_double('medical_paid')} - paid_count * flat_benchmark_pmpm",
    )


def track_spending(
    landing_zone: LandingZone, current_projections: DataFrame, table: MergedTable
) -> StreamingQuery:
    """Maintain each ACO's monthly medical spending and variance to its flat benchmark in ``table``.

    State holds one running total per ACO and month and never expires. Each batch upserts the
    totals it changed. Benchmark rates are snapshotted when the job starts.
    """
    table = table.by_year("left(year_month, 4)")
    latest_projections = first_per_group(
        current_projections, ACO_YEAR_KEY, LATEST_QUARTER_ORDER
    )
    rate_alias = {"flat_benchmark_pmpm": "mean_projected_updated_benchmark_pmpm"}
    rates = materialize_compact(
        project(latest_projections, *ACO_YEAR_KEY, **rate_alias), "rates"
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            table.merge(
                _join_benchmark_rates(batch_df, rates),
                project(batch_df, *_ACO_MONTH_KEYS),
            )
        finally:
            batch_df.unpersist()

    empty_totals = _aggregate_monthly_totals(landing_zone.empty_batch("member_months"))
    table.open(_join_benchmark_rates(empty_totals, rates))
    writer = _aggregate_monthly_totals(
        landing_zone.read("member_months")
    ).writeStream.outputMode("update")
    return landing_zone.start(writer.foreachBatch(upsert_batch))
