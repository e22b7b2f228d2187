"""Job entry points for the reports and models."""

from pyspark.sql import DataFrame, SparkSession

from acoledger.analytics import (
    clinics,
    documentation,
    high_cost,
    identifiers,
    membership,
    outlook,
    peers,
    revisions,
    settled,
    spending,
)
from acoledger.plans.ledger import Ledger, Source
from acoledger.plans.rates.settled import select_governing_settled_runs
from acoledger.plans.workbooks.series import get_series_workbooks
from acoledger.sources.folders import Folder, replacement
from acoledger.sources.scratch import materialize

SCORECARD_CAP = 0.05


def member_variance_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compare spending with all four benchmark rates by year, ACO and cohort, with subtotals."""
    return spending.build_variance_rollup(Ledger.over(spark, source).member_rates)


def top_variance_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten members per ACO and year whose spending most exceeds their benchmark."""
    return spending.get_top_variance_members(Ledger.over(spark, source).member_rates)


def clinic_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each ACO's clinics by member spending relative to the risk-adjusted benchmark."""
    ledger = Ledger.over(spark, source)
    ledger.plan_storing("person_directory")
    member_rates, person_directory = ledger.prepare("member_rates", "person_directory")
    attribution = clinics.attribute_members_to_clinics(
        ledger.raw.read("quality_rosters"), person_directory
    )
    return clinics.build_clinic_scorecard(member_rates, attribution)


def approx_spend_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of assigned members' monthly spending."""
    return spending.compute_spend_percentiles(
        Ledger.over(spark, source).paid_month_risk
    )


def spend_risk_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well risk scores explain spending, per year and cohort."""
    return spending.compute_risk_calibration(Ledger.over(spark, source).paid_month_risk)


def cohort_source_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each ACO's member months that use a fallback, crosswalk or off-year list."""
    return membership.compute_source_coverage(Ledger.over(spark, source).listed_runs)


def assignment_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's continuous assignment spells, which show turnover and cohort changes."""
    return membership.build_assignment_spells(
        *Ledger.over(spark, source).store("member_runs")
    )


def member_year_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize claims, non-claims payments, exclusions and quality rosters per person and year."""
    ledger = Ledger.over(spark, source)
    feed_names = ("non_claims_payments", "beneficiary_exclusions", "quality_rosters")
    return membership.build_member_year_profile(
        ledger.member_months, *map(ledger.raw.read, feed_names), ledger.person_directory
    )


def approx_listed_beneficiaries(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct beneficiaries across the overlapping assignment lists."""
    return membership.estimate_listed_beneficiaries(
        Ledger.over(spark, source).assignment_months
    )


def mbi_chain_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each reissued beneficiary ID to its final ID over any number of hops, flagging cycles."""
    ledger = Ledger.over(spark, source)
    return identifiers.resolve_id_chains(ledger.crosswalk_links, ledger.known_persons)


def mbi_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group linked IDs to detect beneficiaries with duplicate person records."""
    ledger = Ledger.over(spark, source)
    return identifiers.build_identity_groups(
        ledger.crosswalk_links, ledger.known_persons
    )


def benchmark_delivery_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each benchmark redelivery changed a quarter's benchmark, savings rate and status."""
    return revisions.compute_delivery_drift(
        Ledger.over(spark, source).savings_projections
    )


def redelivery_cell_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cells that differ between each sheet's latest and previous versions."""
    ledger = Ledger.over(spark, source)
    workbooks = get_series_workbooks(ledger.workbook_cells)
    return revisions.diff_sheet_versions(ledger.stage_workbook_cells, workbooks)


def risk_cap_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ACO's risk-adjusted benchmark and savings rate under caps from 0 to 5 percent."""
    return outlook.compute_cap_sensitivity(
        Ledger.over(spark, source).quarter_risk_ratios
    )


def projection_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each quarter's projection error against the settlements, across ACOs."""
    return outlook.compute_projection_accuracy(
        Ledger.over(spark, source).projected_savings_current
    )


def settled_savings_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast final savings rates for unsettled years from the settled years."""
    return outlook.forecast_savings(
        Ledger.over(spark, source).projected_savings_current
    )


def high_cost_member_model(
    spark: SparkSession, source: Source, model_path: str | None = None, year: int = 2025
) -> DataFrame:
    """Predict the probability that each member in ``year`` is high-cost the following year.

    The model is trained on the previous year's features and labels from ``year``. It overwrites
    the model at ``model_path`` (default: ``high_cost.get_default_model_path``) and can be reused
    with ``PipelineModel.load`` and ``high_cost.score``.
    """
    member_years = materialize(
        high_cost.build_member_year_features(Ledger.over(spark, source).paid_month_risk)
    )
    model = high_cost.fit(member_years.filter(f"performance_year = {year - 1}"))
    with replacement(
        Folder(spark, model_path or high_cost.get_default_model_path(spark, year))
    ) as staging_dir:
        model.save(staging_dir.path)
    return high_cost.score(model, member_years.filter(f"performance_year = {year}"))


def settlement_savings_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the difference between each quarter's projected and settled savings rates by driver."""
    ledger = Ledger.over(spark, source)
    ledger.plan_storing("cohort_projections")
    step_names = (
        "current_projections",
        "current_cohort_projections",
        "settled_figures",
    )
    return settled.build_savings_bridge(*ledger.prepare(*step_names))


def settled_population_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Count members added, dropped or moved between cohorts from the assignment lists to settlement."""
    ledger = Ledger.over(spark, source)
    ledger.plan_storing("person_directory")
    listed_runs, settled_months = ledger.store(
        "governing_runs", "settlement_member_month_risk"
    )
    return settled.compute_population_shift(
        listed_runs, select_governing_settled_runs(settled_months), settled_months
    )


def expenditure_peer_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ACO's spending and utilization with all-ACO and national values, with peer ranks."""
    return peers.compare_to_peers(Ledger.over(spark, source).expenditures_quarterly)
