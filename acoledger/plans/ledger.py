"""Table definitions and their dependencies for the whole library."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from acoledger.operators.frames import project
from acoledger.plans.catalog import PARTITION_COLUMN_BY_TABLE, get_table_relative_path
from acoledger.plans.descriptions import add_column_comments, get_table_description
from acoledger.plans.members import assignment, identity, months
from acoledger.plans.projection import figures, pairing, savings
from acoledger.plans.rates import projected, settled
from acoledger.plans.risk import aco_quarter, caps, ratios
from acoledger.plans.settlement import beside, cells, population, printed
from acoledger.plans.staging import feeds
from acoledger.plans.table_set import TableSet, table
from acoledger.plans.workbooks import labels, rankings, tables
from acoledger.sources.lookups import Lookups
from acoledger.sources.raw import RawTables
from acoledger.sources.scratch import new_scratch_path

# By regulation, risk scores can raise the benchmark by at most three percentage points.
DEFAULT_RISK_SCORE_CAP = 0.03


def validate_cap(cap: float) -> float:
    """Return the cap as a float, raising ``ValueError`` unless it is a number from 0 to 1."""
    if isinstance(cap, bool) or not isinstance(cap, int | float) or not 0 <= cap <= 1:
        raise ValueError(
            f"the risk score cap must be a fraction from 0 to 1, not {cap!r}"
        )
    return float(cap)


class Ledger(TableSet):
    """The tables derived from one raw layer, exposed as DataFrame attributes.

    Each table reads only the raw tables it depends on. Names in ``catalog.LAYERS`` are
    the published tables; the others are intermediate tables.
    """

    # Intermediates shared by several published tables. Materialize them before a multi-table build.
    SHARED_STEPS = (
        "person_directory",
        "cohort_projections",
        "current_projections",
        "settled_figures",
        "settlement_risk",
        "settlement_risk_ratio",
        "member_runs",
        "risk_adjusted_quarters",
    )

    def __init__(
        self,
        raw: RawTables,
        cap: float = DEFAULT_RISK_SCORE_CAP,
        lookups: Lookups | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__(raw.spark, overrides)
        self.raw = raw
        self.cap = validate_cap(cap)
        self.lookups = lookups or Lookups()
        self.labels = self.lookups.cohort_labels

    @staticmethod
    def over(
        spark: SparkSession, source: "Source", cap: float | None = None
    ) -> "Ledger":
        """Return a ledger for a job's ``source``, overriding its ``cap`` if one is given."""
        if not isinstance(source, Ledger):
            source = Ledger(RawTables(spark, source))
        return (
            source
            if cap in (None, source.cap)
            else Ledger(source.raw, cap, source.lookups)
        )

    def replacing(self, **overrides: DataFrame) -> "Ledger":
        """Return a new ledger with the same settings and the given tables overridden."""
        return Ledger(self.raw, self.cap, self.lookups, overrides)

    def publish(self, name: str, output_dir: str | None = None) -> DataFrame:
        """Overwrite one table under ``output_dir``, outside any build, and return the written data.

        Without ``output_dir``, write to scratch space that lasts until the application ends.
        """
        base_dir = output_dir or new_scratch_path(self.spark, "tables")
        return self.write({name: f"{base_dir}/{get_table_relative_path(name)}"})[name]

    def _replace(self, name: str, df: DataFrame, path: str) -> DataFrame:
        description = get_table_description(name)
        return self._writer(
            add_column_comments(df),
            path,
            description,
            PARTITION_COLUMN_BY_TABLE.get(name),
        )

    # Inputs

    @table
    def workbook_cells(self):
        return self.raw.read("workbook_cells")

    @table
    def stage_workbook_cells(self):
        return feeds.stage_workbook_cells(self.workbook_cells)

    @table
    def stage_settlement_cells(self):
        return feeds.stage_settlement_cells(self.raw.read("settlement_cells"))

    @table
    def aco_agreements(self):
        return self.raw.read("aco_agreements")

    @table
    def assignment_months(self):
        return self.raw.read("assignment_months")

    @table
    def member_months(self):
        """Raw member-months with a typed ``performance_year`` column."""
        return projected.with_performance_year(self.raw.read("member_months"))

    @table
    def eligibility_spans(self):
        return self.raw.read("eligibility_spans")

    @table
    def settlement_population(self):
        return self.raw.read("settlement_population")

    @table
    def crosswalk_links(self):
        exclusion_xref_df = feeds.stage_mbi_xref(self.raw.read("exclusion_mbi_xref"))
        return identity.crosswalk_links(
            self.raw.read("claims_mbi_xref"), exclusion_xref_df
        )

    @table
    def cohort_labels(self):
        return self.lookups.table(self.spark, "cohort_labels")

    @table
    def msr_bands(self):
        return self.lookups.table(self.spark, "msr_bands")

    # Workbooks

    @table
    def labelled_cells(self):
        return labels.with_listed_cohort(self.stage_workbook_cells, self.labels)

    @table
    def historical_cells(self):
        return labels.historical_cells(self.labelled_cells)

    @table
    def acpt_cells(self):
        return labels.acpt_cells(self.labelled_cells)

    @table
    def trend_cells(self):
        return labels.trend_cells(self.labelled_cells)

    @table
    def risk_cells(self):
        return labels.risk_cells(self.labelled_cells)

    @table
    def annual_cells(self):
        return labels.select_annual_cells(self.labelled_cells)

    @table
    def quarterly_cells(self):
        return labels.quarterly_cells(self.labelled_cells)

    @table
    def regional_cells(self):
        return labels.regional_cells(self.labelled_cells)

    @table
    def risk_score_grid(self):
        return tables.risk_score_grid(self.risk_cells)

    @table
    def benchmark_historical(self):
        return tables.benchmark_historical(self.historical_cells, self.labels)

    @table
    def benchmark_acpt(self):
        return tables.build_benchmark_acpt(self.acpt_cells, self.labels)

    @table
    def benchmark_trend(self):
        return tables.build_benchmark_trend(self.trend_cells, self.labels)

    @table
    def benchmark_risk_scores(self):
        return tables.benchmark_risk_scores(self.risk_score_grid, self.labels)

    @table
    def expenditures_annual(self):
        return tables.build_expenditures_annual(self.stage_workbook_cells, self.labels)

    @table
    def expenditures_quarterly(self):
        return tables.expenditures_quarterly(self.quarterly_cells, self.labels)

    @table
    def expenditures_regional(self):
        return tables.build_expenditures_regional(self.regional_cells, self.labels)

    @table
    def ranked_workbooks(self):
        return rankings.build_rankings_from_cells(self.workbook_cells)

    # Projection

    @table
    def projection_cells(self):
        """Workbook cells used as projection inputs."""
        return self.labelled_cells

    @table
    def workbook_register(self):
        return pairing.workbook_register(self.workbook_cells)

    @table
    def latest_quarters(self):
        return pairing.latest_quarters(self.workbook_register, self.aco_agreements)

    @table
    def benchmark_deliveries(self):
        return pairing.benchmark_deliveries(self.workbook_register)

    @table
    def pairings(self):
        return pairing.pair_deliveries(self.latest_quarters, self.benchmark_deliveries)

    @table
    def cohort_projections(self):
        """``projected_benchmark_by_type`` before the settlement columns are joined."""
        figures_df = figures.extract_workbook_figures(self.projection_cells)
        inputs_df = figures.attach_benchmark_inputs(self.pairings, figures_df)
        return savings.blend_update_factors(inputs_df, self.labels)

    @table
    def current_cohort_projections(self):
        return savings.select_current_rows(
            self.cohort_projections, savings.BY_TYPE_ANNUAL_FIGURES
        )

    @table
    def savings_projections(self):
        """``projected_savings`` before the settlement join, with per-cohort terms on each row."""
        benchmarks_df = savings.compute_mean_benchmark(self.cohort_projections)
        return savings.evaluate_savings(
            savings.estimate_msr(benchmarks_df, self.lookups.msr_bands)
        )

    @table
    def current_projections(self):
        """Savings projections that can be calculated from the latest benchmark delivery."""
        return savings.select_current_rows(
            self.savings_projections, savings.SAVINGS_ANNUAL_FIGURES
        )

    @table
    def projected_benchmark_by_type(self):
        by_type_df = project(self.cohort_projections, *savings.BY_TYPE_COLUMNS)
        return beside.attach_settlement_by_type(by_type_df, self.settled_figures)

    @table
    def projected_benchmark_by_type_current(self):
        by_type_df = self.projected_benchmark_by_type
        return savings.select_current_rows(by_type_df, savings.BY_TYPE_ANNUAL_FIGURES)

    @table
    def projected_savings(self):
        quarters_df = project(self.savings_projections, *savings.SAVINGS_COLUMNS)
        return beside.attach_settlement_outcome(quarters_df, self.settled_figures)

    @table
    def projected_savings_current(self):
        return savings.select_current_rows(
            self.projected_savings, savings.SAVINGS_ANNUAL_FIGURES
        )

    # Members

    @table
    def known_persons(self):
        return identity.known_persons(self.member_months)

    @table
    def person_directory(self):
        return identity.person_directory(self.known_persons, self.crosswalk_links)

    @table
    def list_runs(self):
        """``assignment_months`` packed into month runs."""
        return assignment.list_runs(self.assignment_months)

    @table
    def governing_runs(self):
        """The governing assignment row per ACO, person and month, packed into month runs."""
        # Scan the largest table only once; derive the list years from its much smaller packed form.
        runs_df, directory_df = self.store("list_runs", "person_directory")
        candidates_df = assignment.get_candidate_runs(runs_df, directory_df)
        return assignment.governing_runs(
            candidates_df, assignment.get_dated_lists(runs_df)
        )

    @table
    def covered_spine(self):
        return months.covered_spine(self.member_months, self.eligibility_spans)

    @table
    def member_runs(self):
        """``member_month_risk`` packed into month runs."""
        # Materialize the claims side so it runs concurrently with packing the assignment lists.
        self.plan_storing("covered_spine")
        return months.resolve_member_runs(
            *self.prepare("covered_spine", "governing_runs")
        )

    @table
    def listed_runs(self):
        """``member_runs`` for consumers of ``is_listed``, which no published table includes."""
        return self.member_runs

    @table
    def member_month_risk(self):
        return months.member_month_risk(self.member_runs)

    @table
    def paid_month_risk(self):
        """Every paid member-month with its assignment status, cohort and risk score."""
        return months.attach_member_risk(self.member_months, self.member_runs)

    # Settlement

    @table
    def addressed_settlement_cells(self):
        return cells.add_cell_addresses(self.stage_settlement_cells, self.labels)

    @table
    def settlement_values(self):
        return cells.settlement_values(self.addressed_settlement_cells)

    @table
    def settled_figures(self):
        """``settlement_outcome`` without the delivery count."""
        return printed.settled_figures(self.settlement_values)

    @table
    def settlement_outcome(self):
        return printed.settlement_outcome(
            self.settled_figures, self.stage_settlement_cells
        )

    @table
    def settlement_risk(self):
        return printed.build_cohort_table(self.settlement_values, "A1")

    @table
    def settlement_historical_benchmark(self):
        return printed.build_cohort_table(self.settlement_values, "1")

    @table
    def settlement_renormalization(self):
        return printed.build_cohort_table(self.settlement_values, "A2")

    @table
    def settlement_member_month_risk(self):
        return population.settlement_member_month_risk(
            self.settlement_population, self.person_directory
        )

    @table
    def settlement_population_stats(self):
        return population.compute_population_stats(
            population.build_population_months(self.settlement_population),
            printed.extract_base_metrics(self.settlement_values),
        )

    @table
    def settlement_risk_ratio(self):
        return population.cap_settlement_ratios(
            self.settlement_population_stats, self.cap
        )

    # Risk adjustment

    @table
    def baseline_risk_scores(self):
        by3_years_df = ratios.get_by3_calendar_years(self.stage_workbook_cells)
        return ratios.baseline_risk_scores(self.risk_score_grid, by3_years_df)

    @table
    def member_scores(self):
        return ratios.aggregate_member_scores(self.member_runs)

    @table
    def quarter_risk_ratios(self):
        # Three long lineages yield small tables; materialize each to plan and run them in parallel.
        projections_df, scores_df, baselines_df = self.store(
            "current_projections", "member_scores", "baseline_risk_scores"
        )
        quarters_df = savings.flag_current_projection(projections_df)
        return ratios.attach_risk_ratios(quarters_df, scores_df, baselines_df)

    @table
    def risk_adjusted_quarters(self):
        """``benchmark_aco_quarter`` before the settlement columns are joined."""
        return caps.apply_caps(self.quarter_risk_ratios, self.cap)

    @table
    def settled_risk_years(self):
        return beside.build_settled_risk_years(
            self.settlement_risk_ratio, self.settlement_risk
        )

    @table
    def quarters_beside_settlement(self):
        self.plan_storing("settled_risk_years")
        input_dfs = self.prepare("risk_adjusted_quarters", "settled_risk_years")
        return beside.attach_settled_risk(*input_dfs)

    @table
    def benchmark_aco_quarter(self):
        self.plan_storing("settled_figures")
        input_dfs = self.prepare("quarters_beside_settlement", "settled_figures")
        return aco_quarter.benchmark_aco_quarter(*input_dfs)

    # Member rates

    @table
    def rate_cards(self):
        """Inputs to the member rate calculation, per ACO and year."""
        return projected.build_rate_cards(self.risk_adjusted_quarters)

    @table
    def member_rates(self):
        """``member_month_benchmark`` without the settlement columns."""
        # The runs are read twice: to compute the ACO's cap factor and to apply it to every member.
        self.plan_storing("member_runs")
        input_dfs = self.prepare("member_runs", "rate_cards")
        return projected.member_rates(self.member_months, *input_dfs)

    @table
    def settled_runs(self):
        return settled.settled_runs(
            self.settlement_member_month_risk, self.settlement_risk_ratio
        )

    @table
    def settled_rate_cards(self):
        return settled.build_settled_rate_cards(self.settled_figures)

    @table
    def member_settlement(self):
        """Every paid member-month with its settlement columns, without the projected ones."""
        input_dfs = self.prepare(
            "settled_runs", "settled_rate_cards", "current_projections"
        )
        return settled.member_settlement(self.member_months, *input_dfs)

    @table
    def member_month_benchmark(self):
        self.plan_storing(
            "member_runs", "person_directory", "settled_runs", "settled_rate_cards"
        )
        input_dfs = self.prepare(
            "member_runs", "rate_cards", "settled_runs", "settled_rate_cards"
        )
        return settled.member_month_benchmark(self.member_months, *input_dfs)


# A job's input: a directory of raw Parquet tables, or a preconfigured ledger.
Source = str | Ledger
