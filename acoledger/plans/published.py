"""Read the published tables of a completed build."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from acoledger.functions.text import literal
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.month_runs import pack_months
from acoledger.plans.catalog import LAYER_BY_TABLE
from acoledger.plans.keys import MEMBER_KEY, PAIRING_KEY, QUARTER_KEY
from acoledger.plans.ledger import Ledger
from acoledger.plans.members import months
from acoledger.plans.projection import figures, pairing, savings
from acoledger.plans.rates import projected
from acoledger.plans.risk import ratios
from acoledger.plans.settlement import population, printed
from acoledger.plans.table_set import table
from acoledger.plans.workbooks import labels, rankings
from acoledger.sources.versions import Version

# Maps each intermediate step to the published table whose rows match it one-to-one.
TABLE_BY_STEP = {
    "historical_cells": "benchmark_historical",
    "acpt_cells": "benchmark_acpt",
    "trend_cells": "benchmark_trend",
    "risk_score_grid": "benchmark_risk_scores",
    "annual_cells": "expenditures_annual",
    "quarterly_cells": "expenditures_quarterly",
    "regional_cells": "expenditures_regional",
    "addressed_settlement_cells": "settlement_values",
    "settled_figures": "settlement_outcome",
    "cohort_projections": "projected_benchmark_by_type",
    "savings_projections": "projected_savings",
    "current_cohort_projections": "projected_benchmark_by_type_current",
    "current_projections": "projected_savings_current",
    "risk_adjusted_quarters": "benchmark_aco_quarter",
    "member_rates": "member_month_benchmark",
    "member_settlement": "member_month_benchmark",
}

# Maps each workbook table used by projections to its source sheet.
_PAIRED_SHEETS = {
    "benchmark_historical": "bnmrk_table_1",
    "expenditures_annual": "aexpu_table_1",
    "expenditures_quarterly": "qexpu_table_1",
}
_FIGURE_SHEETS = {
    **_PAIRED_SHEETS,
    "benchmark_acpt": "bnmrk_table_6",
    "expenditures_regional": "qexpu_table_2",
}


def _union_as_cells(
    tables: Mapping[str, DataFrame] | Ledger, sheet_by_table: Mapping[str, str]
) -> DataFrame:
    """Union published workbook tables back into the schema of their source labelled cells."""
    cells = union_by_name(
        derive_columns(tables[name], sheet=literal(sheet))
        for name, sheet in sheet_by_table.items()
    )
    return project(
        cells,
        "* EXCEPT (column_label, by_label, enrollment_type, metric)",
        "coalesce(column_label, by_label) AS column_label",
        listed_cohort="enrollment_type",
    )


def with_step_aliases(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the published tables plus aliases for the intermediate steps they replace.

    A check reads the earliest step that has the columns it needs, which is cheapest
    before a build. After a build, that step must resolve to the published data instead.
    """
    step_aliases = {step: tables[name] for step, name in TABLE_BY_STEP.items()}
    return {
        **tables,
        **step_aliases,
        "ranked_workbooks": rankings.build_rankings_from_tables(tables),
        "workbook_register": pairing.workbook_register(
            _union_as_cells(tables, _PAIRED_SHEETS)
        ),
    }


class LayeredLedger(Ledger):
    """A ledger whose steps read upstream published tables instead of those tables' sources.

    A full build computes final outputs directly from raw rows to reduce scans. This ledger is
    for partial rebuilds and reports, which must be consistent with the published data.
    """

    SHARED_STEPS = ("member_runs", "person_directory")

    @table
    def risk_cells(self):
        national_cells = labels.risk_cells(self.labelled_cells).filter("NOT is_own")
        aco_cells = self.benchmark_historical.filter(labels.IS_RISK_SECTION)
        sheet = literal(_PAIRED_SHEETS["benchmark_historical"])
        return union_by_name(
            [
                national_cells,
                derive_columns(
                    aco_cells, sheet=sheet, is_own="true", column_label="by_label"
                ),
            ]
        )

    @table
    def projection_cells(self):
        return _union_as_cells(self, _FIGURE_SHEETS)

    @table
    def workbook_register(self):
        return pairing.workbook_register(_union_as_cells(self, _PAIRED_SHEETS))

    @table
    def savings_projections(self):
        cohort_projections = self.projected_benchmark_by_type
        quarters = figures.attach_quarter_inputs(
            self.pairings, self.expenditures_quarterly
        )
        extra_columns = (
            column
            for column in quarters.columns
            if column not in cohort_projections.columns
        )
        with_terms = cohort_projections.join(
            quarters.select(*PAIRING_KEY, *extra_columns), list(PAIRING_KEY)
        )
        mean_benchmarks = savings.compute_mean_benchmark(with_terms)
        return savings.evaluate_savings(
            savings.estimate_msr(mean_benchmarks, self.lookups.msr_bands)
        )

    @table
    def cohort_terms(self):
        cohort_projections = self.projected_benchmark_by_type_current
        return aggregate(
            cohort_projections,
            (*QUARTER_KEY, "total_person_years"),
            **savings.COHORT_TERMS
        )

    @table
    def current_projections(self):
        current_savings = project(
            self.projected_savings_current, *savings.CURRENT_SAVINGS_COLUMNS
        )
        return current_savings.join(self.cohort_terms, list(QUARTER_KEY), "left")

    @table
    def member_runs(self):
        member_years = months.build_dated_spine(self.member_months).drop("months")
        return pack_months(self.member_month_risk).join(
            member_years, [*MEMBER_KEY, "base_month"], "left"
        )

    @table
    def listed_runs(self):
        """Compute runs from the raw layer, since no published table stores non-assigning lists."""
        return self.replacing().member_runs

    @table
    def settled_figures(self):
        return self.settlement_outcome

    @table
    def settlement_outcome(self):
        values = self.settlement_values
        return printed.settlement_outcome(printed.settled_figures(values), values)

    @table
    def settlement_population_stats(self):
        settlement_tables = (self.settlement_risk, self.settlement_historical_benchmark)
        base_metrics = printed.union_base_metrics(*settlement_tables)
        return population.compute_population_stats(
            self.settlement_member_month_risk, base_metrics
        )

    @table
    def baseline_risk_scores(self):
        calendar_years = ratios.get_by3_calendar_years(self.stage_workbook_cells)
        return ratios.baseline_risk_scores(self.benchmark_risk_scores, calendar_years)

    @table
    def rate_cards(self):
        quarters = self.benchmark_aco_quarter.join(
            self.cohort_terms, list(QUARTER_KEY), "left"
        )
        return projected.build_rate_cards(quarters)

    @table
    def member_rates(self):
        return self.member_month_benchmark


def create_published_ledger(ledger: Ledger, version: Version) -> Ledger:
    """Create a ledger for checks that reads the tables in ``version`` without recomputing any."""
    return ledger.replacing(**with_step_aliases(version.read_all(LAYER_BY_TABLE)))


def create_layered_ledger(
    ledger: Ledger, version: Version, table_names: Iterable[str] = LAYER_BY_TABLE
) -> Ledger:
    """Create a ledger with the same settings that reads the named tables present in ``version``."""
    published_tables = version.read_all(
        name for name in table_names if name in version.tables
    )
    return LayeredLedger(ledger.raw, ledger.cap, ledger.lookups, published_tables)
