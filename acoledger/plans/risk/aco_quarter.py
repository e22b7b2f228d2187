"""The ACO-level reporting fact table."""

from pyspark.sql import DataFrame

from acoledger.functions.cohorts import get_cohort_columns
from acoledger.operators.frames import project
from acoledger.plans.projection.savings import CURRENT_SAVINGS_COLUMNS
from acoledger.plans.risk import caps
from acoledger.plans.risk.ratios import RATIO_MEASURES
from acoledger.plans.settlement import beside

_PROJECTED_COLUMNS = (
    *CURRENT_SAVINGS_COLUMNS,
    "is_current_projection",
    "py_risk_score_basis",
    *get_cohort_columns(*RATIO_MEASURES),
    *caps.SINGLE_FACTOR_COLUMNS,
    *caps.BY_TYPE_COLUMNS,
    *caps.SCENARIO_COLUMNS,
)


def benchmark_aco_quarter(
    quarters_with_settled_risk: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return projected and settled savings and risk adjustment, one row per ACO and quarter."""
    projections = project(
        quarters_with_settled_risk, *_PROJECTED_COLUMNS, *beside.SETTLED_RISK_COLUMNS
    )
    return beside.attach_settlement_outcome(projections, settlements)
