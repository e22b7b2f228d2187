"""Projection accuracy, risk cap sensitivity and savings forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.functions.arithmetic import savings_rate
from acoledger.functions.text import to_sql_literals
from acoledger.operators.frames import aggregate, derive_columns, project
from acoledger.operators.median import exact_median
from acoledger.plans.keys import ACO_YEAR_KEY, QUARTER_KEY
from acoledger.plans.risk.caps import cap_by_single_factor, cap_by_type
from acoledger.sources.scratch import materialize

CAP_PERCENTS = (0, 1, 2, 3, 4, 5)

_PROJECTED = "projected_savings_percentage"
_SETTLED = "settlement_savings_percentage"


def compute_cap_sensitivity(
    quarters: DataFrame, cap_percents: Sequence[int] = CAP_PERCENTS
) -> DataFrame:
    """Recompute each ACO-year's current projection for each risk score cap, using both cap methods."""
    scenarios = derive_columns(
        quarters.filter("is_current_projection"),
        cap_percent=f"explode(array({to_sql_literals(cap_percents)}))",
    )
    return project(
        cap_by_type(
            cap_by_single_factor(
                derive_columns(scenarios, risk_score_cap="cap_percent / 100D")
            )
        ),
        *ACO_YEAR_KEY,
        *("cap_percent", "is_cap_binding", "cap_factor"),
        *("risk_adjusted_benchmark", "risk_adjusted_benchmark_cms"),
        risk_adjusted_savings_percentage=savings_rate(
            "risk_adjusted_benchmark", "aco_expenditure_per_capita"
        ),
    )


def compute_projection_accuracy(current_savings: DataFrame) -> DataFrame:
    """Compute savings rate error metrics (settled minus projected) per year and quarter."""
    group_key = ["performance_year", "quarter_num"]
    comparisons = project(
        current_savings,
        *group_key,
        error="settlement_savings_percentage_difference",
        is_flipped=f"({_PROJECTED} > 0) != ({_SETTLED} > 0)",
    )
    errors = materialize(comparisons, "errors").dropna(subset=["quarter_num", "error"])
    error_stats = aggregate(
        errors,
        group_key,
        projection_count="count(*)",
        mean_error="avg(error)",
        mean_absolute_error="avg(abs(error))",
        max_absolute_error="max(abs(error))",
        sign_flips="count_if(is_flipped)",
    )
    return project(
        error_stats.join(exact_median(errors, group_key, "abs(error)"), group_key),
        *group_key,
        *("projection_count", "mean_error", "mean_absolute_error"),
        *("median AS median_absolute_error", "max_absolute_error", "sign_flips"),
    )


def forecast_savings(current_savings: DataFrame) -> DataFrame:
    """Forecast final savings rates for unsettled years with a per-quarter regression on settled years."""
    savings_rates = project(
        current_savings, *QUARTER_KEY, "quarter_num", "is_settled", _PROJECTED, _SETTLED
    )
    quarters = materialize(savings_rates, "quarters").dropna(
        subset=["quarter_num", _PROJECTED]
    )
    has_variance = f"min({_PROJECTED}) < max({_PROJECTED})"
    coefficients = aggregate(
        quarters.filter(f"{_SETTLED} IS NOT NULL"),
        ["quarter_num"],
        observations="count(*)",
        slope=f"if({has_variance}, regr_slope({_SETTLED}, {_PROJECTED}), NULL)",
        intercept=f"regr_intercept({_SETTLED}, {_PROJECTED})",
    )
    # There is one regression per quarter of the year, so at most four rows are broadcast.
    return project(
        quarters.filter("NOT is_settled").join(
            F.broadcast(coefficients), "quarter_num", "left"
        ),
        *QUARTER_KEY,
        "quarter_num",
        _PROJECTED,
        training_rows="coalesce(observations, 0)",
        forecast_savings_percentage=f"intercept + slope * {_PROJECTED}",
    )
