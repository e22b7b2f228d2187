"""Features, training and scoring for the model that predicts next year's high-cost members."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from acoledger.functions.arithmetic import as_double, safe_divide
from acoledger.functions.cohorts import COHORTS
from acoledger.functions.text import literal
from acoledger.operators.frames import aggregate, derive_columns, project, union_by_name
from acoledger.operators.ranking import over
from acoledger.plans.keys import ACO_PERSON_KEY
from acoledger.sources.tables import create_local_relation

# A member is high-cost in a year when their mean monthly medical spending exceeds this threshold.
HIGH_COST_PMPM = 2500

_RIDGE_PENALTY = 0.003

_YEAR_FEATURES = {
    "log_mean_paid": f"log1p(greatest({safe_divide('sum(medical_paid)', 'count(medical_paid)')}, 0))",
    "mean_log_paid": f"avg(log1p(greatest({as_double('medical_paid')}, 0)))",
    "costly_month_share": f"count_if(medical_paid > {HIGH_COST_PMPM}) / count(*)",
    "log_risk_score": "log1p(greatest(avg(risk_score), 0))",
    "is_unscored": "CAST(count(risk_score) = 0 AS DOUBLE)",
    **{
        f"{c}_share": f"count_if(enrollment_type = '{c}') / count(*)"
        for c in COHORTS[:-1]
    },
}
FEATURES = (*_YEAR_FEATURES, "long_run_log_paid")


def build_member_year_features(paid_months: DataFrame) -> DataFrame:
    """Build one row per member and year with ``FEATURES`` as of year end and the next year's label.

    ``is_high_cost`` is null when the member has no paid amounts in the following year.
    """
    member_years = aggregate(
        paid_months.filter("performance_year IS NOT NULL"),
        (*ACO_PERSON_KEY, "performance_year"),
        was_high_cost=f"sum(medical_paid) > {HIGH_COST_PMPM} * count(medical_paid)",
        **_YEAR_FEATURES,
    )

    def over_member_window(expression: str) -> str:
        return over(expression, ACO_PERSON_KEY, ["performance_year"])

    has_next_year = (
        f"{over_member_window('lead(performance_year)')} = performance_year + 1"
    )
    return derive_columns(
        member_years,
        long_run_log_paid=over_member_window("avg(log_mean_paid)"),
        is_high_cost=f"if({has_next_year}, {over_member_window('lead(was_high_cost)')}, NULL)",
    )


def fit(member_years: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labeled rows from ``build_member_year_features``.

    One low-weight synthetic row per class acts as a prior, so a small ACO with a single
    class, or no labeled rows, still gets a model and finite probabilities.
    """
    labeled = member_years.filter("is_high_cost IS NOT NULL")
    training_rows = project(
        labeled, *FEATURES, label=as_double("is_high_cost"), weight="1D"
    )
    prior_rows = create_local_relation(
        member_years.sparkSession,
        [(*(0.0 for _ in FEATURES), label, 1e-3) for label in (0.0, 1.0)],
        ", ".join(f"{column} DOUBLE" for column in training_rows.columns),
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    return PipelineModel(
        [
            assembler,
            regression.fit(
                assembler.transform(union_by_name([training_rows, prior_rows]))
            ),
        ]
    )


def get_default_model_path(spark: SparkSession, year: int) -> str:
    """Return the model path for ``year`` in the warehouse directory, which persists across applications."""
    return (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/models/high_cost_members_{year}"
    )


def score(model: PipelineModel, member_years: DataFrame) -> DataFrame:
    """Return each member-year's ``probability`` of being high-cost next year, with the actual label."""
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients, strict=True)
    terms = " + ".join(
        f"{literal(float(weight))} * {feature}" for feature, weight in weights
    )
    probability = f"1 / (1 + exp(-({literal(float(regression.intercept))} + {terms})))"
    return project(
        member_years,
        "aco_id",
        "person_id",
        f"{probability} AS probability",
        "is_high_cost",
    )
