"""Registry of all jobs with the signature ``job(spark, source)``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acoledger.analytics import queries as analytics
from acoledger.audits import queries as audits
from acoledger.plans.members import queries as members
from acoledger.plans.projection import queries as projection
from acoledger.plans.rates import queries as rates
from acoledger.plans.risk import queries as risk
from acoledger.plans.settlement import queries as settlement
from acoledger.plans.staging import queries as staging
from acoledger.plans.workbooks import queries as workbooks

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    staging,
    workbooks,
    projection,
    members,
    settlement,
    risk,
    rates,
    audits,
    analytics,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job) and job.__module__ == module.__name__
}


def describe_jobs() -> str:
    """Return one line per job with its name and the first line of its docstring."""
    return "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
