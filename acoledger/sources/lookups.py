"""Manually maintained lookups: cohort labels and the minimum savings rate (MSR) schedule.

The built-in lookups are compiled into SQL expressions. A user-supplied label file can be any
size, so it is joined as a table. A rate schedule is an expression with one branch per band.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from acoledger.sources.csv_files import READ_OPTIONS
from acoledger.sources.folders import Folder
from acoledger.sources.tables import create_local_relation

MAX_MSR_BANDS = 500


class CohortLabel(NamedTuple):
    """A mapping from one worksheet row label variant to its cohort."""

    row_label_upper: str
    enrollment_type: str
    enrollment_type_label: str
    enrollment_type_sort: int


class MsrBand(NamedTuple):
    """An inclusive beneficiary count range (None is unbounded) and the rate at each bound."""

    assigned_beneficiaries_low: int | None
    assigned_beneficiaries_high: int | None
    msr_at_low: float
    msr_at_high: float


# The row labels that the payer's workbooks use for enrollment types.
COHORT_LABELS = (
    CohortLabel("ESRD", "esrd", "ESRD", 1),
    CohortLabel("END STAGE RENAL DISEASE", "esrd", "ESRD", 1),
    CohortLabel("DISABLED", "disabled", "Disabled", 2),
    CohortLabel("AGED/DUAL", "aged_dual", "Aged/Dual", 3),
    CohortLabel("AGED/NON-DUAL", "aged_non_dual", "Aged/Non-Dual", 4),
    CohortLabel("AGED/DISABLED", "aged_disabled", "Aged/Disabled", 5),
    CohortLabel("TOTAL", "total", "Total", 9),
)

# The variable minimum savings rate from 42 CFR 425.605(b), as pairs of
# (beneficiary count at the band's lower bound, rate at that bound).
MSR_SCHEDULE = (
    (500, 0.122),
    (1000, 0.087),
    (3000, 0.050),
    (5000, 0.039),
    (6000, 0.036),
    (7000, 0.034),
    (8000, 0.032),
    (9000, 0.031),
    (10000, 0.030),
    (15000, 0.027),
    (20000, 0.025),
    (50000, 0.022),
    (60000, 0.020),
)

_ROW_TYPES = {
    "cohort_labels": (CohortLabel, ("STRING", "STRING", "STRING", "INT")),
    "msr_bands": (MsrBand, ("BIGINT", "BIGINT", "DOUBLE", "DOUBLE")),
}


def build_msr_bands(schedule: Sequence[tuple[int, float]]) -> tuple[MsrBand, ...]:
    """Convert a schedule to contiguous bands, with an unbounded flat-rate band at each end.

    Each band ends one below the next band's start, at the next band's starting rate.
    """
    (first_start, first_rate), (last_start, last_rate) = schedule[0], schedule[-1]
    interpolated_bands = (
        MsrBand(start, next_start - 1, rate, next_rate)
        for (start, rate), (next_start, next_rate) in pairwise(schedule)
    )
    return (
        MsrBand(None, first_start - 1, first_rate, first_rate),
        *interpolated_bands,
        MsrBand(last_start, None, last_rate, last_rate),
    )


def _sort_bands(bands: Iterable[MsrBand]) -> tuple[MsrBand, ...]:
    return tuple(sorted(bands, key=lambda band: (band[0] is not None, band[0] or 0)))


def validate_msr_bands(bands: Sequence[MsrBand]) -> list[str]:
    """Return validation errors unless ``bands`` give one continuous rate per beneficiary count."""
    errors = []
    for side, bounds in (
        ("low", [band[0] for band in bands]),
        ("high", [b[1] for b in bands]),
    ):
        if bounds.count(None) != 1:
            errors.append(f"{bounds.count(None)} bands are open at the {side} end")
    for low, high, *rates in bands:
        if None in rates:
            errors.append(f"missing rate in the band from {low}")
        if None not in (low, high) and low > high:
            errors.append(f"inverted bounds in the band from {low}")
    for (_, high, _, end_rate), (low, _, start_rate, _) in pairwise(_sort_bands(bands)):
        if high is None or low != high + 1:
            errors.append(f"gap or overlap before the band from {low}")
        elif start_rate != end_rate:
            errors.append(f"rate jump at {low}")
    return errors


def validate_cohort_labels(labels: Sequence[CohortLabel] | DataFrame) -> list[str]:
    """Return validation errors if ``labels`` is empty or has duplicate labels or null fields."""
    if isinstance(labels, DataFrame):
        count_exprs = ("count(*)", "count(DISTINCT row_label_upper)")
        complete_count_expr = f"count({', '.join(CohortLabel._fields)})"
        n_rows, n_distinct, n_complete = labels.selectExpr(
            *count_exprs, complete_count_expr
        ).first()
    else:
        n_rows = len(labels)
        n_distinct = len({label.row_label_upper for label in labels})
        n_complete = sum(None not in label for label in labels)
    errors = []
    if not n_rows or n_distinct != n_rows:
        errors.append("cohort labels must be listed, each of them once")
    if n_complete != n_rows:
        errors.append("a cohort label is incomplete")
    return errors


@dataclass(frozen=True)
class Lookups:
    """Validated lookups. Cohort labels may be a tuple or a DataFrame with the same columns."""

    cohort_labels: tuple[CohortLabel, ...] | DataFrame = COHORT_LABELS
    msr_bands: tuple[MsrBand, ...] = build_msr_bands(MSR_SCHEDULE)

    def __post_init__(self):
        if errors := validate_msr_bands(self.msr_bands) + validate_cohort_labels(
            self.cohort_labels
        ):
            raise ValueError("invalid lookups: " + "; ".join(errors))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the ``cohort_labels`` or ``msr_bands`` lookup as a DataFrame."""
        rows = getattr(self, name)
        return (
            rows
            if isinstance(rows, DataFrame)
            else create_local_relation(spark, rows, _build_schema_ddl(name))
        )


def _build_schema_ddl(name: str) -> str:
    row_type, sql_types = _ROW_TYPES[name]
    return ", ".join(
        " ".join(pair) for pair in zip(row_type._fields, sql_types, strict=True)
    )


def read_lookups(
    spark: SparkSession, lookup_dir: str | None = None, defaults: Lookups = Lookups()
) -> Lookups:
    """``cohort_labels.csv`` and ``msr_bands.csv`` in a folder; ``otherwise`` for one it lacks."""
    if lookup_dir is None:
        return defaults
    files = {name: Folder(spark, lookup_dir) / f"{name}.csv" for name in _ROW_TYPES}
    overrides = {
        name: spark.read.options(**READ_OPTIONS).csv(file.path, _build_schema_ddl(name))
        for name, file in files.items()
        if file.exists()
    }
    if not overrides:
        raise ValueError(f"{lookup_dir} holds no lookup file")
    if "msr_bands" in overrides:
        bands = overrides["msr_bands"].take(MAX_MSR_BANDS + 1)
        if len(bands) > MAX_MSR_BANDS:
            raise ValueError(f"a rate schedule may have at most {MAX_MSR_BANDS} bands")
        overrides["msr_bands"] = _sort_bands(MsrBand(*band) for band in bands)
    return replace(defaults, **overrides)
