"""The four Medicare enrollment types (cohorts) and helpers for per-cohort columns.

A template is a SQL expression with a ``{cohort}`` placeholder for the cohort name.
"""

from acoledger.functions.text import map_literal

# Cohorts ordered by enrollment flag (1 to 4), mapped to the abbreviations used in
# assignment list column names.
COHORT_ABBREVIATIONS = {
    "esrd": "esrd",
    "disabled": "dis",
    "aged_dual": "agdu",
    "aged_non_dual": "agnd",
}
COHORTS = tuple(COHORT_ABBREVIATIONS)


def format_for_cohort(template: str, cohort: str) -> str:
    """Substitute a cohort name into a template."""
    return template.replace("{cohort}", cohort)


def flag_to_cohort(flag: str) -> str:
    """Map an enrollment flag to its cohort, or to null if the flag is not 1 to 4."""
    return map_literal(flag, dict(enumerate(COHORTS, start=1)))


def expand_per_cohort(**templates: str) -> dict[str, str]:
    """Expand each template into four expressions named ``<name>_<cohort>``."""
    return {
        f"{name}_{cohort}": format_for_cohort(template, cohort)
        for name, template in templates.items()
        for cohort in COHORTS
    }


def get_cohort_columns(*names: str) -> tuple[str, ...]:
    """Return the column names that ``expand_per_cohort`` generates."""
    return tuple(f"{name}_{cohort}" for name in names for cohort in COHORTS)


def cohort_value_template(value: str) -> str:
    """Return an aggregate template that pivots ``value`` by cohort."""
    return f"max({value}) FILTER (WHERE enrollment_type = '{{cohort}}')"


def sum_over_cohorts(template: str) -> str:
    """Sum a template over the four cohorts, returning null if any term is null.

    Terms are added in a fixed order, so the floating-point result is deterministic.
    """
    return (
        "("
        + " + ".join(f"({format_for_cohort(template, cohort)})" for cohort in COHORTS)
        + ")"
    )


def select_by_cohort(template: str, cohort_column: str = "enrollment_type") -> str:
    """Evaluate a template for the cohort that the row belongs to."""
    when_clauses = " ".join(
        f"WHEN '{cohort}' THEN {format_for_cohort(template, cohort)}"
        for cohort in COHORTS
    )
    return f"CASE {cohort_column} {when_clauses} END"
