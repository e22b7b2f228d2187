"""Test regression, ranking and year-to-date reports on synthetic rows with hand-computed results."""

from decimal import Decimal

from pytest import approx

from acoledger.analytics import outlook, peers, spending
from acoledger.functions.cohorts import expand_per_cohort
from acoledger.operators.frames import derive_columns
from acoledger.sources.tables import create_local_relation
from tests.support.rows import (
    NATIONAL_COLUMN,
    PER_CAPITA_SECTION,
    WorkbookBuilder,
    make_ledger,
    collect_sorted_tuples,
)


def test_risk_calibration_recovers_linear_coefficients(spark):
    rows = [
        ("2025", "esrd", score, Decimal(100 + 400 * score)) for score in (1.0, 2.0, 6.0)
    ]
    schema = "year_nbr STRING, enrollment_type STRING, risk_score DOUBLE, medical_paid DECIMAL(9,2)"
    months_df = create_local_relation(
        spark, [*rows, ("2025", "esrd", None, Decimal(9))], schema
    )
    assert spending.compute_risk_calibration(months_df).first()[2:] == approx(
        (3, 3, 1300, 400, 100, 1)
    )


def test_savings_forecast_trains_on_same_quarter_of_settled_years(spark):
    rows = [
        ("A", 1, 0.0, 0.01),
        ("B", 1, 0.1, 0.06),
        ("C", 1, 0.2, None),
        ("D", 2, 0.2, None),
    ]
    quarters_df = derive_columns(
        create_local_relation(
            spark,
            rows,
            "aco_id STRING, quarter_num INT, projected_savings_percentage DOUBLE,"
            " settlement_savings_percentage DOUBLE",
        ),
        performance_year="2025",
        period="'any'",
        is_settled="settlement_savings_percentage IS NOT NULL",
    )
    columns = ("aco_id", "training_rows", "forecast_savings_percentage")
    forecast = collect_sorted_tuples(outlook.forecast_savings(quarters_df), *columns)
    assert forecast == [("C", 2, approx(0.11)), ("D", 0, None)]


def test_higher_cap_allows_more_risk_score_growth(spark):
    quarter_df = derive_columns(
        spark.range(1),
        aco_id="'A'",
        performance_year="2025",
        is_current_projection="true",
        aco_expenditure_per_capita="1000D",
        aggregate_risk_ratio="1.025D",
        **expand_per_cohort(risk_ratio="1.025D", cohort_share="250D"),
    )
    columns = ("cap_percent", "is_cap_binding", "risk_adjusted_benchmark")
    assert collect_sorted_tuples(
        outlook.compute_cap_sensitivity(quarter_df, (0, 2, 3)), *columns
    ) == [
        (0, True, approx(1000)),
        (2, True, approx(1020)),
        (3, False, approx(1025)),
    ]


def test_scorecard_aggregates_assigned_months_year_to_date(spark):
    def make_aco_year_df(rows, schema, **extra_columns):
        df = create_local_relation(spark, rows, schema)
        return derive_columns(
            df, aco_id="'A'", performance_year="2025", **extra_columns
        )

    months_df = make_aco_year_df(
        [
            ("p", "202503", True, Decimal(80), 100.0),
            ("p", "202504", True, Decimal(220), None),
            ("q", "202505", True, None, 100.0),
            ("r", "202501", False, Decimal(9), 1.0),
            ("s", "202401", True, Decimal(9), 1.0),
        ],
        "person_id STRING, year_month STRING, is_assigned BOOLEAN, medical_paid DECIMAL(38,2),"
        " risk_adjusted_benchmark_pmpm_capped DOUBLE",
    )
    passthrough_columns = (
        *("is_current_projection", "risk_score_cap", "risk_adjusted_benchmark_pmpm"),
        *(
            "projected_savings_percentage",
            "savings_status",
            "settlement_savings_percentage",
        ),
    )
    quarters_df = make_aco_year_df(
        [("2025Q1", 1), ("2025Q2", 2), ("junk", None)],
        "period STRING, quarter_num INT",
        aco_expenditure_per_capita_pmpm="100D",
        **dict.fromkeys(passthrough_columns, "NULL"),
    )
    assert [
        row[11:]
        for row in collect_sorted_tuples(
            spending.build_quarter_scorecard(quarters_df, months_df)
        )
    ] == [
        (1, 1, 80, 80, 0.8, 100, 0.2),
        (3, 2, 300, 150, 1.5, 100, 0.2),
        (0, 0, None, None, None, None, None),
    ]


def test_peer_comparison_ranks_ties_equally_and_prefers_12_month_column_even_if_blank(
    spark,
):
    columns = (
        "ACO-Specific",
        "All MSSP ACOs",
        NATIONAL_COLUMN,
        f"{NATIONAL_COLUMN} 12-Month",
    )
    values_by_aco = {
        "A": (100, 200, 50, 400),
        "B": (100, 0, 50, "-"),
        "C": (300, 200, 50),
        "D": ("N/A",),
    }
    cells = []
    for aco, values in values_by_aco.items():
        workbook = WorkbookBuilder(aco, "quarterly", "D250515", period="2025Q1")
        for column, value in zip(columns, values):
            workbook.cell("qexpu_table_1", PER_CAPITA_SECTION, "ESRD", column, value)
        cells += workbook
    comparison_df = peers.compare_to_peers(
        make_ledger(spark, workbook_cells=cells).expenditures_quarterly
    )
    assert collect_sorted_tuples(
        comparison_df, "aco_id", *comparison_df.columns[5:]
    ) == [
        ("A", 100, 200, 400, 0.5, 0.25, 3, 1),
        ("B", 100, 0, None, None, None, 3, 1),
        ("C", 300, 200, 50, 1.5, 6, 3, 3),
        ("D", None, None, None, None, None, 3, None),
    ]
