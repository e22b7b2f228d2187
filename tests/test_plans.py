"""Test the physical plan properties that the main queries rely on to scale."""

import pytest

from acoledger import Ledger
from acoledger.session import settings_applied

# Operators that do not scale out across a cluster, or that run outside the JVM.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture(scope="module")
def at_scale(spark, raw_dir):
    """Yield a ledger with automatic broadcast joins disabled to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings_applied(spark, settings):
        yield Ledger.over(spark, raw_dir)


@pytest.fixture
def plan_of(at_scale):
    return (
        lambda name: at_scale[name]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )


def find_plan_lines(plan, *substrings):
    return [line for line in plan if all(substring in line for substring in substrings)]


@pytest.mark.parametrize(
    "name", ["current_projections", "benchmark_historical", "paid_month_risk"]
)
def test_plans_avoid_broadcasts_and_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    for operator in (*UNSCALABLE_OPERATORS, "BroadcastExchange"):
        assert find_plan_lines(plan, operator) == []


@pytest.mark.parametrize(
    "name", ["list_runs", "covered_spine", "person_directory", "settled_runs"]
)
def test_materialized_steps_avoid_broadcasts_and_unscalable_operators(at_scale, name):
    plan = at_scale.replacing()[name]._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "BroadcastExchange")
        if operator in plan
    ]


def test_projection_scans_cells_twice_with_filter_pushdown_and_column_pruning(plan_of):
    scans = find_plan_lines(
        plan_of("current_projections"), "FileScan", "workbook_cells"
    )
    assert len(scans) == 2
    for scan in scans:
        assert "EqualTo(sheet,qexpu_table_1)" in scan
        assert "directory_name" not in scan


def test_settlement_risk_ratio_reads_both_sheets_in_one_scan(plan_of):
    assert (
        len(
            find_plan_lines(
                plan_of("settlement_risk_ratio"), "FileScan", "settlement_cells"
            )
        )
        == 1
    )


def test_assignment_lists_are_scanned_once(at_scale, plan_of):
    list_runs_plan = (
        at_scale.replacing().list_runs._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        len(
            find_plan_lines(
                list_runs_plan.splitlines(), "FileScan", "assignment_months"
            )
        )
        == 1
    )
    assert (
        find_plan_lines(plan_of("member_month_risk"), "FileScan", "assignment_months")
        == []
    )


def test_member_months_are_unpacked_after_the_last_shuffle(plan_of):
    plan = plan_of("member_month_risk")
    (generate_node,) = find_plan_lines(plan, "Generate", "_suffix")
    assert find_plan_lines(plan[: plan.index(generate_node)], "Exchange") == []


@pytest.mark.parametrize("name", ["member_month_benchmark", "member_settlement"])
def test_paid_months_are_shuffled_once(plan_of, name):
    plan = plan_of(name)
    (scan,) = find_plan_lines(plan, "FileScan", "member_month_id")
    (exchange,) = find_plan_lines(plan[: plan.index(scan)], "Exchange")
    assert "person_id" in exchange
