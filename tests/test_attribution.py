"""Tests for governing lists and clinic attribution, with synthetic data and hand-computed results."""

from decimal import Decimal

from acoledger.analytics import clinics
from acoledger.operators.frames import derive_columns
from acoledger.plans.members.queries import governing_list_gap
from acoledger.sources.tables import create_local_relation
from tests.support.rows import make_ledger, collect_sorted_tuples

Q1 = "P.QALR.2025Q1.D250401.csv"
Q2 = "P.QALR.2025Q2.D250701.csv"
INITIAL = "P.AALR.D259999.csv"
BENCHMARK_YEAR = "P.AALR.Y2024.D250101.csv"
NEXT_YEAR = "P.QALR.2026Q4.D261201.csv"
RENAMED = "copy of list.csv"


def test_selects_one_governing_list_per_month_and_reports_assignment_gap(spark):
    assignment_lists = {
        ("202501", Q1): ["ann", "bob"],
        ("202501", Q2): [
            "ann",
            "ann",
            "ann's old id",
            "cat",
            "stranger",
            "stranger",
            None,
        ],
        ("202501", NEXT_YEAR): ["dan"],
        ("202412", INITIAL): ["ann"],
        ("202412", Q1): ["bob", "cat"],
        ("202411", Q2): ["ann"],
        ("202411", BENCHMARK_YEAR): ["stranger"],
        ("202410", RENAMED): ["ann"],
        ("202409", RENAMED): ["ann"],
        ("202409", INITIAL): ["bob"],
        ("202408", Q1): [None],
        **{
            (month, Q1): ["ann"]
            for month in ("202513", "20250", "2025011", "x02501", None)
        },
    }
    ledger = make_ledger(
        spark,
        assignment_months=[
            dict(
                aco_id="A",
                bene_member_month=month,
                file_name=file_name,
                current_bene_mbi_id=mbi,
            )
            for (month, file_name), mbis in assignment_lists.items()
            for mbi in mbis
        ],
        member_months=[
            {"person_id": person} for person in ("ann", "bob", "cat", "dan")
        ],
        claims_mbi_xref=[{"prvs_num": "ann's old id", "crnt_num": "ann"}],
    )
    assert collect_sorted_tuples(governing_list_gap(spark, ledger).drop("aco_id")) == [
        ("202409", 2, INITIAL, "initial", True, 1, 0, 0, 1, 0),
        ("202410", 1, RENAMED, "other", True, 1, 0, 0, 1, 0),
        ("202411", 2, BENCHMARK_YEAR, "benchmark_year", False, 0, 1, 0, 0, 0),
        ("202412", 2, Q1, "Q1", True, 2, 0, 0, 2, 0),
        ("202501", 3, Q2, "Q2", False, 2, 1, 3, 0, 1),
    ]


def test_attributes_clinic_from_latest_roster_and_ranks_by_cost_ratio(spark):
    rosters = create_local_relation(
        spark,
        [
            ("ann", "2025Q1", "P.A.csv", "09", "1"),
            ("ann", "2025Q3", "P.A.csv", "01", "0"),
            ("ann's old id", "2025Q3", "P.A.csv", "02", None),
            ("ann", "2025Q5", "P.A.csv", "08", "1"),
            ("bob", "2025Q2", "P.A.csv", "02", "1"),
            ("bob", "2025Q2", "P.A.csv", "", "0"),
            ("bob", "2025Q4", "P.B.csv", "07", "0"),
            ("cat", "2025Q1", "P.A.csv", "03", " 1"),
            ("dan", "2025Q1", "P.A.csv", "04", "0"),
            ("eve", "2025Q1", "P.A", "04", "1"),
            ("fay", "2025Q1", "P.A.csv", "05", "1"),
        ],
        "bene_mbi_id STRING, period STRING, file_name STRING, top_clinic_id STRING,"
        " dm_filter STRING",
    )
    people = ("ann", "bob", "cat", "dan", "eve", "fay")
    crosswalk_rows = [*zip(people, people), ("ann's old id", "ann")]
    mbi_crosswalk = create_local_relation(
        spark, crosswalk_rows, "bene_mbi_id STRING, person_id STRING"
    )
    member_months = [
        *[
            ("ann", 100, 200.0),
            ("ann", 900, None),
            ("bob", 200, 100.0),
            ("bob", None, 100.0),
        ],
        *[("cat", 50, 50.0), ("dan", 300, 100.0), ("eve", 1, 100.0), ("fay", 5, 0.0)],
    ]
    rates = create_local_relation(
        spark,
        [
            (person, paid and Decimal(paid), rate, True)
            for person, paid, rate in member_months
        ]
        + [("ann", Decimal(7), 7.0, False)],
        "person_id STRING, medical_paid DECIMAL(38,2), risk_adjusted_benchmark_pmpm_capped DOUBLE,"
        " is_assigned BOOLEAN",
    )
    scorecard = clinics.build_clinic_scorecard(
        derive_columns(
            rates, aco_id="'A'", performance_year="2025", has_benchmark="true"
        ),
        clinics.attribute_members_to_clinics(
            derive_columns(
                rosters, bcs_filter="'1'", dep_filter="'0'", htn_filter="''"
            ),
            mbi_crosswalk,
        ),
    )
    assert collect_sorted_tuples(scorecard.drop("aco_id", "performance_year")) == [
        ("02", 4, 2, 1, 2, 0, 0, 300, 300, 1, 1),
        ("03", 1, 1, 0, 1, 0, 0, 50, 50, 1, 1),
        ("04", 1, 1, 0, 1, 0, 0, 300, 100, 3, 3),
        ("05", 1, 1, 1, 1, 0, 0, 5, 0, None, None),
        (None, 1, 1, 0, 0, 0, 0, 1, 100, 0.01, None),
    ]
