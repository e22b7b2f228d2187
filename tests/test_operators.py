"""Test the generic operators against brute-force implementations and on skewed data."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from acoledger.operators import constraints, month_runs, sizing
from acoledger.operators.graph import connected_components, follow_chains
from acoledger.operators.intervals import attach_covering_interval, build_timeline
from acoledger.operators.joins import join_lookup, join_null_safe
from acoledger.operators.median import exact_median
from acoledger.operators.ranking import first_per_group, rank_versions
from acoledger.session import settings_applied
from acoledger.sources.tables import create_local_relation
from tests.support.rows import collect_sorted_tuples
from tests.support.session import without_broadcasts

VALID_MONTHS = [f"{year}{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
MONTHS = [*VALID_MONTHS, "2025", "2025-1", "202513", "2025011", "abcd02", ""]


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_facts(spark):
    """Return a skewed, multi-partition fact table in which a third of the keys are null."""
    key_expr = "if(id % 3 = 0, NULL, id % 3000) AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", key_expr, "sha1(string(id)) AS note"
    )


def test_salted_join_matches_broadcast_join_and_spreads_hot_key(spark, hot_facts):
    lookup_df = hot_facts.filter("NOT key <=> 5").groupBy("key").count()
    expected = collect_sorted_tuples(join_lookup(hot_facts, lookup_df, ["key"]))
    aqe_disabled = {"spark.sql.adaptive.enabled": "false"}
    with without_broadcasts(spark), settings_applied(spark, aqe_disabled):
        salted_df = join_lookup(hot_facts, lookup_df, ["key"])
        assert "Broadcast" not in get_final_plan(salted_df)
        assert collect_sorted_tuples(salted_df) == expected
        partition_counts = salted_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 10_000


@pytest.mark.parametrize(
    "is_dropped", [False, True], ids=["measured in the write", "event lost"]
)
def test_large_lookup_in_small_files_is_not_broadcast(
    spark, hot_facts, monkeypatch, is_dropped
):
    if is_dropped:
        monkeypatch.setattr(sizing, "_has_arrived", lambda _: False)
    else:
        monkeypatch.delattr(sizing, "estimated_bytes")

    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(3000).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        joined_df = join_lookup(hot_facts, lookup_df, ["key"])
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(5000)


def test_null_safe_join_allows_aqe_to_split_skewed_partition(spark, hot_facts):
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with without_broadcasts(spark), settings_applied(spark, skew_settings):
        joined_df = join_null_safe(hot_facts, hot_facts.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("note"), F.sum("count"))
        )


def test_first_per_group_applies_group_limit_before_shuffle(hot_facts):
    plan = get_final_plan(first_per_group(hot_facts, ["key"], ["id"]))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_rank_versions_matches_dense_rank(hot_facts):
    df = hot_facts.selectExpr("id", "key", "nullif(id % 7, 0) AS version")
    dense_rank = "dense_rank() OVER (PARTITION BY key ORDER BY version DESC NULLS LAST)"
    expected = collect_sorted_tuples(df.selectExpr("*", dense_rank))
    assert collect_sorted_tuples(rank_versions(df, ["key"], ["version"])) == expected


@pytest.fixture(scope="module")
def monthly_rows():
    rng = random.Random(1)
    return [
        (rng.randrange(20), rng.choice(MONTHS), rng.randrange(4)) for _ in range(700)
    ]


def test_pack_months_round_trip_drops_only_duplicates(spark, monthly_rows):
    df = create_local_relation(
        spark, monthly_rows, "key INT, year_month STRING, offer INT"
    )
    unpacked_df = month_runs.unpack_months(month_runs.pack_months(df), *df.columns)
    assert collect_sorted_tuples(unpacked_df) == sorted(set(monthly_rows), key=repr)


def test_joining_deduplicated_runs_returns_first_row_per_month(spark, monthly_rows):
    min_offers = {
        (key, month): offer for key, month, offer in sorted(monthly_rows, reverse=True)
    }
    spine_rows = [(key, month) for key in range(22) for month in MONTHS]
    expected = sorted(((*row, min_offers.get(row)) for row in spine_rows), key=repr)

    offers_df = create_local_relation(
        spark, monthly_rows, "key INT, year_month STRING, offer INT"
    )
    deduped_df = month_runs.deduplicate_months(
        month_runs.pack_months(offers_df), ["key"], ["offer"]
    )
    spine_df = create_local_relation(spark, spine_rows, "key INT, year_month STRING")
    joined_df = month_runs.left_join_by_month(
        month_runs.pack_months(spine_df), deduped_df, ["key"]
    )
    assert (
        collect_sorted_tuples(month_runs.unpack_months(joined_df, *offers_df.columns))
        == expected
    )
    assert (
        collect_sorted_tuples(month_runs.attach_runs(spine_df, deduped_df, ["key"]))
        == expected
    )


def test_covering_interval_matches_brute_force_search(spark):
    rng = random.Random(2)

    def random_date_or_none():
        if rng.random() < 0.15:
            return None
        return date(2023, 10, 1) + timedelta(rng.randrange(40) * 23)

    intervals = [
        (rng.randrange(30), random_date_or_none(), random_date_or_none(), tag)
        for tag in range(200)
    ]

    def find_covering_tag(key, month):
        overlapping = [
            (start, end or date.min, -tag)
            for interval_key, start, end, tag in intervals
            if interval_key == key
            and start
            and f"{start:%Y%m}" <= month <= f"{end or date.max:%Y%m}"
        ]
        return -max(overlapping)[2] if overlapping and month in VALID_MONTHS else None

    spine_rows = [(key, month) for key in range(32) for month in MONTHS]
    intervals_df = create_local_relation(
        spark, intervals, "key INT, opens DATE, closes DATE, tag INT"
    )
    segments_df = build_timeline(
        intervals_df, ["key"], ("opens", "closes"), ["tag"], ["tag"]
    )
    runs_df = month_runs.pack_months(
        create_local_relation(spark, spine_rows, "key INT, year_month STRING")
    )
    covered_df = attach_covering_interval(runs_df, segments_df, ["key"])
    actual_df = month_runs.unpack_months(
        covered_df, "key", "year_month", "covering.tag"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        ((*row, find_covering_tag(*row)) for row in spine_rows), key=repr
    )


def test_follow_chains_matches_sequential_traversal(spark):
    rng = random.Random(3)
    successors = {f"n{i}": f"n{rng.randrange(130)}" for i in range(100)}
    successors |= {f"long{i}": f"long{i + 1}" for i in range(33)}
    successors |= {"tail": "a", "a": "b", "b": "c", "c": "a"}

    def traverse(node):
        visited = [node]
        while (node := successors.get(node)) is not None:
            if node in visited:
                return visited[0], None, None
            visited.append(node)
        return visited[0], visited[-1], len(visited) - 1

    edges_df = create_local_relation(
        spark, successors.items(), "node STRING, successor STRING"
    )
    assert collect_sorted_tuples(follow_chains(edges_df)) == sorted(
        map(traverse, successors), key=repr
    )


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000, 1040), 40)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges += [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (777, 777),
    ] * 2

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    actual_df = connected_components(
        create_local_relation(spark, edges, "a INT, b INT")
    )
    assert collect_sorted_tuples(actual_df) == sorted(labels.items(), key=repr)


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(5)
    groups = defaultdict(list)
    for key in range(40):
        candidates = [
            0.0,
            -3.5,
            1e-300,
            1e12,
            1.0,
            1.00001,
            1.00002,
            rng.gauss(0, 1),
            rng.random(),
        ]
        groups[key or None] = rng.choices(candidates, k=key + 1)
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    actual_df = exact_median(
        create_local_relation(spark, rows, "key INT, amount DOUBLE"), ["key"], "amount"
    )
    assert dict(actual_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_constraints_count_and_return_violating_rows(spark):
    rows = [(1, "a"), (1, "b"), (None, "z"), (None, None), (-2, "a")]
    df = create_local_relation(spark, rows, "id INT, code STRING")
    accepted_values = constraints.require_accepted_values("code", "ab")
    unique_key = constraints.UniqueKey(("id",))
    checks = [
        *constraints.require_not_null("id"),
        accepted_values,
        unique_key,
        constraints.UniqueKey(("code",), where="id > 0", severity="warn"),
        constraints.require_condition("positive", "id > 0", where="code = 'a'"),
    ]
    assert set(collect_sorted_tuples(constraints.count_violations(df, checks))) == {
        ("not_null", "id", 2, "error"),
        ("accepted_values", "code", 1, "error"),
        ("unique", "id", 4, "error"),
        ("unique", "code", 0, None),
        ("expression", "positive", 1, "error"),
    }
    assert collect_sorted_tuples(
        constraints.find_violating_rows(df, accepted_values)
    ) == [(None, "z")]
    assert collect_sorted_tuples(constraints.find_duplicate_keys(df, unique_key)) == [
        (1, 2),
        (None, 2),
    ]
    assert collect_sorted_tuples(
        constraints.find_orphan_rows(df, df.filter("id = 1"), "id")
    ) == [(-2, "a")]
