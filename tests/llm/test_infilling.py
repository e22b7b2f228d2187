import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from acoledger.llm.infilling import (
    CHARACTER_UNIT_PATTERN,
    LINE_UNIT_PATTERN,
    Sentinels,
    fill_in_middle,
    restore,
)
from acoledger.llm.queries import infilled_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus,
    with_conflicting_columns,
)
from tests.support.comparison import SqlResults, assert_same_rows

WORD_UNIT_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def reference_infill(
    doc_id,
    text,
    unit_pattern=WORD_UNIT_PATTERN,
    percent=50,
    seed=42,
    sentinels=Sentinels(),
):
    text = text or ""
    units = re.findall(unit_pattern, text)
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or sample_hash % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form = "spm" if order_hash % 100 < 80 else "psm"
    output = (
        "".join(segments[::-1] if form == "spm" else segments)
        + sentinels.middle
        + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def make_edge_case_rows():
    rng = random.Random(0)
    fragments = ["word", "  ", "\r\n", "P>", *"a \n\x0b\xa0\x85😀é<M"]
    return EDGE_CASE_ROWS + [
        (n - 50, "".join(rng.choices(fragments, k=n % 30))) for n in range(600)
    ]


def with_restored(infilled, *sentinels):
    return infilled.withColumn(
        "restored", restore(F.col("output"), F.col("form"), *sentinels)
    )


def test_splits_match_reference_and_round_trip(spark):
    rows = make_edge_case_rows()
    infilled = fill_in_middle(with_conflicting_columns(make_corpus(spark, rows)))
    actual = collect_multiset(with_restored(infilled))
    assert actual == Counter(reference_infill(*row) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    plan = infilled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("unit", "plain_unit"),
    [(LINE_UNIT_PATTERN, r".*\n|.+"), (CHARACTER_UNIT_PATTERN, r"[\s\S]")],
)
def test_supports_custom_unit_seed_and_sentinels(spark, unit, plain_unit):
    rows = make_edge_case_rows()
    sentinels = Sentinels("«before»", "«after»", "«gap»")
    infilled = fill_in_middle(
        make_corpus(spark, rows), 100, seed=7, unit=unit, sentinels=sentinels
    )
    expected = Counter(
        reference_infill(*row, plain_unit, 100, 7, sentinels) for row in rows
    )
    assert collect_multiset(with_restored(infilled, sentinels)) == expected


def test_handles_millions_of_units_and_long_whitespace_run(spark):
    documents = spark.sql(
        "SELECT 1 AS doc_id, repeat('é b ', 1500000) || space(1000000) AS text"
    )
    infilled = with_restored(fill_in_middle(documents, 100))
    assert infilled.selectExpr("n", "length(restored)").first() == (
        3_000_001,
        7_000_000,
    )


def test_empty_input(spark):
    assert fill_in_middle(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [
        {"percent": 101},
        {"sentinels": Sentinels("<P>", "<P>", "<M>")},
        {"sentinels": Sentinels("", "<S>", "<M>")},
        {"sentinels": Sentinels("|P|", "|S|", "|M|")},
    ],
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        fill_in_middle(make_corpus(spark, []), **settings)


def test_job_matches_reference_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = SqlResults(sf_dir)["infilled_documents"]
    assert_same_rows(infilled_documents(spark, sf_dir).toArrow(), expected)
