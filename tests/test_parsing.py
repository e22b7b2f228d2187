"""Test number, year and date parsing. The malformed values are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from acoledger.operators.casting import CastSpec, cast_columns
from acoledger.plans.staging.feeds import stage_quality_measures
from acoledger.sources.tables import create_local_relation

CASES = {
    "number": {
        "+.5": Decimal("0.5"),
        "18.": 18,
        "\t7.5\n": Decimal("7.5"),
        "1.5E-4": Decimal("0.00015"),
        "-5e-25": Decimal("-1e-24"),
        "1e-999999999": 0,
        "0e99": 0,
        "99999999999999": 99999999999999,
        **dict.fromkeys(("100000000000000", "1e999999999", "NaN", "Infinity")),
        **dict.fromkeys(("1,234", "12%", "1d")),
        **dict.fromkeys(
            ("", " ", "-", "–", ".", "1.2.3", "1_000", "٣", " 1", "\x001", None)
        ),
    },
    "grouped_number": {"-1,234": -1234, "1.25E8": 125000000, "Y": None, ",": None},
    "money": {"1,000.005": Decimal("1000.01"), "-0.005": Decimal("-0.01"), "(4)": None},
    "double": {
        "0.1": 0.1,
        " 1e3": 1000.0,
        "NaN": None,
        "1e400": None,
        "123456789012345": None,
    },
    "year": {
        "2025": 2025,
        **dict.fromkeys(("PY25", "2025\n", " 2025", "20251", "-202", "２０２５")),
    },
    "YYYY-MM-DD": {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ("2025-02-29", "2025-06", "2025", "2025-1-31", "2025-01-31 junk", "")
        ),
        "0000-01-01": None,
    },
    "YYYYMMDD": {
        "20240115": date(2024, 1, 15),
        **dict.fromkeys(("2024011", "20241315", "00000000")),
    },
    "MM/DD/YYYY": {
        "12/30/1947": date(1947, 12, 30),
        "30/12/1947": None,
        "1/2/2025": None,
    },
    "YYYY-MM-DD HH:MM:SS": {
        "2025-03-09 02:30:00": date(2025, 3, 9),
        **dict.fromkeys(("2025-03-09 24:00:00", "2025-03-09 10:60:00", "2025-03-09")),
    },
}


def parse_values(spark, kind, texts):
    df = create_local_relation(spark, [(text,) for text in texts], "text STRING")
    return dict(cast_columns(df, {"value": CastSpec(kind, "text")}).collect())


@pytest.mark.parametrize("kind", CASES)
def test_cast_parses_valid_values_and_nulls_invalid_ones(spark, kind):
    assert parse_values(spark, kind, CASES[kind]) == CASES[kind]


def test_number_parsing_matches_python_decimal_on_random_strings(spark):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        number = Decimal(text.strip())
        if number.copy_abs() >= 10**14:
            return None
        return number.quantize(Decimal("1e-24"), ROUND_HALF_UP, Context(prec=60))

    rng = random.Random(7)
    texts = {
        "".join(rng.choices("0123459..eE+- ", k=rng.randint(1, 9))) for _ in range(5000)
    }
    expected_numbers = {text: parse_with_decimal(text) for text in texts}
    assert parse_values(spark, "number", texts) == expected_numbers
    expected_doubles = {
        text: None if number is None else float(number)
        for text, number in expected_numbers.items()
    }
    assert parse_values(spark, "double", texts) == expected_doubles


@pytest.mark.parametrize(
    "spec", [{"text": CastSpec("roman")}, {"value": CastSpec("year", "absent")}]
)
def test_invalid_cast_spec_raises_value_error(spark, spec):
    with pytest.raises(ValueError):
        cast_columns(create_local_relation(spark, [], "text STRING"), spec)


@pytest.mark.parametrize(
    "sql_type, value", [("DATE", date(2025, 2, 17)), ("STRING", "2025-02-17")]
)
def test_roster_staging_keeps_unknown_columns_and_accepts_date_or_string(
    spark, sql_type, value
):
    roster_df = create_local_relation(
        spark, [(value, "007")], f"FILE_DATE {sql_type}, `new.measure` STRING"
    )
    staged_df = stage_quality_measures(roster_df)
    assert staged_df.columns == ["new.measure", "file_date"]
    assert tuple(staged_df.first()) == ("007", date(2025, 2, 17))
