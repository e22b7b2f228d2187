"""Strict parsers for numbers, years and dates stored as strings.

Spark's casts are too lenient for these feeds: they parse ``2025-03`` as a date and
accept non-ASCII digits. Each parser first validates the whole value against a regex and
returns null if it does not match. The parsers never raise and do not depend on the
session time zone.
"""

NUMBER_TYPE = "DECIMAL(38,24)"
MONEY_TYPE = "DECIMAL(38,2)"
ISO_DATE = "YYYY-MM-DD"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Each format maps to its regex and the 1-based start positions of the year, month and day.
DATE_FORMATS = {
    ISO_DATE: (rf"{_YEAR}-\d\d-\d\d", 1, 6, 9),
    "YYYYMMDD": (rf"{_YEAR}\d\d\d\d", 1, 5, 7),
    "MM/DD/YYYY": (rf"\d\d/\d\d/{_YEAR}", 7, 1, 4),
    "YYYY-MM-DD HH:MM:SS": (rf"{_YEAR}-\d\d-\d\d {_TIME}", 1, 6, 9),
}


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches the regex ``pattern``."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def to_number(text: str) -> str:
    """Parse a number with magnitude below 1e14 as a decimal with 24 decimal places.

    Extreme exponents are handled using the double value: rescaling ``1e-999999999`` exactly
    would stall the task, and ``1e2147483647`` would raise even inside ``try_cast``.
    """
    decimal_value = f"try_cast({text} AS {NUMBER_TYPE})"
    is_plain = is_full_match(text, rf"\s*+{_MANTISSA}\s*+")
    is_scientific = is_full_match(text, rf"\s*+{_MANTISSA}{_EXPONENT}\s*+")
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    scientific_value = (
        f"CASE WHEN {magnitude} < 1e-26D THEN CAST(0 AS {NUMBER_TYPE}) "
        f"WHEN {magnitude} < 1e15D THEN {decimal_value} END"
    )
    return f"CASE WHEN {is_plain} THEN {decimal_value} WHEN {is_scientific} THEN {scientific_value} END"


def to_grouped_number(text: str) -> str:
    """Parse a number that may contain thousands separators."""
    return to_number(f"replace({text}, ',', '')")


def to_money(text: str) -> str:
    """Parse a monetary amount to whole cents, rounding half away from zero."""
    return f"CAST({to_grouped_number(text)} AS {MONEY_TYPE})"


def to_double(text: str) -> str:
    """Parse like ``to_number`` but to a double, skipping the slow decimal cast if no rounding is needed."""
    fits_decimal = is_full_match(text, r"-?\d{1,14}+(?:\.\d{1,24}+)?")
    return f"if({fits_decimal}, try_cast({text} AS DOUBLE), CAST({to_number(text)} AS DOUBLE))"


def to_year(text: str) -> str:
    """Parse exactly four ASCII digits as an integer year."""
    is_year = is_full_match(text, r"\d{4}")
    return f"CASE WHEN {is_year} THEN try_cast({text} AS INT) END"


def to_date(value: str, layout: str = ISO_DATE) -> str:
    """Parse a valid date in one of ``DATE_FORMATS``. For the ISO format, ``value`` may be a DATE."""
    pattern, year_pos, month_pos, day_pos = DATE_FORMATS[layout]
    text = iso_text = f"CAST({value} AS STRING)"
    if layout != ISO_DATE:
        parts = (
            f"substr({text}, {pos}, {length})"
            for pos, length in ((year_pos, 4), (month_pos, 2), (day_pos, 2))
        )
        iso_text = f"concat_ws('-', {', '.join(parts)})"
    return f"CASE WHEN {is_full_match(text, pattern)} THEN try_cast({iso_text} AS DATE) END"


def to_month_index(year_month: str) -> str:
    """Parse a valid ``YYYYMM`` into a month index, where consecutive months differ by one."""
    is_valid_month = is_full_match(year_month, r"\d{4}(?:0[1-9]|1[0-2])")
    year = f"try_cast(substr({year_month}, 1, 4) AS INT)"
    month = f"try_cast(substr({year_month}, 5, 2) AS INT)"
    return f"CASE WHEN {is_valid_month} THEN {year} * 12 + {month} END"


def month_index(date: str) -> str:
    """Return the month index of a date, on the same scale as ``to_month_index``."""
    return f"(year({date}) * 12 + month({date}))"
