"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# List characters individually so that Java matches the character class with one table lookup.
WHITESPACE = r" \t\n\x0B\f\r"
PUNCTUATION = "".join("\\" + char for char in string.punctuation)
WORD_PATTERN = f"[^{WHITESPACE}]+"
BARE_WORD_PATTERN = f"[^{WHITESPACE}{PUNCTUATION}]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a Java regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string that Catalyst constant-folds.

    Bind it with ``let`` so that the plan stores and builds one copy however often it is used.
    """
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def rewrite_with_literal(
    df: DataFrame,
    column: str,
    literal_df: DataFrame,
    body: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``column`` with ``body`` applied to it and the single value in ``literal_df``.

    Spark keeps several string representations of every plan, which a multi-megabyte literal would
    bloat. A scalar subquery is not printed and reaches the tasks as one block of bytes.
    Higher-order functions do not accept subqueries directly, but the optimizer inlines this one
    because each column is referenced only once.
    """
    joined_df = df.withColumn("_literal", literal_df.scalar())
    rewritten = F.zip_with(F.array(column), F.array("_literal"), body)[0].alias(column)
    return joined_df.select(
        [rewritten if name == column else f"`{name}`" for name in df.columns]
    )


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    The stride doubles on each pass, so the scan takes O(n log n) steps, whereas appending to an
    accumulator would take O(n^2).
    """
    passes = index_range(F.ceil(F.log2(F.size(values))).cast("int"))
    strides = F.transform(passes, lambda power: F.pow(2, power).cast("int"))
    return F.aggregate(
        strides,
        values,
        lambda acc, stride: F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        ),
    )
