"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split into a prefix, middle and suffix, and the middle is moved to the end so that a
left-to-right model learns infilling. Splits fall on unit boundaries, such as words. The ``regex``
library records the end of every repetition in a single match of ``(unit)*``, which yields the
unit count and both split points at once. The Python UDF returns only those three numbers. The
random draws, the reordering and its inverse use built-in functions, and no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import WHITESPACE, text_or_empty

# Each pattern can tokenize any text: into words with leading whitespace, lines or code points.
WORD_UNIT_PATTERN = f"[{WHITESPACE}]*+[^{WHITESPACE}]++|[{WHITESPACE}]++"
LINE_UNIT_PATTERN = r"[^\n]*+\n|[^\n]++"
CHARACTER_UNIT_PATTERN = r"(?s:.)"

PLAIN, PSM, SPM = "plain", "psm", "spm"
_SPLIT_POINTS_TYPE = pa.struct(
    {"n": pa.int64(), "prefix_end": pa.int32(), "middle_end": pa.int32()}
)


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` if a sentinel could be ambiguous next to text or another one."""
        pairs = list(product(self, repeat=2))
        is_nested = sum(left in right for left, right in pairs) > len(self)
        overlaps = (
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        )
        if is_nested or any(overlaps):
            raise ValueError(
                "sentinels must not contain or overlap one another or themselves"
            )


def _choose_split_points(unit: str, text: Column, *draws: Column) -> Column:
    """Return the unit count ``n`` and the sorted offsets after ``draw % (n + 1)`` units."""
    # The possessive quantifier keeps no backtracking state, however long the text is.
    pattern = regex.compile(f"(?>({unit}))*+")

    def find_splits(
        text: str, draw_a: int | None, draw_b: int | None
    ) -> tuple[int, int, int]:
        match = pattern.fullmatch(text)
        if match is None:
            raise ValueError(f"the unit {unit!r} does not cover every text")
        ends = [0, *match.ends(1)]
        return len(ends) - 1, *sorted(
            ends[(draw or 0) % len(ends)] for draw in (draw_a, draw_b)
        )

    @F.arrow_udf("struct<n: long, prefix_end: int, middle_end: int>")
    def splits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, draws_a, draws_b in batches:
            rows = zip(
                (text.as_py() for text in texts),
                draws_a.to_pylist(),
                draws_b.to_pylist(),
            )
            yield pa.array([find_splits(*row) for row in rows], _SPLIT_POINTS_TYPE)

    return splits_udf(text, *draws)


def fill_in_middle(
    documents: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    unit: str = WORD_UNIT_PATTERN,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to about ``percent`` of the texts, placing the suffix first in ``spm_percent``.

    ``spm_percent`` is a percentage of the transformed texts. Each output row has ``doc_id``, the
    unit count ``n``, ``form`` (plain, psm or spm), the code point counts ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. The two split points and the two format
    choices come from the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>``, so reruns
    are deterministic and a new seed gives a new epoch. Equal split points give an empty middle.

    Null texts are treated as empty. Empty texts, texts containing a sentinel and rows with a null
    ID stay plain. Texts are never truncated, and invalid UTF-8 is replaced before splitting.
    Duplicate rows are split identically, other columns are ignored, and empty input returns no
    rows.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percentages must be from 0 to 100")
    sentinels.check()
    hashed_df = documents.select(
        "doc_id",
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256).alias(
            "digest"
        ),
    )
    *split_draws, form_draw, order_draw = (
        F.conv(F.substring("digest", pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    )
    text, prefix_end, middle_end = map(
        F.col, ("text", "cuts.prefix_end", "cuts.middle_end")
    )
    use_fim = (form_draw % 100 < percent) & (text != "")
    for sentinel in sentinels:
        use_fim &= ~text.contains(sentinel)
    order = F.when(order_draw % 100 < spm_percent, SPM).otherwise(PSM)
    split_df = hashed_df.withColumns(
        {
            "cuts": _choose_split_points(unit, text, *split_draws),
            "form": F.when(use_fim, order).otherwise(PLAIN),
        }
    )

    form = F.col("form")
    middle_chars = middle_end - prefix_end
    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, prefix_end))
    middle = F.concat(
        F.lit(sentinels.middle), F.substr(text, prefix_end + 1, middle_chars)
    )
    suffix = F.concat(F.lit(sentinels.suffix), F.substr(text, middle_end + 1))
    output = (
        F.when(form == PSM, F.concat(prefix, suffix, middle))
        .when(form == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return split_df.select(
        "doc_id",
        "cuts.n",
        "form",
        F.when(form != PLAIN, prefix_end).cast("long").alias("prefix_chars"),
        F.when(form != PLAIN, middle_chars).cast("long").alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Invert ``fill_in_middle``, recovering the exact text from its ``output`` and ``form``."""

    def extract_between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    prefix, suffix, middle = sentinels
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
