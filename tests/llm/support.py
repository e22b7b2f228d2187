"""Small corpora and helpers for testing the corpus operators. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoledger.sources.tables import create_local_relation

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ño".split()
_STOP_WORDS = "the of and to in a is that it for".split()

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "digest n_tokens n_bytes fingerprint component text_hash document repeat size target copies "
    "rate kept words score spans ids row shard toxic quality bucket _salt rank "
    "n form cuts output part cell counts marks seed value slab address bytes"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    words = []
    for i in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudo_word
        words.append(word + ("." if i % 12 == 11 else ""))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Ünï çödé 😀 漢字 kept whole \x00 İstanbul ﬁne﻿"),
    (None, generate_text(1, 40)),
    (None, None),
    (6, generate_text(2, 60)),
    (6, generate_text(2, 60)),
    (6, generate_text(3, 30)),
    (7, generate_text(2, 60)),
    (-8, generate_text(4, 25) + "\n\n" + generate_text(4, 25)),
    (2**62, generate_text(5, 30_000)),
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else "web", None) for row in rows
    ]
    return create_local_relation(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in keep}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
