"""Pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve their input columns, including any extra ones. Every stage handles
nulls in any column, duplicate rows and empty input, and processes each text in full: no
document is truncated or dropped for being too long.
"""

from pyspark.sql import DataFrame, SparkSession

from acoledger.llm.mixing import compute_document_stats
from acoledger.llm.pii.examples import generate_synthetic_examples
from acoledger.llm.pii.redaction import fit_pii_model, redact_pii
from acoledger.llm.quality import drop_low_quality, fit_log_ratios
from acoledger.llm.queries import (
    encode_with_digests,
    solve_production_mix,
    read_table,
    get_trusted_document_ids,
)
from acoledger.llm.simhash.dedup import drop_near_duplicates
from acoledger.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those labelled as high quality."""
    return drop_low_quality(
        docs, fit_log_ratios(docs, get_trusted_document_ids(spark, sf_dir))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Keeps all rows; null text stays null."""
    return redact_pii(docs, fit_pii_model(generate_synthetic_examples(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears at most twice, with its ID."""
    return solve_production_mix(compute_document_stats(docs)).take(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ``ids`` and digests for every row, including duplicates. Nulls yield no IDs."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
