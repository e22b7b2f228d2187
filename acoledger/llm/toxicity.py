"""Toxicity scores from the likelihoods of a text under two Kneser-Ney models (``kneser_ney``).

A few percent of its words can make a text toxic, and noise from the other words would mask that
signal. A toxic text is therefore modelled as a mixture that draws a small share of its words from
the toxic model and the rest from the non-toxic one. A text's log ratio is the mean per-word
difference between its log-likelihoods under the mixture and under the non-toxic model.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.calibration import Calibration, fit_calibration
from acoledger.llm.expressions import text_or_empty
from acoledger.llm.kneser_ney import (
    LogRatios,
    tokenize_words,
    get_ngram_contexts,
    build_log_ratio_table,
    extract_ngrams,
)
from acoledger.llm.sampling import hash_sample
from acoledger.llm.slabs import assign_slabs
from acoledger.operators.frames import aggregate, derive_columns, union_by_name
from acoledger.operators.joins import SaltSpec, join_lookup
from acoledger.sources.scratch import materialize

TOXIC_SHARE = 0.01
# About 100 MB.
MAX_BROADCAST_ROWS = 8_000_000
_CALIBRATION_FOLDS = 5
# Two synthetic examples keep the calibration well defined, however small the holdout set is.
_CALIBRATION_ANCHORS = [(0.0, 0), (10 * TOXIC_SHARE, 1)]


@dataclass(frozen=True)
class ToxicityModel:
    """A stored ``build_log_ratio_table`` result and the calibration from log ratio to probability."""

    log_ratios: DataFrame
    calibration: Calibration


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> ToxicityModel:
    """Fit a model on the ``documents`` that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` ids per class are sampled by hash. All n-grams are counted in 80% of
    their texts, and the other 20% are held out to calibrate the scores. Texts are deduplicated,
    null labels are ignored, and a text with conflicting labels is treated as toxic. If either
    class has no training text, the model scores every text zero.
    """
    examples_df = _sample_training_examples(documents, labels, max_examples)
    train_df = examples_df.where("NOT is_held_back")
    holdout_df = examples_df.where("is_held_back")
    log_ratios_df = build_log_ratio_table(train_df.select("toxic", _lowercase_text()))
    if train_df.select("toxic").distinct().count() < 2:
        return ToxicityModel(log_ratios_df, Calibration(0.0, -np.inf))
    # Drop nulls on the driver: a Spark filter would compute the ratio twice, in two Python workers per task.
    holdout_rows = compute_mean_log_ratios(
        holdout_df, log_ratios_df, key="toxic"
    ).collect()
    pairs = [(ratio, label) for label, ratio in holdout_rows if ratio is not None]
    ratios, true_labels = np.array(sorted(_CALIBRATION_ANCHORS + pairs)).T
    return ToxicityModel(
        log_ratios_df, fit_calibration(np.arcsinh(ratios / TOXIC_SHARE), true_labels)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, mean per-word ``log_ratio`` and toxicity probability ``score``.

    The score depends only on ``text``, which is never truncated. A text that is null or has no
    words gets a null ratio and scores zero. Rows with a null or duplicate id are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    slope, intercept = model.calibration
    log_odds = slope * F.asinh(F.col("log_ratio") / TOXIC_SHARE) + intercept
    score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    return compute_mean_log_ratios(documents, model.log_ratios).withColumn(
        "score", score
    )


def compute_mean_log_ratios(
    documents: DataFrame,
    log_ratios_df: DataFrame,
    key: str = "doc_id",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``key`` and mean per-word ``log_ratio``, given a ``build_log_ratio_table`` result.

    A table of up to ``max_broadcast_rows`` rows is broadcast. For a larger one, each slab (batch)
    of texts fetches the rows it needs with a join, which gives the same result.
    """
    lowercased_df = documents.select(key, _lowercase_text())
    if log_ratios_df.count() > max_broadcast_rows:
        return _compute_means_by_join(lowercased_df, log_ratios_df, key)
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(
        tuple(LogRatios.of(log_ratios_df.toArrow()))
    )

    @F.arrow_udf("double")
    def mean_log_ratio(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return _compute_text_means(texts, LogRatios(*broadcast_ratios.value))

    return lowercased_df.select(key, mean_log_ratio("text").alias("log_ratio"))


def _lowercase_text() -> Column:
    return F.lower(text_or_empty()).alias("text")


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels_df = materialize(
        aggregate(labels, ["doc_id"], toxic="max(int(toxic))"), "verdicts"
    )
    sampled_df = union_by_name(
        hash_sample(doc_labels_df.where(f"toxic = {label}"), max_examples, "doc_id")
        for label in (0, 1)
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    deduplicated_df = aggregate(
        texts_df.join(F.broadcast(sampled_df), "doc_id"), ["text"], toxic="max(toxic)"
    )
    is_holdout = f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0"
    return materialize(
        derive_columns(deduplicated_df, is_held_back=is_holdout), "toxicity-examples"
    )


def _compute_text_means(texts: pa.Array, ratios: LogRatios) -> pa.Array:
    means = []
    for words, text_starts in tokenize_words(texts):
        toxic_term = np.log(TOXIC_SHARE) + ratios.of_words(words.dictionary)
        mixture_ratios = np.logaddexp(np.log1p(-TOXIC_SHARE), toxic_term)[
            words.indices.to_numpy()
        ]
        means += [
            values.mean() if len(values) else None
            for values in np.split(mixture_ratios, text_starts[1:-1])
        ]
    return pa.array(means, pa.float64())


def _compute_means_by_join(
    lowercased_df: DataFrame, log_ratios_df: DataFrame, key: str
) -> DataFrame:
    slabs_df = assign_slabs(lowercased_df.selectExpr(key, "binary(text) AS bytes"))

    def extract_lookup_keys(slab: pa.Table) -> pa.Table:
        word_batches = tokenize_words(slab["bytes"].combine_chunks())
        ngrams = np.concatenate(
            [extract_ngrams(words.dictionary).distinct for words, _ in word_batches]
        )
        keys = pd.unique(np.append(ngrams, get_ngram_contexts(ngrams)))
        return pa.table({"slab": pa.repeat(slab["slab"][0], len(keys)), "key": keys})

    def score_slab(slab: pa.Table, ratio_rows: pa.Table) -> pa.Table:
        ratios = _compute_text_means(
            slab["bytes"].combine_chunks(), LogRatios.of(ratio_rows)
        )
        return slab.select([key]).append_column("log_ratio", ratios)

    keys_df = slabs_df.groupBy("slab").applyInArrow(
        extract_lookup_keys, "slab long, key long"
    )
    matched_df = join_lookup(keys_df, log_ratios_df, ["key"], "inner", SaltSpec("slab"))
    schema = derive_columns(slabs_df.select(key), log_ratio="double(NULL)").schema
    return (
        slabs_df.groupBy("slab")
        .cogroup(matched_df.groupBy("slab"))
        .applyInArrow(score_slab, schema)
    )
