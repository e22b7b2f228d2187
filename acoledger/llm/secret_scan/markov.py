"""Character-level Markov models of random strings and ordinary identifiers.

Each model predicts a character from the previous two, as an equal mix of character trigrams and
character-class trigrams (upper- or lowercase vowel or consonant, digit, separator). Character
classes generalize to unseen words, which are still pronounceable and switch case or switch to
digits far less often than keys do.

A string's evidence score is the maximum log-likelihood ratio over its substrings, so a readable
name or path around a key does not dilute its score.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.llm.expressions import find_all_matches, text_or_empty
from acoledger.llm.sampling import hash_sample
from acoledger.operators.frames import aggregate
from acoledger.sources.scratch import materialize

# Pads the start of a string and replaces any character not used in keys or identifiers.
_BOUNDARY_CHAR = " "
_VOWELS = "aeiouy"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"
_CHAR_CLASSES = (
    _BOUNDARY_CHAR,
    _VOWELS,
    _CONSONANTS,
    _VOWELS.upper(),
    _CONSONANTS.upper(),
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES)), [len(char_class) for char_class in _CHAR_CLASSES]
)
_BYTE_TO_SYMBOL = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])
KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

_CHAR_CLASS_WEIGHT = 0.5
# Probability mass spread uniformly over the alphabet, which bounds the score of one character.
_NOISE_PROBABILITY = 0.01


def _encode_symbols(text: str) -> np.ndarray:
    return _BYTE_TO_SYMBOL[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


@dataclass(frozen=True)
class SecretModel:
    """Trigram model: ``log_ratios[a, b, c]`` is log(P_random(c | a, b) / P_ordinary(c | a, b))."""

    log_ratios: np.ndarray

    def steps(self, value: str) -> np.ndarray:
        """Return the log-likelihood ratio of each character."""
        symbols = _encode_symbols(2 * _BOUNDARY_CHAR + value)
        return self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]]

    def evidence(self, values: Sequence[str]) -> np.ndarray:
        """Return each string's maximum substring log-likelihood ratio, floored at zero."""
        if not values:
            return np.zeros(0)
        lengths = np.fromiter(map(len, values), np.int64, len(values)) + 2
        starts = np.cumsum(lengths) - lengths
        char_scores = self.steps(2 * _BOUNDARY_CHAR + (2 * _BOUNDARY_CHAR).join(values))
        # Start each string at a new running minimum so that no substring spans two strings.
        char_scores[starts[1:]] = -np.add.reduceat(np.maximum(char_scores, 0), starts)[
            :-1
        ]
        prefix_sums = np.cumsum(char_scores)
        return np.maximum.reduceat(
            prefix_sums - np.minimum.accumulate(prefix_sums), starts
        )


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last axis | earlier axes), recursively backing off to shorter contexts."""
    backoff_probs = (
        _smooth_witten_bell(counts.sum(0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_continuations = np.maximum((counts > 0).sum(-1, keepdims=True), 1)
    return (counts + n_continuations * backoff_probs) / (
        counts.sum(-1, keepdims=True) + n_continuations
    )


def transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b) for one label from its trigram ``counts[a, b, c]``."""
    one_hot = np.eye(len(_CHAR_CLASSES))[_SYMBOL_TO_CLASS]
    class_probs = _smooth_witten_bell(
        np.einsum("abc,ax,by,cz->xyz", counts, *[one_hot] * 3, optimize=True)
    )
    class_based_probs = (
        class_probs[np.ix_(*[_SYMBOL_TO_CLASS] * 3)] / one_hot.sum(0)[_SYMBOL_TO_CLASS]
    )
    interpolated = _CHAR_CLASS_WEIGHT * class_based_probs + (
        1 - _CHAR_CLASS_WEIGHT
    ) * _smooth_witten_bell(counts)
    return (1 - _NOISE_PROBABILITY) * interpolated + _NOISE_PROBABILITY / len(_ALPHABET)


def fit_secret_model(samples_df: DataFrame, max_samples: int = 200_000) -> SecretModel:
    """Fit a model on the strings in ``value``, labelled by the boolean ``is_secret``.

    Uses at most ``max_samples`` distinct samples, selected by hash, and ignores null values and
    labels. The count array has a fixed size: one cell per label and trigram.
    """
    labelled_df = (
        samples_df.filter("is_secret IS NOT NULL")
        .select("value", "is_secret")
        .distinct()
    )
    sampled_df = hash_sample(
        materialize(labelled_df, "secret-samples"), max_samples, "value"
    )
    runs = F.explode(find_all_matches(text_or_empty("value"), f"{KEY_CHAR_PATTERN}+"))
    padded = F.concat(F.lit(2 * _BOUNDARY_CHAR), "run")
    trigrams_df = sampled_df.select("is_secret", runs.alias("run")).select(
        "is_secret",
        F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1)).alias("trigram"),
    )
    trigram_counts = aggregate(
        trigrams_df, ["int(is_secret) AS label", "trigram"], n="count(*)"
    ).toArrow()
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    indices = (
        _encode_symbols("".join(trigram_counts["trigram"].to_pylist())).reshape(-1, 3).T
    )
    counts[trigram_counts["label"].to_numpy(), *indices] = trigram_counts[
        "n"
    ].to_numpy()
    if not (counts[0].any() and counts[1].any()):
        raise ValueError("the samples must hold both secrets and ordinary identifiers")
    ordinary_probs, secret_probs = map(transition_probabilities, counts)
    # Round to multiples of a power of two so sums are exact and scores do not depend on batching.
    log_ratios = np.round(np.log(secret_probs / ordinary_probs) * 1024) / 1024
    log_ratios[..., _ALPHABET.index(_BOUNDARY_CHAR)] = 0
    return SecretModel(log_ratios)
