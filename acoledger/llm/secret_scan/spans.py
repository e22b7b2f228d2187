"""Detect secrets in text by pattern matching and randomness scoring.

Matches of three known formats are always reported, as base spans. Any other long run of key
characters is scored with the Markov models. All processing is row-local, so there is no shuffle.
"""

import math
import re
from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from acoledger.llm.expressions import text_or_empty
from acoledger.llm.secret_scan.markov import KEY_CHAR_PATTERN, SecretModel

# Maps each kind to a regex that captures the secret value, and that value's minimum length.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f][0-9a-f]{15,})", 16),
}
BASE_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*BASE_KINDS, "random")
REDACTION_MARKER = "[SECRET]"

_TEXT_BATCH_SIZE = 500
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
        "evidence": pa.float64(),
    }
)


class Span(NamedTuple):
    """A detected secret. An assignment starts at its name, and its value at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    evidence: float


class Scanner(NamedTuple):
    """A secret model and its detection thresholds.

    A run of at least ``min_length`` key characters is classified as random if its likelihood ratio
    is at least its length divided by ``false_alarms``. By Ville's inequality, the false positive
    rate on strings drawn from the ordinary-identifier model is at most ``false_alarms``.
    """

    model: SecretModel
    min_length: int = 16
    false_alarms: float = 1e-4

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's spans, sorted by start offset and then in ``KINDS`` order."""
        spans_by_text = [[] for _ in texts]
        run_pattern = f"({KEY_CHAR_PATTERN}{{{self.min_length},}}={{0,2}})"
        for kind, (pattern, min_value_length) in {
            **_SECRET_PATTERNS,
            "random": (run_pattern, 0),
        }.items():
            find_matches = re.compile(pattern).finditer
            matches = [
                (text_spans, match)
                for text_spans, text in zip(spans_by_text, texts)
                for match in find_matches(text)
            ]
            values = [match[1] for _, match in matches]
            lengths = np.array(list(map(len, values)))
            scores = self.model.evidence(values)
            is_random = scores >= np.log(lengths) - math.log(self.false_alarms)
            is_secret = lengths >= min_value_length if kind in BASE_KINDS else is_random
            for (text_spans, match), score in compress(
                zip(matches, scores.tolist()), is_secret
            ):
                text_spans.append(Span(kind, *match.span(), match.start(1), score))
        return [list(_drop_covered_spans(text_spans)) for text_spans in spans_by_text]


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans in start order, skipping ``random`` spans contained in a base span."""
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in BASE_KINDS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact_text(text: str, spans: list[Span]) -> str | None:
    parts, max_end = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= max_end:
            parts += [text[max_end:start], REDACTION_MARKER]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]]) if spans else None


def _build_scan_column(
    documents: DataFrame,
    scanner: Scanner,
    result_fn: Callable[[str, list[Span]], object],
    result_type: pa.DataType,
) -> Column:
    """Build a column that applies ``result_fn`` to each row's text and detected spans."""
    broadcast_log_ratios = documents.sparkSession.sparkContext.broadcast(
        scanner.model.log_ratios
    )
    thresholds = scanner[1:]

    @F.arrow_udf(from_arrow_type(result_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_scanner = Scanner(SecretModel(broadcast_log_ratios.value), *thresholds)
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                texts = batch.slice(start, _TEXT_BATCH_SIZE).to_pylist()
                yield pa.array(
                    list(map(result_fn, texts, local_scanner.spans(texts))), result_type
                )

    return scan(F.make_valid_utf8(text_or_empty()))


def find_secrets(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``Span`` structs.

    Offsets are in code points and the end is exclusive. Spans of different kinds may overlap,
    but a ``random`` span is never contained in a base span. Every span includes the model's
    ``evidence`` score for its value, which can distinguish placeholders from real keys.

    Null or empty text has no spans. Texts and secrets of any length are scanned in full, in
    linear time. Rows with null or duplicate ids are preserved, other columns are ignored, and
    empty input returns an empty result.
    """
    spans = _build_scan_column(
        documents, scanner, lambda _, spans: spans, pa.list_(_SPAN_TYPE)
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects with ``[SECRET]``.

    Assignments keep their name, and overlapping secrets are merged into one marker. All rows and
    columns are preserved, and text without secrets, including null, is unchanged.
    """
    redacted = _build_scan_column(documents, scanner, _redact_text, pa.string())
    return documents.withColumn("text", F.coalesce(redacted, "text"))
