"""PII detection and redaction using gradient-boosted trees.

Base spans, which are identified by format alone, are always selected. Every other candidate is
scored on format and context features by gradient-boosted trees compiled into one SQL expression,
and is selected if its calibrated probability meets the threshold for its kind. Detection and
redaction are row-level operations, so they require no shuffle.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acoledger.llm.boosting import Tree, fit_trees, predict_log_odds, build_log_odds_sql
from acoledger.llm.calibration import Calibration, fit_calibration
from acoledger.llm.expressions import let, prefix_scan, text_or_empty
from acoledger.llm.pii.candidates import PII_KINDS, with_candidates
from acoledger.operators.frames import derive_columns, project

_KIND_NAMES = f"array({', '.join(map(repr, PII_KINDS))})"
_CALIBRATION_FOLDS = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


class PiiModel(NamedTuple):
    """Boosted trees, their calibration, and the redaction probability threshold per PII kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame, min_precision: float = 0.97, max_candidates: int = 50_000
) -> PiiModel:
    """Fit a model on ``text`` labelled with ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates are sampled by hash. The trees are trained on the
    candidates from three quarters of the texts. The holdout set is used to calibrate the scores
    and to select each kind's threshold: the lowest value from 0.5 up that meets ``min_precision``.
    """
    examples_with_candidates = with_candidates(
        examples.select(text_or_empty().alias("text"), "spans")
    )
    candidates = project(
        examples_with_candidates, "text", "spans", c="explode_outer(candidates)"
    )
    labelled = project(
        candidates.filter("NOT c.is_base"),
        "c.features",
        is_true=f"""exists(spans, s -> s.kind = {_KIND_NAMES}[c.kind]
                                      AND s.start = c.start AND s.end = c.end) <=> true""",
        is_held_back=f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0",
        kind="c.kind",
        draw="xxhash64(text, c)",
    )
    rows = labelled.orderBy("draw").limit(max_candidates).collect()
    if len({(row.is_true, row.is_held_back) for row in rows}) < 4:
        raise ValueError(
            "too few true and false candidates to fit and calibrate a model"
        )
    features, labels, is_holdout, kinds, _ = map(np.array, zip(*rows))
    trees = fit_trees(features[~is_holdout], labels[~is_holdout], n_trees=40, depth=4)
    scores, labels, kinds = (
        predict_log_odds(trees, features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_calibration(scores, labels)
    probabilities = calibration.probability(scores)

    def select_threshold(kind: int) -> float:
        for threshold in np.arange(0.5, 1, 0.01):
            selected_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if selected_labels.sum() >= min_precision * len(selected_labels):
                break
        return float(threshold)

    return PiiModel(
        trees,
        calibration,
        {name: select_threshold(i) for i, name in enumerate(PII_KINDS)},
    )


def _with_spans(texts: DataFrame, model: PiiModel) -> DataFrame:
    """Add the ``spans`` selected in ``text``, sorted by start and then by descending length.

    Each span's ``reached`` field is the maximum end offset of the preceding spans.
    """
    slope, intercept = model.calibration
    log_odds_sql = (
        f"{slope!r}D * {build_log_odds_sql(model.trees, 'c.features')} + {intercept!r}D"
    )
    thresholds_sql = ", ".join(f"{model.thresholds[kind]!r}D" for kind in PII_KINDS)
    meets_threshold = (
        f"1 / (1 + exp(-({log_odds_sql}))) >= array({thresholds_sql})[c.kind]"
    )
    selected = derive_columns(
        with_candidates(texts),
        spans=f"""sort_array(transform(
            filter(candidates, c -> c.is_base OR {meets_threshold}),
            c -> struct(c.start AS start, c.start - c.end AS shortness, NOT c.is_base AS is_added,
                        c.kind AS kind, c.end AS end)))""",
    )

    def with_previous_max_end(spans: Column) -> Column:
        return let(
            F.array_prepend(prefix_scan(spans["end"], F.greatest), 0),
            lambda max_ends: F.transform(
                spans, lambda span, i: span.withField("reached", max_ends[i])
            ),
        )

    return selected.withColumn("spans", let(F.col("spans"), with_previous_max_end))


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``).

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. They may overlap, but a span added by the model is never nested in another.

    Null or empty text has no spans. Text is scanned in full regardless of length, and a secret of
    any length is a single span. Rows with a null or duplicate id each produce their own output
    row, other columns are ignored, and empty input produces empty output.
    """
    detected = _with_spans(
        documents.select("doc_id", text_or_empty().alias("text")), model
    )
    sorted_spans_sql = """sort_array(transform(filter(spans, s -> NOT s.is_added OR s.end > s.reached),
        s -> struct(s.start AS start, s.kind AS kind, s.end AS end, s.is_added AS is_added)))"""
    return project(
        detected,
        "doc_id",
        spans=f"""transform({sorted_spans_sql}, s -> struct({_KIND_NAMES}[s.kind] AS kind,
            s.start AS start, s.end AS end, NOT s.is_added AS is_base))""",
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``.

    Nested spans get no placeholder of their own. All rows and columns are preserved, and null
    text stays null. If there is an ``n_chars`` column, it is recomputed for redacted rows.
    """
    nested_documents = documents.select(
        F.struct("*").alias("document"), text_or_empty().alias("text")
    )
    detected = project(
        _with_spans(nested_documents, model),
        "document",
        outer="filter(spans, s -> s.end > s.reached)",
    )
    text = F.col("document.text")
    outer_spans = F.col("outer")

    def replace_spans(utf32_bytes: Column) -> Column:
        """Build the redacted text. UTF-32 is fixed-width, so slicing needs no scan from the start."""

        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_redacted_segment(span: Column) -> Column:
            placeholders = F.lit([f"[{kind.upper()}]" for kind in PII_KINDS])
            return F.concat(
                slice_text(span["reached"], span["start"]), placeholders[span["kind"]]
            )

        trailing_text = slice_text(F.array_max(outer_spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(outer_spans, build_redacted_segment), ""),
            trailing_text,
        )

    def update_document(new_text: Column) -> Column:
        document = F.col("document").withField("text", new_text)
        if "n_chars" not in documents.columns:
            return document
        length = F.length(new_text).cast(documents.schema["n_chars"].dataType)
        return document.withField("n_chars", length)

    redacted = let(let(F.encode(text, "UTF-32"), replace_spans), update_document)
    output_document = F.when(F.size(outer_spans) > 0, redacted).otherwise(
        F.col("document")
    )
    return detected.select(output_document.alias("document")).select("document.*")
