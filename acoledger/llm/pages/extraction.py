"""Main-text extraction with boosted trees over DOM nodes and hierarchical decoding.

The model predicts the log odds that each node's subtree contains main text. Classifying nodes
independently could keep a paragraph inside a dropped comment section. Instead, each page is
decoded jointly to the most likely set of nodes that includes every selected node's ancestors.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.llm.boosting import Tree, fit_trees, predict_log_odds
from acoledger.llm.expressions import text_or_empty
from acoledger.llm.pages.dom import DomForest
from acoledger.llm.pages.features import compute_node_features
from acoledger.llm.pages.layouts import synthetic_page

_NODES_PER_BATCH = 30_000
_DEFAULT_TRAINING_PAGES = 1200


def fit_extractor(
    examples: Iterable[tuple[str, str]], max_pages: int = 5_000
) -> list[Tree]:
    """Fit a model on up to ``max_pages`` (HTML, main text) pairs, with one text block per line."""
    forest, is_main = DomForest(), []
    for html, main_text in islice(examples, max_pages):
        forest.add_page(html)
        main_blocks = set(main_text.split("\n")) - {""}
        is_main += [text in main_blocks for text in forest.texts[len(is_main) :]]
    prefix_counts = np.append(0, np.cumsum(is_main))
    contains_main = prefix_counts[forest.ends] > prefix_counts[:-1]
    return fit_trees(compute_node_features(forest), contains_main, n_trees=50, depth=5)


@cache
def default_extractor() -> list[Tree]:
    """Return a model fitted on synthetic layouts, for corpora without labelled pages."""
    return fit_extractor(map(synthetic_page, range(_DEFAULT_TRAINING_PAGES)))


def decode(parents: Sequence[int], scores: Sequence[float]) -> list[bool]:
    """Return a mask of the highest-scoring node set that includes each selected node's parent.

    Parents must precede their children. A root is its own parent and is always selected.
    """
    subtree_scores = list(scores)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    selected = []
    for node, parent in enumerate(parents):
        selected.append(parent == node or selected[parent] and subtree_scores[node] > 0)
    return selected


def predict_main_texts(pages: Iterable[str], model: Sequence[Tree]) -> list[str]:
    """Return the main text of each HTML page."""

    def predict_batch(forest: DomForest) -> list[str]:
        selected = decode(
            forest.parents,
            predict_log_odds(model, compute_node_features(forest)).tolist(),
        )
        blocks = [
            text if is_selected else ""
            for text, is_selected in zip(forest.texts, selected)
        ]
        return [
            "\n".join(filter(None, blocks[root : forest.ends[root]]))
            for root in forest.roots
        ]

    texts, forest = [], DomForest()
    for html in pages:
        forest.add_page(html)
        if len(forest.tags) >= _NODES_PER_BATCH:
            texts, forest = texts + predict_batch(forest), DomForest()
    return texts + predict_batch(forest) if forest.roots else texts


def extract_main_text(
    pages: DataFrame, model: Sequence[Tree] | None = None
) -> DataFrame:
    """Replace ``html`` with ``text``: the main content blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. A
    single ``<br>`` counts as whitespace, and two in a row end a block. Hidden elements are dropped.

    Null or empty HTML, or a page without an article, gives an empty string. Malformed markup never
    raises, and pages are parsed in full regardless of length or depth. All rows and other columns
    are preserved, except that an existing ``text`` column is overwritten.
    """
    trees = default_extractor() if model is None else model

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            predict_main_texts((html.as_py() for html in html_batch), trees),
            pa.string(),
        )

    html = F.make_valid_utf8(text_or_empty("html"))
    return pages.withColumn("text", main_text_udf(html)).drop("html")
