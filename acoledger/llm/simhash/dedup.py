"""Group near-duplicate documents and deduplicate them to one document per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoledger.llm.simhash.fingerprints import fingerprint
from acoledger.llm.simhash.gray_index import find_hamming_edges
from acoledger.operators.frames import aggregate, project
from acoledger.operators.graph import connected_components
from acoledger.operators.joins import SaltSpec, join_lookup, join_null_safe
from acoledger.operators.ranking import first_per_group
from acoledger.sources.scratch import materialize


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated before indexing, so a large group of exact copies costs the same as one document.

    Null texts and texts without words have fingerprint zero and are matched normally. Each input
    row produces one output row. Rows with a null id are matched too, and ``component_id`` is null
    only if every member's id is null. Other columns are ignored; empty input gives an empty result.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    labelled_df = _label_components(fingerprints_df, max_distance)
    members_df = join_null_safe(
        fingerprints_df, labelled_df.select("fingerprint", "component"), ["fingerprint"]
    )
    grouped_df = join_lookup(
        members_df,
        _summarize_components(labelled_df),
        ["component"],
        salt=SaltSpec("doc_id, text_hash"),
    )
    return project(
        grouped_df,
        "doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last and ties are broken by content, so
    the result is deterministic. Texts are shuffled once, and each input partition sends only one
    copy of a duplicated row.
    """
    components_df = _summarize_components(
        _label_components(_compute_fingerprints(documents, shingle_words), max_distance)
    )
    # A non-null join key lets a plain equi-join reuse the window's partitioning and sort order.
    representatives_df = project(
        components_df, key="concat_ws(':', keeper.doc_id, keeper.text_hash)"
    )
    keyed_df = project(
        documents, key="concat_ws(':', doc_id, xxhash64(text))", document="struct(*)"
    )
    deduplicated_df = first_per_group(keyed_df, ["key"], ["xxhash64(string(document))"])
    return deduplicated_df.join(representatives_df.hint("merge"), "key").select(
        "document.*"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints_df = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints_df, "fingerprints")


def _label_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's ``component``, ``copies`` and first row (``keeper``)."""
    distinct_df = aggregate(
        fingerprints_df,
        ["fingerprint"],
        keeper="min(struct(doc_id IS NULL AS is_unnamed, doc_id, text_hash))",
        copies="count(*)",
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    return project(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ),
        "fingerprint",
        "keeper",
        "copies",
        component="coalesce(component, fingerprint)",
    )


def _summarize_components(labelled_df: DataFrame) -> DataFrame:
    """Return each component's size and representative row (``keeper``)."""
    return aggregate(
        labelled_df, ["component"], keeper="min(keeper)", component_size="sum(copies)"
    )
