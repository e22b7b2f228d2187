"""Jobs that run the corpus operators on a directory of tables with production settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoledger.llm.filter_audit import audit_filters, get_standard_filters
from acoledger.llm.infilling import fill_in_middle, restore
from acoledger.llm.mixing import (
    Mix,
    assign_cyclic_weights,
    compute_document_stats,
    solve_mix,
)
from acoledger.llm.neighbours.search import find_nearest_neighbours
from acoledger.llm.pages.extraction import extract_main_text
from acoledger.llm.pii.candidates import BASE_PII_KINDS
from acoledger.llm.pii.examples import generate_synthetic_examples
from acoledger.llm.pii.redaction import find_pii, fit_pii_model
from acoledger.llm.quality import fit_log_ratios, score_quality
from acoledger.llm.repeats.removal import remove_duplicate_substrings
from acoledger.llm.secret_scan import spans as secret_spans
from acoledger.llm.secret_scan.markov import fit_secret_model
from acoledger.llm.secret_scan.samples import build_labelled_samples
from acoledger.llm.simhash.dedup import find_near_duplicate_groups
from acoledger.llm.tokens import bpe
from acoledger.llm.tokens.counting import count_tokens
from acoledger.llm.tokens.libraries import resolve_vocabulary_path
from acoledger.llm.toxicity import fit_toxicity, score_toxicity
from acoledger.operators.frames import derive_columns, project

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_trusted_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def solve_production_mix(document_stats: DataFrame) -> Mix:
    """Solve the mix for 1.5x the corpus word count, with at most two copies of any document."""
    return solve_mix(
        document_stats,
        assign_cyclic_weights(document_stats, SOURCE_WEIGHTS),
        budget=1.5,
        max_copies=2,
    )


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and the decoded bytes."""
    ranks = bpe.read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    return project(
        bpe.decode(bpe.encode(documents, ranks), ranks),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(packed, 256)",
        decoded_sha256="sha2(decoded, 256)",
        ids="ids",
    )


def _build_span_report(
    detected: DataFrame, base_kinds: Sequence[str], is_base: str
) -> DataFrame:
    """Report each row's span counts, a digest of its base spans, and all spans as a string.

    ``is_base`` is a SQL predicate on a span ``s`` that identifies the base spans.
    """

    def build_serialize_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def build_count_sql(condition: str) -> str:
        return f"bigint(size(filter(spans, s -> {condition})))"

    base_spans = f"filter(spans, s -> {is_base})"
    return project(
        detected,
        "doc_id",
        **{
            f"n_{kind}": build_count_sql(f"{is_base} AND s.kind = '{kind}'")
            for kind in base_kinds
        },
        base_sha256=f"sha2({build_serialize_sql(base_spans)}, 256)",
        spans=build_serialize_sql("spans"),
        n_added=build_count_sql(f"NOT {is_base}"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 1,024-token context window."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, resolve_vocabulary_path("byte_bpe_50k.json"))
    return derive_columns(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return derive_columns(extract_main_text(pages), n_chars="bigint(length(text))")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return project(groups, "doc_id", hex_fingerprint, "component_id", "component_size")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The per-kind counts and digest cover base spans only."""
    documents = read_table(spark, data_dir, "documents")
    detected = find_pii(documents, fit_pii_model(generate_synthetic_examples(spark)))
    return _build_span_report(detected, BASE_PII_KINDS, is_base="s.is_base")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to the training mix, and its source's target."""
    document_stats = compute_document_stats(read_table(spark, data_dir, "documents"))
    allocations = derive_columns(
        solve_production_mix(document_stats).allot(document_stats),
        taken="copies * size",
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_log_ratios(documents, get_trusted_document_ids(spark, data_dir))
    )
    return scored.select(
        *(name for name in scored.columns if name != "log_ratio"), "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings found in earlier documents."""
    return project(
        remove_duplicate_substrings(
            read_table(spark, data_dir, "documents"), window=50
        ),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    scores = score_toxicity(documents, fit_toxicity(documents, train_labels))
    predictions = derive_columns(
        scores, held_out=IS_HELD_OUT, predicted="int(score >= 0.5)"
    )
    return predictions.select("doc_id", "held_out", "score", "predicted", "log_ratio")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded bytes."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for passwords, keys and random strings. Per-kind counts cover base spans."""
    documents = read_table(spark, data_dir, "documents")
    scanner = secret_spans.Scanner(fit_secret_model(build_labelled_samples(documents)))
    detected = secret_spans.find_secrets(documents, scanner)
    return _build_span_report(
        detected, secret_spans.BASE_KINDS, is_base="s.kind != 'random'"
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle layout, with output and restored text digests."""
    infilled = fill_in_middle(read_table(spark, data_dir, "documents"))
    output = F.col("output")
    digest_inputs = {
        "output_sha256": output,
        "restored_sha256": restore(output, F.col("form")),
    }
    hashed = infilled.withColumns(
        {name: F.sha2(text, 256) for name, text in digest_inputs.items()}
    )
    return hashed.drop("output")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what five filters remove at each step of all 120 permutations."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    loss_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    return audit_filters(
        documents, get_standard_filters(), "lang", labels, loss_conditions
    )


JOBS = {
    job.__name__: job
    for job in (
        token_counts,
        page_main_text,
        simhash_groups,
        pii_spans,
        source_mix,
        quality_rules,
        repeated_passages,
        toxicity_scores,
        embedding_neighbours,
        bpe_round_trip,
        secret_scan,
        infilled_documents,
        filter_interactions,
    )
}
