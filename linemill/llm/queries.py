"""Predefined queries that run the corpus operators over full tables. Each takes ``(spark, tables)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.corpus import is_held_out, load_corpus_table, text_or_empty
from linemill.llm.decontamination import find_contamination
from linemill.llm.html_text import extract_main_text
from linemill.llm.language import identify_languages, train_language_model
from linemill.llm.licenses import scan_licenses
from linemill.llm.near_duplicates import find_duplicate_clusters
from linemill.llm.packing import pack_sequences
from linemill.llm.quality_model import score_quality, train_quality_model
from linemill.llm.quality_rules import BASE_RULES, apply_rules
from linemill.llm.secret_scan import FIXED_FORMAT_PATTERNS, SECRET_KINDS, scan_secrets
from linemill.llm.sharding import ShardTree, write_shards
from linemill.llm.tokens import Tokenizer
from linemill.scratch import new_scratch_path

N_SHARDS = 24
RECORD_HEADER_BYTES = 8

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, md5(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, version,
        unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS n_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.id, d.version, i.id, i.version, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""


def quality_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the quality labels of the training split as ``(doc_id, label)``."""
    labels = load_corpus_table(spark, tables, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(load_corpus_table(spark, tables, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = load_corpus_table(spark, tables, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and all the rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return apply_rules(load_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = load_corpus_table(spark, tables, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, quality_labels(spark, tables))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_duplicate_clusters(load_corpus_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    docs, items = (
        load_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-format ones.

    Secret values are never included. Fixed-format spans cover the full regex match, so an assignment starts at its
    key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_match_span(span: Column) -> Column:
        rank = F.array_position(F.lit(list(SECRET_KINDS)), span["kind"])
        fields = {
            "start": span["match_start"],
            "rank": rank,
            "end": span["end"],
            "kind": span["kind"],
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def format_spans(spans: Column | str) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_match_span))
        formatted = F.transform(
            sorted_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(load_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_FORMAT_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*FIXED_FORMAT_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        F.array_min("secrets.guess_bits").alias("least_guess_bits"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's licenses and the category of the most restrictive one."""
    scanned = scan_licenses(load_corpus_table(spark, tables, "documents"))
    return scanned.select(
        "doc_id", F.array_join("licenses", ",").alias("licenses"), "category"
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Return the bucket, batch and slot of each document's token sequences."""
    return pack_sequences(
        load_corpus_table(spark, tables, "documents"), Tokenizer.load()
    )


def shard_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to 24 shards and return a manifest, including each row's shard if one more were added."""
    tree = ShardTree.regular(N_SHARDS)
    written = write_shards(
        load_corpus_table(spark, tables, "documents"),
        tree,
        new_scratch_path(spark, "shards"),
    )
    return written.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        tree.grown().place("doc_id")["shard"].alias("grown_shard"),
        "region",
        "rack",
    )
