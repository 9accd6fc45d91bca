"""Pipeline from raw documents to training batches: filter, deduplicate, decontaminate, redact and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and
``sf_dir`` is the directory of the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return
the ``documents`` schema; extra columns in ``docs`` are dropped. Nulls in the other columns pass through, texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.command import run_as_command
from linemill.llm.corpus import DOCUMENT_COLUMNS, load_corpus_table
from linemill.llm.decontamination import drop_contaminated
from linemill.llm.near_duplicates import drop_near_duplicates
from linemill.llm.packing import pack_sequences
from linemill.llm.quality_model import score_quality, train_quality_model
from linemill.llm.queries import quality_labels
from linemill.llm.secret_scan import redact_secrets
from linemill.llm.tokens import Tokenizer
from linemill.scratch import release_spools, spool, track_spools


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The model is trained on the ``documents`` table, which the labels refer to. Null text is scored as empty text,
    duplicate rows get the same prediction, and the threshold is inclusive. If there are no labels, all rows are kept.
    """
    model = train_quality_model(
        load_corpus_table(spark, sf_dir, "documents"), quality_labels(spark, sf_dir)
    )
    return (
        score_quality(docs.select(DOCUMENT_COLUMNS), model)
        .filter(F.col("predicted") == 1)
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, null ids sort last, and null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), load_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for those rows. Other rows are kept unchanged."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens a batch and slot. A null or empty text becomes a single end-of-text token."""
    return pack_sequences(docs, Tokenizer.load())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("secret_scan", redact_credentials),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage for the next stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with track_spools() as scratch_tables:
            result = stage(spark, docs, sf_dir)
        previous_docs, docs = docs, spool(result)
        release_spools(previous_docs, *scratch_tables)
    return docs


if __name__ == "__main__":
    run_as_command({"run": run})
