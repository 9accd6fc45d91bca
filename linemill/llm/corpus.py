"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column
from linemill.llm.sieve import bloom_filter_join

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
N_FOLDS = 5


def load_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table from ``tables_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which must not be trained on. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(True)
    )


def document_key(docs_df: DataFrame) -> Column:
    """Build a fixed-width join key that, unlike ``doc_id`` alone, also works for null or duplicate ids."""
    return F.struct(
        docs_df["doc_id"].alias("doc_id"),
        F.xxhash64(docs_df["text"]).alias("text_hash"),
    )


def join_on_key(
    docs_df: DataFrame, keyed_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a materialized, fixed-width table whose ``key`` column holds ``document_key`` values."""
    return bloom_filter_join(docs_df, document_key(docs_df), keyed_df, "key", how)
