"""Hash-based licence detection: normalize each text, hash it, and join on the digest with a licence catalogue.

Normalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers, copyright lines and
equivalent spellings are ignored. Everything else must match exactly, so a licence with an added or missing word does
not match the original. The whole document is looked up, as is each whole paragraph and line, which finds notices
embedded in other text. Only built-in Spark functions are used.
"""

from functools import reduce
from itertools import chain
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.columns import let
from linemill.llm.corpus import document_key
from linemill.llm.license_texts import CATEGORIES, default_license_texts
from linemill.operators.joins import hint_hash_join
from linemill.operators.validation import add_columns_without_pushdown
from linemill.scratch import checkpoint

# Maps equivalent spellings to their canonical form. "Version" is optional, so it is dropped.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "v": "",
    "version": "",
    "whilst": "while",
    "wilful": "willful",
}
# Matches a copyright line, including leading comment markers and an optional "all rights reserved" on the next line.
COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\r\n©(]*+(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\) *+[0-9]{4}).*+"
    r"(?:\R[^\p{L}\p{N}\r\n]*+all rights reserved)?"
)
LIST_MARKER_PATTERN = r"(?m)^[^\p{L}\p{N}\r\n]*+(?:[0-9]{1,2}|[a-z])[.)][ \t]"
# Matches words and numbers, skipping a trailing ".0".
TOKEN_PATTERN = r"\p{L}++|&|(?!(?<=[0-9]\.)0(?![0-9]))\p{N}++"
# Every default catalogue text contains one of these substrings, whichever equivalent spelling is used.
LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "permi",
    "released",
    "distributed",
    "available",
)


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the ``(license, category, text)`` catalogue from ``license_texts``. Add rows to detect more licences."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*default_license_texts()))),
            ["license", "category", "text"],
        )
    )


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, normalize spellings and concatenate the tokens, so "non-commercial" matches "noncommercial"."""
    spelling_map = F.create_map(*map(F.lit, chain(*EQUIVALENT_WORDS.items())))
    stripped = F.regexp_replace(
        F.regexp_replace(F.lower(text), COPYRIGHT_LINE_PATTERN, ""),
        LIST_MARKER_PATTERN,
        "",
    )
    words = F.regexp_extract_all(stripped, F.lit(TOKEN_PATTERN), 0)
    normalized_words = F.transform(
        words,
        lambda word: F.when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(
            word
        ),
    )
    return F.array_join(normalized_words, "")


def find_licenses(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, license, category, scope)`` for each licence matching a document, paragraph or line.

    ``scope`` is the largest of ``document``, ``paragraph`` and ``line`` that matched. If the whole document matches a
    licence, other licences matching only its parts are not reported. See ``scan_licenses`` for edge cases.
    """
    return _match_catalogue(docs_df, catalogue_df).select(
        "key.doc_id", "license", "category", "scope"
    )


def scan_licenses(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Add ``licenses``, the sorted licence ids found in each document, and their most restrictive ``category``.

    ``catalogue_df`` has columns ``(license, category, text)`` and defaults to ``default_catalogue``. A category not
    in ``CATEGORIES`` ranks as the most restrictive, and a text shared by several licences matches all of them. Null,
    empty and unmatched texts get an empty array and the category ``unknown``. Duplicate rows and null ids are
    preserved.
    """
    category_rank = F.nullif(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    )
    strictest_category = F.max(
        F.struct(F.coalesce(category_rank, F.lit(len(CATEGORIES) + 1)), "category")
    )["category"]
    matches = _match_catalogue(docs_df, catalogue_df).groupBy("key")
    matches = matches.agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        strictest_category.alias("category"),
    )
    return (
        docs_df.select(
            document_key(docs_df).alias("key"),
            F.struct("*").dropFields("licenses", "category").alias("row"),
        )
        .join(checkpoint(matches), "key", "left")
        .select(
            "row.*",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
        )
    )


def _match_catalogue(docs_df: DataFrame, catalogue_df: DataFrame | None) -> DataFrame:
    """Return ``(key, license, category, scope)`` matches. The join is on digests, and only matches are shuffled."""
    catalogue_df = (
        default_catalogue(docs_df.sparkSession)
        if catalogue_df is None
        else catalogue_df
    )
    digests_df = catalogue_df.select(
        "license",
        "category",
        _digest("text"),
        _has_license_keyword("text").alias("has_cue"),
    )
    digests_df = checkpoint(digests_df.dropna(subset=["license", "digest"]).distinct())
    # The keyword prefilter is only safe if every catalogue text contains a keyword.
    prefilter = (
        _has_license_keyword("text")
        if digests_df.filter("not has_cue").isEmpty()
        else F.lit(True)
    )

    def label_segments(scope_rank: int, scope: str, texts: Column) -> Column:
        scope_cols = F.lit(scope_rank).alias("size"), F.lit(scope).alias("scope")
        return F.transform(
            texts, lambda text: F.struct(*scope_cols, text.alias("text"))
        )

    full_text = F.array("text")
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*+\n")
    lines = F.split("text", r"[\r\n]++")
    distinct_segments = F.concat(
        label_segments(3, "document", full_text),
        label_segments(2, "paragraph", F.array_except(paragraphs, full_text)),
        label_segments(1, "line", F.array_except(lines, paragraphs)),
    )
    candidates_df = docs_df.filter(prefilter).select(
        document_key(docs_df).alias("key"), "text"
    )
    segments_df = candidates_df.select("key", F.inline(distinct_segments)).filter(
        prefilter
    )
    is_document_match = F.col("scope") == "document"
    return (
        add_columns_without_pushdown(segments_df, _digest("text"))
        .join(hint_hash_join(digests_df.drop("has_cue")), "digest")
        .groupBy("key", "license", "category")
        .agg(F.max_by("scope", "size").alias("scope"))
        .withColumn(
            "is_one_license",
            F.bool_or(is_document_match).over(Window.partitionBy("key")),
        )
        .filter(is_document_match | ~F.col("is_one_license"))
    )


def _digest(text: str) -> Column:
    """Return the SHA-256 of the normalized text, or null if the normalized text is empty."""
    return let(
        normalize_license_text(F.col(text)),
        lambda normalized: F.when(normalized != "", F.sha2(normalized, 256)),
    ).alias("digest")


def _has_license_keyword(text: str) -> Column:
    return let(
        F.lower(text),
        lambda lowered: reduce(
            or_, [lowered.contains(keyword) for keyword in LICENSE_KEYWORDS]
        ),
    )
