"""Finding short benchmark items inside long documents, with built-in functions only.

The measure is containment: the share of an item's distinct word shingles that a document holds. Jaccard similarity
would fade with the document's length, and one MinHash setting cannot suit items of all sizes. So, as in LSH Ensemble
(Zhu et al., 2016), the items are partitioned by size, and the search is tuned to each partition's upper bound.

1. An item's signature is a bottom-k MinHash, its k lowest shingle hashes, with k set by its partition.
2. A document's sketch is its shingle hashes up to the highest signature value of the partitions that it is long
   enough to hold. The share of a signature that is found in the sketch estimates the containment.
3. The pairs whose estimate is high enough are verified against all shingles of both texts.

Since k exceeds the number of shingles that a contained item can lack, the search misses no pair.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_divide
from linemill.llm.corpus import document_key, join_on_key, text_or_empty
from linemill.llm.sieve import bloom_filter_join
from linemill.operators.joins import hint_hash_join
from linemill.scratch import checkpoint

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A signature is long enough that a contained item matches this often, so one stock phrase makes no candidate.
MIN_MATCHES = 3
# A shingle of more items than this is part of their template, and enters a signature only if no other is left.
MAX_ITEMS_PER_SHINGLE = 16


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_shingles, containment)`` for each item that a document contains.

    ``items`` is ``(item_id, text)``. Words are runs of letters and digits in lower case, so punctuation and layout
    do not hide an item. A text that is null or shorter than one shingle contains nothing and is found nowhere,
    since so few words prove no leak. A containment equal to ``min_containment`` counts. Rows that repeat an id and
    its text are reported once, null ids are reported as null, further columns are ignored, and an empty table on
    either side gives no rows.
    """
    matches = _find_verified_matches(docs, items, min_containment, shingle_words)
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return matches.select(
        "key.doc_id", "item.item_id", "n_shared", "n_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """All rows and columns of ``docs`` except the rows in which ``find_contamination`` finds an item."""
    contaminated = checkpoint(
        _find_verified_matches(docs, items, min_containment, shingle_words)
        .select("key")
        .distinct()
    )
    return join_on_key(docs, contaminated, "left_anti")


def signature_length(partition: int, min_containment: Fraction) -> int:
    """The k for a partition, whose items have at most ``2 ** partition`` shingles."""
    return math.floor((1 - min_containment) * 2**partition) + MIN_MATCHES


def _find_verified_matches(
    docs: DataFrame, items: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """``(key, item, n_shingles, n_shared)`` for the verified pairs."""
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError(
            "min_containment must be above 0 and at most 1, and a shingle needs a word"
        )
    docs = docs.select("doc_id", "text")
    index = checkpoint(
        _index_items(items, Fraction(str(min_containment)), shingle_words)
    )
    candidates = checkpoint(
        _find_candidates(docs, index.filter("in_signature"), shingle_words)
    )

    suspects = join_on_key(docs, candidates.select("key"), "left_semi")
    held = _hash_shingles(suspects, document_key(suspects), shingle_words).select(
        "key", "shingle"
    )
    wanted = candidates.join(
        hint_hash_join(index.select("item", "shingle", "n_shingles", "n_required")),
        "item",
    )
    # Looking the shingles up first keeps all the rest of a long suspect out of the shuffle.
    of_items = index.select(F.col("shingle").alias("value"))
    held = bloom_filter_join(
        held, F.col("shingle"), of_items, "value", "left_semi"
    ).distinct()
    shared = wanted.join(held, ["key", "shingle"]).groupBy(
        "key", "item", "n_shingles", "n_required"
    )
    return shared.agg(F.count("*").alias("n_shared")).filter(
        F.col("n_shared") >= F.col("n_required")
    )


def _index_items(
    items: DataFrame, min_containment: Fraction, shingle_words: int
) -> DataFrame:
    """One row per item and distinct shingle, with the item's size partition and what a match takes.

    A containing document holds ``n_required`` of the ``n_shingles``, and so at least ``n_matches`` of those that
    are ``in_signature``.
    """
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    shingles = (
        _hash_shingles(items, item, shingle_words)
        .select(F.col("key").alias("item"), "shingle")
        .distinct()
    )
    templates = (
        shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") > MAX_ITEMS_PER_SHINGLE)
    )
    of_item = Window.partitionBy("item")
    ranked = shingles.join(templates, "shingle", "left").select(
        "item",
        "shingle",
        F.count("*").over(of_item).alias("n_shingles"),
        F.row_number()
        .over(of_item.orderBy(F.asc_nulls_first("count"), "shingle"))
        .alias("rank"),
    )
    size = F.col("n_shingles")
    partition = F.length(F.bin(size - 1))
    k = F.least(
        F.array(
            *[F.lit(signature_length(number, min_containment)) for number in range(32)]
        )[partition],
        size,
    )
    numerator, denominator = min_containment.as_integer_ratio()
    n_required = integer_divide(size * numerator + (denominator - 1), denominator)
    return ranked.withColumns(
        {
            "partition": partition,
            "n_required": n_required,
            "n_matches": k - (size - n_required),
            "in_signature": F.col("rank") <= k,
        }
    )


def _find_candidates(
    docs: DataFrame, signatures: DataFrame, shingle_words: int
) -> DataFrame:
    """The candidates ``(key, item)``. Hashes that match no signature are set aside before the shuffle."""
    partitions = (
        signatures.groupBy("partition")
        .agg(F.min("n_required"), F.max("shingle"))
        .collect()
    )
    ceilings = [
        F.when(F.col("n_positions") >= least, F.lit(highest))
        for _, least, highest in partitions
    ]
    nothing = F.lit(None).cast("bigint")
    sketches = _hash_shingles(docs, document_key(docs), shingle_words).filter(
        F.col("shingle") <= F.greatest(nothing, nothing, *ceilings)
    )
    values = signatures.select(F.col("shingle").alias("value"), "item", "n_matches")
    return (
        bloom_filter_join(sketches, F.col("shingle"), values, "value")
        .groupBy("key", "item", "n_matches")
        .agg(F.count_distinct("shingle").alias("n_found"))
        .filter(F.col("n_found") >= F.col("n_matches"))
        .select("key", "item")
    )


def _hash_shingles(texts: DataFrame, key: Column, shingle_words: int) -> DataFrame:
    """``(key, n_positions, shingle)``: the 64-bit hash of the shingle at each position of each whole text."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    n_positions = F.greatest(F.size("words") - (shingle_words - 1), F.lit(0))
    names = [f"word_{offset}" for offset in range(shingle_words)]
    shifted = [
        F.slice("words", offset + 1, n_positions).alias(name)
        for offset, name in enumerate(names)
    ]
    return (
        texts.select(key.alias("key"), words.alias("words"))
        .withColumn("n_positions", n_positions)
        .select("key", "n_positions", F.inline(F.arrays_zip(*shifted)))
        .select("key", "n_positions", F.xxhash64(*names).alias("shingle"))
    )
