"""Cluster near-duplicate documents using DartMinHash locality-sensitive hashing (LSH) and exact verification.

Each text is represented as a set of word shingles weighted by frequency. Two texts are linked if their weighted
Jaccard similarity is at least the threshold, and a cluster is a connected component of those links.

1. A single scan computes each document's digest and band hashes. Exact duplicates are merged into one *node*.
2. Nodes that share a band hash form a bucket. Small buckets generate candidate pairs. Oversized buckets, caused by
   large duplicate groups and common passages, are handled by ``crowds``, which finds their links exactly.
3. Only nodes that share a bucket are shingled again, and every candidate pair is verified by exact similarity.
4. The connected components of the verified links are the clusters.
"""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.corpus import document_key, join_on_key
from linemill.llm.crowds import cluster_oversized_buckets
from linemill.llm.darts import DartMinHash
from linemill.llm.hashing import GOLDEN_GAMMA, hash_ngrams, hash_words, mix64
from linemill.llm.links import cluster_links, verified_links
from linemill.llm.tasks import apply_text_udf
from linemill.operators.joins import hint_hash_join, salted_join
from linemill.scratch import release_spools, spool

MAX_PAIRWISE_BUCKET_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** n_bands``. With the
    defaults, this false negative rate is three in a million at the threshold, and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive"
            )

    def shingle_counts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes and their counts. A text shorter than a shingle yields one shingle."""
        return np.unique(
            hash_ngrams(hash_words(words), min(self.shingle_words, len(words))),
            return_counts=True,
        )

    def shingle_bag(self, text: str) -> np.ndarray:
        """Return one hash per shingle occurrence, so the Jaccard similarity of two bags equals the weighted Jaccard."""
        shingles, counts = self.shingle_counts(_tokenize(text))
        occurrence_index = np.arange(counts.sum()) - np.repeat(
            counts.cumsum() - counts, counts
        )
        return (
            np.repeat(shingles, counts)
            + occurrence_index.astype(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)


def find_duplicate_clusters(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every row to a near-duplicate cluster and return ``(doc_id, class_id, class_size, kept)``.

    ``class_id`` is the smallest id in the cluster, and ``kept`` is true only for that document. Texts are lowercased
    and tokenized on ASCII whitespace. Texts shorter than a shingle match only exact duplicates, and all texts with no
    words, including nulls, form one cluster. Rows with the same id and text get the same result. Null ids sort last,
    extra columns are ignored, and empty input returns no rows.
    """
    clusters_df = _assign_clusters(docs_df, config)
    is_canonical = (F.col("key") == F.col("first")).alias("kept")
    return clusters_df.select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        is_canonical,
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the canonical row, with all its columns, of each cluster from ``find_duplicate_clusters``.

    If the canonical document appears in several rows, an arbitrary one is kept.
    """
    members_df = _assign_clusters(docs_df, config).filter(F.col("class_size") > 1)
    members_df = members_df.groupBy(
        "key", (F.col("key") == F.col("first")).alias("kept")
    ).count()
    duplicates_df = spool(members_df.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_df = join_on_key(docs_df, duplicates_df.select("key"), "left_anti")
    repeated_keys_df = duplicates_df.filter("kept").select("key")
    if repeated_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_on_key(docs_df, repeated_keys_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_clusters(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's document ``key`` with its cluster's canonical key (``first``) and size (``class_size``)."""
    docs_df = docs_df.select("doc_id", "text")
    sketches_df = spool(_compute_sketches(docs_df, config))
    nodes_df = spool(_merge_exact_duplicates(sketches_df))
    clusters_df = _cluster_nodes(docs_df, nodes_df, config)

    # Only nodes that are linked or represent several rows need joining back; all other rows are singleton clusters.
    labelled_df = nodes_df.drop("bands").join(
        hint_hash_join(clusters_df), "node", "left"
    )
    duplicate_nodes_df = labelled_df.filter(
        F.col("label").isNotNull() | (F.col("size") > 1)
    )
    duplicate_nodes_df = spool(
        duplicate_nodes_df.withColumn("label", F.coalesce("label", "node"))
    )
    cluster_stats_df = duplicate_nodes_df.groupBy("label").agg(
        F.min("first")["key"].alias("first"), F.sum("size").alias("class_size")
    )
    digest_clusters_df = spool(
        salted_join(
            duplicate_nodes_df.select("label", "digest"), cluster_stats_df, ["label"]
        ).drop("label")
    )
    release_spools(nodes_df, clusters_df, duplicate_nodes_df)
    assigned_df = (
        sketches_df.drop("bands")
        .join(hint_hash_join(digest_clusters_df), "digest", "left")
        .fillna(1, ["class_size"])
    )
    return assigned_df.select(
        "key", F.coalesce("first", "key").alias("first"), "class_size"
    )


def _compute_sketches(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(key, digest, bands)`` for each row: a 128-bit digest of its words and one hash per LSH band."""
    hasher = DartMinHash(config.n_bands * config.band_size)

    def compute_sketch(text: str) -> tuple[bytes, np.ndarray]:
        words = _tokenize(text)
        signature = hasher.signature(*config.shingle_counts(words))
        bands = mix64(signature.reshape(config.n_bands, -1).sum(axis=1))
        return xxhash.xxh3_128_digest(b" ".join(words)), bands.view(np.int64)

    sketch_col = apply_text_udf(
        compute_sketch, "struct<digest: binary, bands: array<bigint>>"
    )
    return docs_df.select(
        document_key(docs_df).alias("key"), sketch_col.alias("sketch")
    ).select("key", "sketch.*")


def _merge_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Return ``(node, digest, bands, first, size)`` per distinct text. Node ids are stable only once materialized."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    distinct_texts_df = sketches_df.groupBy("digest").agg(
        F.first("bands").alias("bands"),
        F.min(sort_key).alias("first"),
        F.count("*").alias("size"),
    )
    return distinct_texts_df.withColumn("node", F.monotonically_increasing_id())


def _cluster_nodes(
    docs_df: DataFrame, nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, label)`` for the linked nodes, with one label per cluster."""
    candidates_df = _find_candidate_nodes(nodes_df)
    keys_df = nodes_df.select(F.col("first.key").alias("key"), "node")
    keys_df = spool(
        keys_df.join(hint_hash_join(candidates_df.drop("small_buckets")), "node")
    )
    bag_col = apply_text_udf(config.shingle_bag, "array<bigint>").alias("bag")
    bags_df = spool(join_on_key(docs_df, keys_df).select("node", "crowded", bag_col))
    n_candidates, n_in_oversized = keys_df.agg(
        F.count("*"), F.count_if("crowded")
    ).first()
    if bags_df.count() > n_candidates:
        raw_bags_df = bags_df
        bags_df = spool(bags_df.dropDuplicates(["node"]))
        release_spools(raw_bags_df)

    links_df = verified_links(
        _generate_small_bucket_pairs(candidates_df), bags_df, config.threshold
    )
    clusters_df = (
        cluster_oversized_buckets(bags_df.filter("crowded"), links_df, config.threshold)
        if n_in_oversized
        else cluster_links(links_df)
    )
    release_spools(candidates_df, keys_df, bags_df, links_df)
    return clusters_df


def _find_candidate_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return materialized ``(node, crowded, small_buckets)`` rows for the nodes that share a bucket.

    ``crowded`` is true if any of the node's buckets is oversized; ``small_buckets`` lists its other shared buckets.
    """
    node_buckets_df = nodes_df.select("node", F.explode("bands").alias("bucket"))
    shared_buckets_df = (
        node_buckets_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    buckets_df = spool(
        shared_buckets_df.select(
            "bucket", (F.col("count") > MAX_PAIRWISE_BUCKET_SIZE).alias("crowded")
        )
    )
    small_buckets = F.collect_list(F.when(~F.col("crowded"), F.col("bucket"))).alias(
        "small_buckets"
    )
    by_node = node_buckets_df.join(hint_hash_join(buckets_df), "bucket").groupBy("node")
    candidates_df = spool(by_node.agg(F.max("crowded").alias("crowded"), small_buckets))
    release_spools(buckets_df)
    return candidates_df


def _generate_small_bucket_pairs(candidates_df: DataFrame) -> DataFrame:
    """Return the distinct ``(node, other)`` pairs that share a small bucket.

    Pairs where both nodes are also in oversized buckets are skipped, because ``crowds`` handles them.
    """
    members = F.collect_list(F.struct("node", "crowded")).alias("members")
    buckets_df = (
        candidates_df.withColumn("bucket", F.explode("small_buckets"))
        .groupBy("bucket")
        .agg(members)
    )
    return (
        buckets_df.select(F.explode("members").alias("one"), "members")
        .select("one", F.explode("members").alias("other"))
        .filter(
            (F.col("one.node") < F.col("other.node"))
            & ~(F.col("one.crowded") & F.col("other.crowded"))
        )
        .select("one.node", F.col("other.node").alias("other"))
        .distinct()
    )


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().split()
