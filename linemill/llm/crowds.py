"""Exact near-duplicate clustering for oversized buckets, avoiding an all-pairs comparison.

A bucket becomes oversized for one of two reasons, and each can be handled without losing recall.

*Many texts share a passage but are otherwise different.* With shingles ordered from rare to common, two similar texts
must share a shingle in both prefixes (the prefix and positional filters of Xiao et al., "Efficient similarity joins
for near duplicate detection", 2008). A text with enough unique shingles has only those in its prefix, and is pruned.

*Many texts are near duplicates of each other.* Clustering needs only a spanning set of edges. Each text is compared
with one center text, and texts already in the same cluster are never compared again.

All remaining candidate pairs are then verified, so no edge between two clusters is missed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.numbers import integer_divide
from linemill.llm.links import cluster_links, verified_links
from linemill.operators.joins import hint_hash_join, grid_join
from linemill.scratch import release_spools, spool

# Switch to verifying all remaining pairs once there are at most this many per prefix index entry.
MAX_PAIRS_PER_ENTRY = 2


def cluster_oversized_buckets(
    bags_df: DataFrame, known_edges_df: DataFrame, threshold: float
) -> DataFrame:
    """Return materialized ``(node, label)`` clusters from the known edges and all similar pairs in ``bags_df``."""
    entries_df = _build_prefix_index(bags_df, Fraction(str(threshold)))
    max_pairs = MAX_PAIRS_PER_ENTRY * entries_df.count()
    clusters_df = cluster_links(known_edges_df)
    while True:
        previous_df = entries_df
        entries_df = _find_cross_cluster_entries(entries_df, clusters_df)
        release_spools(previous_df)
        n_pairs = _estimate_pair_count(entries_df)
        if n_pairs <= max_pairs:
            break
        edges_df = verified_links(
            _generate_center_pairs(entries_df), bags_df, threshold
        )
        if edges_df.isEmpty():
            break
        clusters_df = _merge_clusters(clusters_df, edges_df)
    if n_pairs:
        clusters_df = _merge_clusters(
            clusters_df,
            verified_links(
                _generate_cross_cluster_pairs(entries_df), bags_df, threshold
            ),
        )
    release_spools(entries_df)
    return clusters_df


def _merge_clusters(clusters_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge clusters connected by the new edges. Both inputs are released and must not be reused."""
    merged_df = cluster_links(
        clusters_df.filter(F.col("node") != F.col("label")).union(edges_df)
    )
    release_spools(clusters_df, edges_df)
    return merged_df


def _build_prefix_index(bags_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a materialized ``(shingle, node, weight, reach)`` index of each text's prefix shingles.

    A prefix shingle is one that could be the first shared with a similar text. In that case the overlap is bounded
    by the suffix starting at that shingle. ``weight`` is the bag size, and ``reach`` is the maximum ``weight`` the
    other text can have while still meeting the threshold.
    """
    shingles_df = bags_df.select(
        "node",
        F.size("bag").cast("bigint").alias("weight"),
        F.explode("bag").alias("shingle"),
    )
    shared_shingles_df = spool(
        shingles_df.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("bigint")
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_other_weight = integer_divide(
        F.col("n_from_here") * (numerator + denominator), numerator
    ) - F.col("weight")
    entries_df = spool(
        shingles_df.join(hint_hash_join(shared_shingles_df), "shingle")
        .withColumn("n_from_here", suffix_length)
        .filter(F.col("n_from_here") * denominator >= F.col("weight") * numerator)
        .select("shingle", "node", "weight", max_other_weight.alias("reach"))
    )
    release_spools(shared_shingles_df)
    return entries_df


def _find_cross_cluster_entries(
    entries_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Materialize the index entries that could still connect two clusters.

    Each entry gets its cluster ``label`` and its shingle's statistics, including ``n_entries``, ``leader`` (the
    cluster with the most entries) and ``centre`` (that cluster's entry with the smallest fraction of rarer shingles).
    """
    entries_df = entries_df.select("shingle", "node", "weight", "reach").join(
        hint_hash_join(clusters_df), "node", "left"
    )
    entries_df = entries_df.withColumn("label", F.coalesce("label", "node"))
    scored_entry = F.struct(
        (F.col("reach") / F.col("weight")).alias("centrality"),
        "node",
        "weight",
        "reach",
    )
    cluster_stats_df = entries_df.groupBy("shingle", "label").agg(
        F.count("*").alias("n_entries"),
        F.min("weight").alias("weight"),
        F.max("reach").alias("reach"),
        F.max(scored_entry).alias("centre"),
    )
    shingle_stats_df = cluster_stats_df.groupBy("shingle").agg(
        F.count("*").alias("n_classes"),
        F.sum("n_entries").alias("n_entries"),
        F.struct(F.min("weight").alias("weight"), F.max("reach").alias("reach")).alias(
            "best_case"
        ),
        F.max(F.struct("n_entries", "centre", F.col("label").alias("leader"))).alias(
            "largest"
        ),
    )
    summary_df = shingle_stats_df.filter(F.col("n_classes") > 1)
    summary_df = spool(
        summary_df.select(
            "shingle", "n_entries", "best_case", "largest.leader", "largest.centre"
        )
    )
    cross_cluster_df = spool(
        entries_df.join(hint_hash_join(summary_df), "shingle").filter(
            _passes_weight_filter(F.col("best_case"))
        )
    )
    release_spools(summary_df)
    return cross_cluster_df


def _filter_minority_entries(cross_cluster_df: DataFrame) -> DataFrame:
    return cross_cluster_df.filter(F.col("label") != F.col("leader"))


def _estimate_pair_count(cross_cluster_df: DataFrame) -> int:
    """Return an upper bound on the number of joined rows ``_generate_cross_cluster_pairs`` would process."""
    return (
        _filter_minority_entries(cross_cluster_df)
        .agg(F.sum(F.col("n_entries").cast("double")))
        .first()[0]
        or 0
    )


def _generate_center_pairs(cross_cluster_df: DataFrame) -> DataFrame:
    """Pair each text with at most one center: that of its most frequent shingle that passes the weight filter."""
    candidates_df = _filter_minority_entries(cross_cluster_df).filter(
        _passes_weight_filter(F.col("centre"))
    )
    return candidates_df.groupBy("node").agg(
        F.max(F.struct("n_entries", "centre"))["centre"]["node"].alias("other")
    )


def _generate_cross_cluster_pairs(cross_cluster_df: DataFrame) -> DataFrame:
    """Return all cross-cluster pairs that pass the filters. Each has at least one node outside the largest cluster."""
    minority_df = _filter_minority_entries(cross_cluster_df).select(
        "shingle", "node", "label", "weight", "reach"
    )
    partners_df = cross_cluster_df.select(
        "shingle", F.struct("node", "label", "weight", "reach").alias("partner")
    )
    partner = F.col("partner")
    pairs_df = grid_join(minority_df, partners_df, ["shingle"]).filter(
        (F.col("label") != partner["label"]) & _passes_weight_filter(partner)
    )
    endpoints = (F.col("node"), partner["node"])
    return pairs_df.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
    ).distinct()


def _passes_weight_filter(partner: Column) -> Column:
    return (partner["weight"] <= F.col("reach")) & (F.col("weight") <= partner["reach"])
