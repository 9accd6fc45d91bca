"""Verify candidate pairs by exact Jaccard similarity and cluster the resulting links into connected components."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.graph.components import component_roots
from linemill.operators.joins import HotKeys
from linemill.scratch import release_spools, spool


def verified_links(
    pairs_df: DataFrame, bags_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose bags have a Jaccard similarity of at least ``threshold``.

    ``bags_df`` has columns ``(node, bag)``. The result is materialized. The comparison uses integer arithmetic, so
    pairs exactly at the threshold are included.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    pairs_df = spool(pairs_df)
    bags_df = bags_df.select("node", "bag")
    hot_keys = HotKeys.of(
        pairs_df.select(F.explode(F.array("node", "other")).alias("node")), ["node"]
    )
    swapped_df = (
        hot_keys.join(pairs_df, bags_df)
        .select("other", "node", "bag")
        .toDF("node", "other", "other_bag")
    )
    bag_pairs_df = hot_keys.join(swapped_df, bags_df)
    intersection_size = F.size(F.array_intersect("bag", "other_bag")).cast("bigint")
    total_size = F.size("bag").cast("bigint") + F.size("other_bag")
    links_df = spool(
        bag_pairs_df.filter(
            intersection_size * (numerator + denominator) >= total_size * numerator
        ).select("node", "other")
    )
    release_spools(pairs_df)
    return links_df


def cluster_links(links_df: DataFrame) -> DataFrame:
    """Return materialized ``(node, label)`` rows for all linked nodes, where ``label`` is the component's root node."""
    return spool(
        component_roots(links_df.toDF("person", "friend")).toDF("node", "label")
    )
