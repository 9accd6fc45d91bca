"""Common friends and Jaccard similarity between friend lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import grid_join, pairs_within, salted_join
from linemill.operators.ordered import add_window_sums
from linemill.scratch import checkpoint

# Prevents floating-point error from tightening a bound that is exactly an integer.
TOLERANCE = 1e-6


def common_friends(links: DataFrame) -> DataFrame:
    """Return each pair ``person_a < person_b`` with a friend in common, and their comma-separated common ``friends``.

    The output is inherently quadratic in the number of people who list the same friend. Pair generation for a
    high-degree friend is distributed across many tasks.
    """
    return (
        pairs_within(links, "friend", "person")
        .groupBy("person_a", "person_b")
        .agg(
            F.count("*").alias("n_common"),
            F.array_join(F.sort_array(F.collect_list("friend")), ",").alias("friends"),
        )
    )


def find_similar_friend_lists(
    links: DataFrame, min_jaccard: float = 0.5, min_friends: int = 3
) -> DataFrame:
    """Return all pairs ``person_a < person_b`` whose lists have a ``jaccard`` similarity of at least ``min_jaccard``.

    Uses prefix filtering: with each list sorted by ascending friend frequency, two similar lists must share a friend
    in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    Only the prefixes are joined. There are no false negatives, and a friend who appears in every list generates no
    candidates, whereas MinHash would put a fraction of all those lists into one bucket.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    in_degrees = links.groupBy("friend").agg(F.count("*").alias("popularity"))
    entries = add_window_sums(
        checkpoint(salted_join(links, in_degrees, ["friend"])),
        keys=["person"],
        order=["popularity", "friend"],
        running={"place": F.lit(1)},
        totals={"size": F.lit(1)},
    )
    entries = checkpoint(
        entries.filter((F.col("size") >= min_friends) & (F.col("popularity") > 1))
    )
    candidates = checkpoint(_candidate_pairs(entries, min_jaccard))

    shorter_lists, longer_lists = (
        entries.select(F.col("person").alias(side), "friend")
        for side in ("shorter", "longer")
    )
    n_common = F.count("*")
    return (
        grid_join(candidates, shorter_lists, ["shorter"])
        .join(longer_lists, ["longer", "friend"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(
            (
                n_common / (F.col("shorter_size") + F.col("longer_size") - n_common)
            ).alias("jaccard")
        )
        .filter(F.col("jaccard") >= min_jaccard)
        .select(
            F.least("shorter", "longer").alias("person_a"),
            F.greatest("shorter", "longer").alias("person_b"),
            "jaccard",
        )
    )


def _candidate_pairs(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the pairs that can still reach the required overlap after prefix and positional filtering."""
    overlap_ratio = min_jaccard / (1 + min_jaccard)

    def select_prefix(side: str, min_overlap: Column) -> DataFrame:
        remaining = F.col("size") - F.col("place") + 1
        return entries.filter(remaining >= min_overlap - TOLERANCE).select(
            "friend",
            F.col("person").alias(side),
            F.col("size").alias(f"{side}_size"),
            remaining.alias(f"{side}_remaining"),
        )

    shorter_prefixes = select_prefix("shorter", F.col("size") * 2 * overlap_ratio)
    longer_prefixes = select_prefix("longer", F.col("size") * min_jaccard)
    required_overlap = (F.col("shorter_size") + F.col("longer_size")) * overlap_ratio
    return (
        grid_join(shorter_prefixes, longer_prefixes, ["friend"])
        .filter(F.struct("shorter_size", "shorter") < F.struct("longer_size", "longer"))
        .filter(
            F.least("shorter_remaining", "longer_remaining")
            >= required_overlap - TOLERANCE
        )
        .select("shorter", "longer", "shorter_size", "longer_size")
        .distinct()
    )
