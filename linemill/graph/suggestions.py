"""Friend-of-friend recommendations.

Expanding every two-hop path through a friend is quadratic in that friend's degree. To avoid this, some of each
person's friends are treated as *shared* (``spared``): the one with the longest friend list, and any hubs. People with
the same shared friends form a *group* (``circle``), and those friend lists are aggregated once per group. Candidates
reached through other friends are joined to the group's aggregate; of the rest, only the highest ranked can reach
anyone's top k.

That join needs extra shuffles, so people who would gain little have no shared friends and no group. All their paths
are shuffled once, by person. The choice of shared friends affects performance only, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike
from linemill.functions.numbers import integer_divide
from linemill.graph.links import degrees
from linemill.operators.joins import fits_broadcast, grid_join, lookup_join, salted_join
from linemill.operators.ordered import descending_key, add_row_numbers
from linemill.operators.ranking import join_top_ranked, top_per_group
from linemill.scratch import checkpoint
from linemill.session import (
    hot_key_rows,
    choose_partition_count,
    get_shuffle_partitions,
)

PAIR_COLUMNS = ["person", "candidate"]
SCORE_COLUMNS = ["n_via", "closeness"]
# Fixed-point scale for closeness. Integer sums do not depend on the order of aggregation.
CLOSENESS_SCALE = 10**9
# A pair in a group is shuffled for the aggregation, the join and the ranking. Ungrouped pairs need only one shuffle.
SHARED_GROUP_SHUFFLES = 3


def suggest_friends(links: DataFrame, k: int = 5) -> DataFrame:
    """Return each person's top ``k`` unlinked candidates, ranked by how many friends list them (``n_via``)."""
    paths = TwoSteps.of(links, k, measures=["n_via"])
    pairs = paths.contenders(
        paths.reach, [descending_key("n_via"), "candidate"], k, also=paths.linked
    )
    top_k = top_per_group(
        exclude_existing_links(pairs, links),
        ["person"],
        [F.desc("n_via"), "candidate"],
        k,
    )
    return top_k.select("person", "position", "candidate", "n_via")


def exclude_existing_links(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Drop pairs whose ``candidate`` is the ``person`` or is already on their friend list.

    No shuffle is needed if ``pairs`` already flags existing links in an ``is_linked`` column.
    """
    pairs = pairs.filter(F.col("person") != F.col("candidate"))
    if "is_linked" in pairs.columns:
        return pairs.filter(~F.col("is_linked").eqNullSafe(True))
    return pairs.join(
        links.select("person", F.col("friend").alias("candidate")),
        PAIR_COLUMNS,
        "left_anti",
    )


@dataclass(frozen=True)
class TwoSteps:
    """A compact representation of all two-hop paths from a person through a friend to a candidate.

    The ``SCORE_COLUMNS`` of a pair are ``n_via``, the number of connecting friends, and ``closeness``, the sum of
    their inverse out-degrees. ``expanded`` has one row per path through a non-shared friend. ``members`` is
    ``(person, circle, size, n_paths)``, and ``reach`` holds the scores per ``(circle, candidate)``. ``linked`` holds
    the existing links as pairs, flagged ``is_linked``. The group id ``circle`` is null without shared friends.
    """

    expanded: DataFrame
    members: DataFrame
    reach: DataFrame
    linked: DataFrame
    measures: Sequence[str]

    @classmethod
    def of(
        cls,
        links: DataFrame,
        k: int = 5,
        measures: Sequence[str] = tuple(SCORE_COLUMNS),
    ) -> "TwoSteps":
        """Build the two-hop paths of ``links``.

        A hub is a person with more paths through them than the graph has links. The number of hubs is below twice
        the square root of the link count, which bounds the array sizes.
        ``k``, the number of candidates wanted per person, is only used to decide who is assigned to a group.
        ``measures`` is the subset of ``SCORE_COLUMNS`` to aggregate.
        """
        hub_threshold = max(links.count(), hot_key_rows(links.sparkSession))
        is_hub = (
            F.col("n_friends").cast("double") * F.col("n_listed_by") > hub_threshold
        )
        stats = degrees(links).filter(F.col("n_friends") > 0)
        stats = checkpoint(
            stats.select(
                F.col("person").alias("via"), "n_friends", is_hub.alias("is_hub")
            )
        )
        edges = checkpoint(
            lookup_join(
                links.select("person", F.col("friend").alias("via")),
                stats,
                ["via"],
                "left",
            )
        )
        members = checkpoint(
            _assign_group_ids(checkpoint(_select_shared_friends(edges, k)))
        )
        groups = members.filter(_has_group()).select("person", "circle", "spared")
        is_shared = _has_group() & F.array_contains("spared", F.col("via"))
        hops = lookup_join(edges, groups, ["person"], "left")
        hops = checkpoint(
            hops.select(
                "person", "circle", "via", "n_friends", is_shared.alias("is_spared")
            )
        )

        shared = checkpoint(
            hops.filter("is_spared").select("circle", "via", "n_friends").distinct()
        )
        return cls(
            _expand_two_hop_paths(
                hops.filter("not is_spared").drop("is_spared"), links
            ),
            members.drop("spared"),
            checkpoint(
                _expand_two_hop_paths(shared, links)
                .groupBy("circle", "candidate")
                .agg(*_sums(measures))
            ),
            hops.select(
                "person",
                "circle",
                F.col("via").alias("candidate"),
                F.lit(True).alias("is_linked"),
            ),
            measures,
        )

    def evidence(self, also: DataFrame) -> DataFrame:
        """Return total scores for the expanded pairs and the pairs in ``also``, keeping the latter's extra columns.

        The ``spared`` struct holds the part of each score contributed by shared friends. All pairs of an ungrouped
        person are in one partition, so a downstream top-k can prune them before it shuffles.
        """
        extra_aggs = [
            F.max(name).alias(name)
            for name in also.columns
            if name not in [*PAIR_COLUMNS, "circle"]
        ]
        aggs = [*_sums(self.measures), *extra_aggs]
        paths = self.expanded.unionByName(
            self._with_circle(also), allowMissingColumns=True
        )
        by_person = paths.filter(~_has_group()).repartition(self._width(), "person")
        ungrouped = by_person.groupBy(*PAIR_COLUMNS).agg(*aggs)

        grouped = checkpoint(
            paths.filter(_has_group()).groupBy(*PAIR_COLUMNS, "circle").agg(*aggs)
        )
        shared_scores = self.reach.select(
            "circle", "candidate", F.struct(*self.measures).alias("spared")
        )
        totals = {
            name: F.col(name) + F.coalesce(f"spared.{name}", F.lit(0))
            for name in self.measures
        }
        grouped = (
            salted_join(grouped, shared_scores, ["circle", "candidate"], "left")
            .withColumns(totals)
            .drop("circle")
        )
        return grouped.unionByName(ungrouped, allowMissingColumns=True)

    def contenders(
        self,
        group_scores: DataFrame,
        order: Sequence[ColumnLike],
        k: int,
        also: DataFrame | None = None,
    ) -> DataFrame:
        """Return scores for a superset of each person's top ``k`` unlinked candidates, and for the pairs in ``also``.

        ``group_scores`` is ``reach`` plus any columns that ``order`` needs. The ordering must be monotonic: a higher
        score must never lower a candidate's rank.
        """
        ranked = checkpoint(
            add_row_numbers(group_scores, ["circle"], order).select(
                "circle", "candidate", "position"
            )
        )
        # Of the entries ranked above a candidate, only the person and their own friends can be filtered out later.
        rank_limits = self.members.filter(_has_group()).withColumn(
            "depth", F.col("size") + 1 + k
        )
        top_pairs = join_top_ranked(rank_limits, ranked, ["circle"], "depth").select(
            *PAIR_COLUMNS, "circle"
        )
        if also is None:
            return self.evidence(top_pairs)
        return self.evidence(
            top_pairs.unionByName(self._with_circle(also), allowMissingColumns=True)
        )

    def _with_circle(self, pairs: DataFrame) -> DataFrame:
        if "circle" in pairs.columns:
            return pairs
        groups = self.members.filter(_has_group()).select("person", "circle")
        return checkpoint(lookup_join(pairs, groups, ["person"], "left"))

    def _width(self) -> int:
        """Return the partition count for ungrouped paths, doubled because each task both aggregates and ranks."""
        spark = self.members.sparkSession
        n_rows = (
            self.members.filter(~_has_group())
            .agg(F.sum(F.col("n_paths") + F.col("size")))
            .first()[0]
        )
        return 2 * max(
            choose_partition_count(spark, n_rows or 0), get_shuffle_partitions(spark)
        )


def _select_shared_friends(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(person, spared, size, n_paths)``, where ``spared`` is null unless sharing shuffles fewer rows.

    A person with too many paths for one task is always grouped, since grouped pairs are also partitioned by candidate.
    """
    top_friend = F.max(F.struct("n_friends", "via", "is_hub"))
    shared = F.array_union(
        F.collect_list(F.when(F.col("is_hub"), F.col("via"))),
        F.array(top_friend["via"]),
    )
    n_non_hub_paths = F.sum(F.when(~F.col("is_hub"), F.col("n_friends")).otherwise(0))
    members = edges.groupBy("person").agg(
        F.sort_array(shared).alias("spared"),
        F.count("*").alias("size"),
        F.coalesce(F.sum("n_friends"), F.lit(0)).alias("n_paths"),
        (
            n_non_hub_paths
            - F.when(~top_friend["is_hub"], top_friend["n_friends"]).otherwise(0)
        ).alias("n_unspared"),
    )
    size, n_paths = F.col("size"), F.col("n_paths")
    reduces_shuffle = n_paths > SHARED_GROUP_SHUFFLES * (
        F.col("n_unspared") + size + 1 + k
    )
    is_hot_key = n_paths + size > hot_key_rows(edges.sparkSession)
    return members.withColumn(
        "spared", F.when(reduces_shuffle | is_hot_key, F.col("spared"))
    ).drop("n_unspared")


def _assign_group_ids(members: DataFrame) -> DataFrame:
    """Add a ``circle`` id per distinct set of shared friends. It is numeric because every member's path carries it."""
    groups = (
        members.select("spared")
        .dropna()
        .distinct()
        .withColumn("circle", F.monotonically_increasing_id())
    )
    return lookup_join(members, checkpoint(groups), ["spared"], "left")


def _expand_two_hop_paths(first_hops: DataFrame, links: DataFrame) -> DataFrame:
    """Join each first hop to every ``candidate`` that its ``via`` lists, adding the scores of that single path."""
    second_hops = links.select(
        F.col("person").alias("via"), F.col("friend").alias("candidate")
    )
    # There are usually few shared friends, so a broadcast semi-join avoids shuffling the other friend lists.
    if fits_broadcast(join_keys := first_hops.select("via")):
        second_hops = second_hops.join(F.broadcast(join_keys), "via", "left_semi")
    closeness = integer_divide(F.lit(CLOSENESS_SCALE), F.col("n_friends"))
    paths = grid_join(first_hops, second_hops, ["via"]).withColumns(
        {"n_via": F.lit(1).cast("bigint"), "closeness": closeness}
    )
    return paths.drop("via", "n_friends")


def _has_group() -> Column:
    return F.col("circle").isNotNull()


def _sums(measures: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
