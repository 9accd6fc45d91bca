"""Shortest path lengths (degrees of separation) in the friend graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.graph.links import degrees
from linemill.operators.joins import prepare_repeated_join, salted_join
from linemill.scratch import checkpoint, release_spools, spool

# Breadth-first search on a social graph converges in fewer passes than this, unless the graph has long chains.
PASSES_BEFORE_SHORTCUTS = 16


def find_max_in_degree_vertex(links: DataFrame) -> str | None:
    """Return the vertex with the highest in-degree, breaking ties by smallest name, or None if there are no edges."""
    top_row = links.groupBy("friend").count().orderBy(F.desc("count"), "friend").first()
    return top_row.friend if top_row else None


def shortest_path_lengths(
    links: DataFrame, target: str | None, plain_passes: int = PASSES_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return each vertex with ``hops``, the length of its shortest path to ``target``, or null if there is no path.

    A breadth-first search expands from the target by one edge per pass. If it has not converged after ``plain_passes``,
    the remaining chains are replaced with shortcut edges, so their length no longer determines the number of passes.
    """
    is_target = F.col("person").eqNullSafe(target)
    distances = degrees(links).select(
        "person", F.when(is_target, 0).alias("hops"), is_target.alias("improved")
    )
    distances, converged = _propagate_distances(
        checkpoint(distances), links.withColumn("length", F.lit(1)), plain_passes
    )
    if not converged:
        unvisited = distances.filter(F.col("hops").isNull()).select("person")
        shortcuts = _build_shortcut_edges(
            checkpoint(salted_join(links, unvisited, ["person"]))
        )
        distances, _ = _propagate_distances(distances, shortcuts, max_passes=None)
    return distances.drop("improved")


def _propagate_distances(
    distances: DataFrame, edges: DataFrame, max_passes: int | None
) -> tuple[DataFrame, bool]:
    """Relax ``(person, friend, length)`` edges backwards. Return the distances and whether they converged."""
    with prepare_repeated_join(edges, ["friend"]) as join_edges:
        for _ in count() if max_passes is None else range(max_passes):
            frontier = distances.filter("improved").select(
                F.col("person").alias("friend"), "hops"
            )
            candidates = join_edges(frontier).select(
                "person", (F.col("hops") + F.col("length")).alias("offer")
            )
            min_hops = F.least(F.min("hops"), F.min("offer"))
            distances = checkpoint(
                distances.unionByName(candidates, allowMissingColumns=True)
                .groupBy("person")
                .agg(
                    min_hops.alias("hops"),
                    (~min_hops.eqNullSafe(F.min("hops"))).alias("improved"),
                )
            )
            if distances.filter("improved").isEmpty():
                return distances, True
    return distances, False


def _build_shortcut_edges(links: DataFrame) -> DataFrame:
    """Build shortcuts by pointer jumping, extending each edge while it has exactly one non-backtracking successor.

    A walk has ``(person, friend)`` as its first edge and ``(last_but_one, last)`` as its last edge.
    Each pass doubles its length by appending the walk that starts with that last edge.
    """
    is_open = F.col("open")
    walks = spool(_init_walks(links))
    n_open = walks.filter(is_open).count()
    prev_n_open = None
    # Each pass closes at least one walk while any finite walk is open. The rest are stuck in cycles and are dropped.
    while n_open and n_open != prev_n_open:
        continuations = walks.select(
            F.col("person").alias("last_but_one"),
            F.col("friend").alias("last"),
            F.struct("last_but_one", "last", "length", "open").alias("sequel"),
        )
        extended_walks = salted_join(
            walks.filter(is_open), continuations, ["last_but_one", "last"]
        ).select(
            "person",
            "friend",
            "sequel.last_but_one",
            "sequel.last",
            (F.col("length") + F.col("sequel.length") - 1).alias("length"),
            "sequel.open",
        )
        prev_walks = walks
        walks = spool(
            walks.filter(~is_open).unionByName(extended_walks).hint("rebalance")
        )
        release_spools(prev_walks)
        n_open, prev_n_open = walks.filter(is_open).count(), n_open
    shortcuts = checkpoint(
        walks.filter(~is_open).select("person", F.col("last").alias("friend"), "length")
    )
    release_spools(walks)
    return shortcuts


def _init_walks(links: DataFrame) -> DataFrame:
    """Extend each edge by its unique non-backtracking successor, or mark it closed if it has none or several."""
    # For a vertex with out-degree at most two, min and max give the full adjacency list.
    low_degree_vertices = (
        links.groupBy("person")
        .agg(
            F.array_distinct(F.array(F.min("friend"), F.max("friend"))).alias("ways"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") <= 2)
        .select(F.col("person").alias("friend"), "ways")
    )
    successors = F.array_except("ways", F.array("person"))
    next_vertex = F.when(F.array_size(successors) == 1, F.get(successors, 0))
    can_extend = next_vertex.isNotNull()
    return salted_join(links, low_degree_vertices, ["friend"], "left").select(
        "person",
        "friend",
        F.when(can_extend, F.col("friend"))
        .otherwise(F.col("person"))
        .alias("last_but_one"),
        F.coalesce(next_vertex, "friend").alias("last"),
        F.when(can_extend, 2).otherwise(1).alias("length"),
        can_extend.alias("open"),
    )
