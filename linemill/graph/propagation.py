"""PageRank and label propagation, each run for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.graph.links import degrees, undirected_links
from linemill.operators.joins import prepare_repeated_join, salted_join
from linemill.operators.ordered import descending_key
from linemill.scratch import checkpoint

ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each vertex's PageRank ``score``. Dangling vertices distribute theirs uniformly, so scores sum to 1."""
    # Scores have a mean of 1 during iteration and are only normalized at the end.
    scores = checkpoint(
        degrees(links).select("person", "n_friends", F.lit(1.0).alias("score"))
    )
    n_vertices = scores.count()
    with prepare_repeated_join(links, ["person"]) as join_links:
        for _ in range(iterations):
            outgoing_contribs = scores.select(
                "person", F.try_divide("score", "n_friends").alias("share")
            )
            incoming_contribs = join_links(outgoing_contribs).select(
                F.col("friend").alias("person"), "share"
            )
            dangling_contrib = scores.agg(
                F.avg(F.when(F.col("n_friends") == 0, F.col("score")).otherwise(0.0))
            )
            scores = checkpoint(
                scores.select(
                    "person", "n_friends", dangling_contrib.scalar().alias("share")
                )
                .unionByName(incoming_contribs, allowMissingColumns=True)
                .groupBy("person")
                .agg(
                    F.max("n_friends").alias("n_friends"),
                    (1 - damping + damping * F.sum("share")).alias("score"),
                )
            )
    return scores.select("person", (F.col("score") / n_vertices).alias("score"))


def communities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each vertex's ``community`` and its ``n_members``, using label propagation on the undirected graph.

    Each vertex starts with its own name as its label. In each iteration, all vertices synchronously adopt the most
    frequent label among their neighbours and themselves. Ties go to the smallest label, so the result is deterministic.
    """
    self_loops = degrees(links).select("person", F.col("person").alias("friend"))
    edges = checkpoint(undirected_links(links).unionByName(self_loops))
    labels = self_loops.withColumnRenamed("friend", "community")
    with prepare_repeated_join(edges, ["person"]) as join_edges:
        for iteration in range(1, iterations + 1):
            labels = (
                join_edges(labels)
                .groupBy(F.col("friend").alias("person"), "community")
                .count()
                .groupBy("person")
                .agg(
                    F.min(F.struct(descending_key("count"), "community"))[
                        "community"
                    ].alias("community")
                )
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = checkpoint(labels)
    community_sizes = labels.groupBy("community").agg(F.count("*").alias("n_members"))
    return salted_join(labels, community_sizes, ["community"]).select(
        "person", "community", "n_members"
    )
