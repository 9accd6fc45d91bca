"""Triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.graph.links import undirected_links
from linemill.operators.joins import salted_join
from linemill.scratch import checkpoint


def count_triangles(links: DataFrame) -> DataFrame:
    """Return each person's ``n_neighbours``, ``n_triangles`` and local ``clustering``, treating links as undirected.

    Each edge is oriented away from its lower-degree endpoint. High-degree vertices then have almost no outgoing
    edges, no adjacency list is longer than the square root of twice the edge count, and each triangle is found
    exactly once, by intersecting the adjacency lists of its first edge's endpoints.
    """
    edges = checkpoint(undirected_links(links))
    degrees = checkpoint(
        edges.groupBy("person").agg(F.count("*").alias("n_neighbours"))
    )
    # Each direction of an edge is joined to its source's degree; grouping the two rows orients the edge.
    endpoint = F.struct("n_neighbours", "person")
    adjacency = checkpoint(
        salted_join(edges, degrees, ["person"])
        .groupBy(F.least("person", "friend"), F.greatest("person", "friend"))
        .agg(
            F.min(endpoint)["person"].alias("first"),
            F.max(endpoint)["person"].alias("second"),
        )
        .groupBy("first")
        .agg(F.collect_list("second").alias("after_first"))
    )
    oriented_edges = adjacency.filter(F.size("after_first") > 1).withColumn(
        "second", F.explode("after_first")
    )
    triangles = salted_join(
        oriented_edges, adjacency.toDF("second", "after_second"), ["second"]
    ).select(
        "first",
        "second",
        F.explode(F.array_intersect("after_first", "after_second")).alias("third"),
    )
    vertices = triangles.select(
        F.explode(F.array("first", "second", "third")).alias("person")
    )
    n_pairs = F.col("n_neighbours") / 2 * (F.col("n_neighbours") - 1)
    return (
        degrees.join(
            vertices.groupBy("person").agg(F.count("*").alias("n_triangles")),
            "person",
            "left",
        )
        .withColumn("clustering", F.try_divide("n_triangles", n_pairs))
        .fillna(0)
    )
