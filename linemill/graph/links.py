"""Parse friend lists into edges, and compute degrees and adjacency lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import split_literal
from linemill.operators.ordered import collect_in_chunks, concat_chunks
from linemill.scratch import checkpoint


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse lines of the form ``person:friend,friend,...`` into distinct directed edges.

    Spaces around names are trimmed. Empty names, self-loops and lines without a colon are dropped.
    """
    parts = split_literal("line", ":", limit=2)
    # Extract the person before exploding the list; otherwise the line would be split again for every friend.
    edges = (
        lines.select(
            F.trim(F.get(parts, 0)).alias("person"), F.get(parts, 1).alias("friends")
        )
        .select("person", F.explode(split_literal("friends", ",")).alias("friend"))
        .withColumn("friend", F.trim("friend"))
    )
    person, friend = F.col("person"), F.col("friend")
    return checkpoint(
        edges.filter((person != "") & (friend != "") & (person != friend)).distinct()
    )


def bidirectional_links(links: DataFrame) -> DataFrame:
    """Return each edge in both directions. ``outgoing`` is true when ``person`` is the source of the original edge."""

    def edge_struct(person_col: str, friend_col: str, outgoing: bool) -> Column:
        endpoints = F.col(person_col).alias("person"), F.col(friend_col).alias("friend")
        return F.struct(*endpoints, F.lit(outgoing).alias("outgoing"))

    return links.select(
        F.inline(
            F.array(
                edge_struct("person", "friend", True),
                edge_struct("friend", "person", False),
            )
        )
    )


def undirected_links(links: DataFrame) -> DataFrame:
    """Return the undirected edge list, with each pair of adjacent vertices once in each direction."""
    return bidirectional_links(links).select("person", "friend").distinct()


def degrees(links: DataFrame) -> DataFrame:
    """Return each vertex with its out-degree ``n_friends`` and in-degree ``n_listed_by``."""
    is_outgoing = F.col("outgoing")
    degree_aggs = F.count_if(is_outgoing).alias("n_friends"), F.count_if(
        ~is_outgoing
    ).alias("n_listed_by")
    return bidirectional_links(links).groupBy("person").agg(*degree_aggs)


def reverse_adjacency_lists(links: DataFrame) -> DataFrame:
    """Return each vertex with its degrees, ``n_mutual`` and ``listed_by``, its comma-separated in-neighbours."""
    grouped_pairs = bidirectional_links(links).groupBy("person", "friend")
    degree_counts = (
        grouped_pairs.agg(
            F.bool_or("outgoing").alias("lists"),
            F.bool_or(~F.col("outgoing")).alias("is_listed"),
        )
        .groupBy("person")
        .agg(
            F.count_if("lists").alias("n_friends"),
            F.count_if("is_listed").alias("n_listed_by"),
            F.count_if(F.col("lists") & F.col("is_listed")).alias("n_mutual"),
        )
    )
    in_neighbours = (
        collect_in_chunks(links, ["friend"], ["person"])
        .groupBy(F.col("friend").alias("person"))
        .agg(concat_chunks(F.col("items.person"), ",").alias("listed_by"))
    )
    return degree_counts.join(in_neighbours, "person", "left").fillna("", ["listed_by"])
