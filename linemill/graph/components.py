"""Connected components of the friend graph."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.graph.links import undirected_links
from linemill.operators.joins import HotKeys, lookup_join, salted_join
from linemill.scratch import checkpoint, release_spools, spool
from linemill.session import hot_key_rows


def connected_components(links: DataFrame) -> DataFrame:
    """Return each vertex with its ``component`` (the smallest member) and the component size ``n_members``."""
    roots = checkpoint(component_roots(links))
    components = roots.groupBy("leader").agg(
        F.min("person").alias("component"), F.count("*").alias("n_members")
    )
    return lookup_join(roots, checkpoint(components), ["leader"]).drop("leader")


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``(person, leader)`` rows, where ``leader`` is the representative vertex of the person's component.

    Each iteration contracts every vertex into a nearby vertex with a lower hash, shrinking the graph by a constant
    factor regardless of topology (Boegeholz et al., "In-database connected component analysis", 2020). A long
    chain therefore takes a logarithmic rather than linear number of iterations. Overhead would dominate the last
    iterations, so once at most ``spark.linemill.hotKeyRows`` edges remain, a single task runs union-find on them.
    """
    edges = spool(links.select("person", "friend"))
    leader_mappings = []
    while edges.count() > hot_key_rows(links.sparkSession):
        undirected_edges = edges if leader_mappings else spool(undirected_links(edges))
        # Only a high-degree vertex can be a hot key, whether as an edge endpoint or as a leader.
        hot_keys = HotKeys.of(undirected_edges, ["person"])
        leader_mappings.append(
            checkpoint(
                _assign_leaders(undirected_edges, hot_keys, seed=len(leader_mappings))
            )
        )
        contracted = spool(
            _contract_edges(undirected_edges, leader_mappings[-1], hot_keys)
        )
        release_spools(edges, undirected_edges)
        edges = contracted
    leader_mappings.append(
        checkpoint(
            edges.coalesce(1)
            .mapInArrow(_union_find, edges.schema)
            .toDF("person", "leader")
        )
    )
    release_spools(edges)
    return _resolve_final_leaders(leader_mappings)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find on a bounded number of edges, yielding one ``(person, leader)`` row per vertex."""
    parents, schema = {}, None

    def find_root(vertex: Hashable) -> Hashable:
        while (parent := parents.setdefault(vertex, vertex)) != vertex:
            parents[vertex] = parents[parent]
            vertex = parents[parent]
        return vertex

    for batch in batches:
        schema = batch.schema
        for src, dst in zip(*batch.to_pydict().values()):
            parents[find_root(src)] = find_root(dst)
    if parents:
        yield pa.record_batch(
            [list(parents), [find_root(vertex) for vertex in parents]], schema=schema
        )


def _assign_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Return ``(person, leader)`` rows by moving twice from each vertex to its lowest-hash neighbour, or itself."""
    neighbour_hash, vertex_hash = (
        F.xxhash64(name, F.lit(seed)) for name in ("friend", "person")
    )
    min_hash_neighbour = F.when(
        F.min(neighbour_hash) < vertex_hash, F.min_by("friend", neighbour_hash)
    )
    parents = edges.groupBy("person").agg(
        F.coalesce(min_hash_neighbour, "person").alias("leader")
    )
    return hot_keys.join(parents.toDF("start", "person"), parents).select(
        F.col("start").alias("person"), "leader"
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        return hot_keys.join(df, leaders).select(
            F.col("friend").alias("person"), F.col("leader").alias("friend")
        )

    relabelled_edges = relabel_and_reverse(relabel_and_reverse(edges))
    return relabelled_edges.filter(F.col("person") != F.col("friend")).distinct()


def _resolve_final_leaders(leader_mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration leader mappings. Processing them in reverse keeps most of the joins small."""
    roots = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        joined = salted_join(mapping, roots.toDF("leader", "root"), ["leader"], "left")
        roots = joined.select("person", F.coalesce("root", "leader").alias("leader"))
    return roots
