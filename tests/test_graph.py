"""Tests for graph algorithms on worst-case topologies, checked against brute-force results."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations, pairwise

import pytest

from linemill.graph.components import connected_components
from linemill.graph.hops import shortest_path_lengths
from linemill.graph.links import parse_links
from linemill.graph.overlap import find_similar_friend_lists
from linemill.graph.suggestions import TwoSteps, suggest_friends
from linemill.graph.triangles import count_triangles
from linemill.session import HOT_KEY_ROWS_CONF
from tests.comparison import assert_same_rows, max_partition_fraction, collect_sorted
from tests.shuffles import count_shuffled_rows


def make_edges_df(spark, edges):
    return (
        spark.createDataFrame(sorted(edges), "person string, friend string")
        .coalesce(2)
        .checkpoint()
    )


def make_chain_edges(prefix, length):
    return set(pairwise(f"{prefix}{i:04d}" for i in range(length)))


def add_reverse_edges(edges):
    return edges | {(friend, person) for person, friend in edges}


def generate_random_edges(seed, n_vertices, n_edges):
    rng = random.Random(seed)
    return {
        tuple(f"r{i}" for i in rng.sample(range(n_vertices), 2)) for _ in range(n_edges)
    }


def build_adjacency_lists(edges):
    adjacency = defaultdict(set)
    for person, friend in edges:
        adjacency[person].add(friend)
    return adjacency


def compute_expected_suggestions(edges, k=5):
    adjacency = build_adjacency_lists(edges)
    expected = []
    for person, friends in list(adjacency.items()):
        path_counts = Counter(
            candidate
            for friend in friends
            for candidate in adjacency[friend] - friends - {person}
        )
        top_k = sorted(
            path_counts, key=lambda candidate: (-path_counts[candidate], candidate)
        )[:k]
        expected += [
            (person, rank, candidate, path_counts[candidate])
            for rank, candidate in enumerate(top_k, start=1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("hot_key_rows", [10, 50_000])
def test_connected_components_on_long_chain_star_and_single_edge(
    spark, configure, hot_key_rows
):
    configure(HOT_KEY_ROWS_CONF, hot_key_rows)
    edge_sets = [
        make_chain_edges("c", 1500),
        {(f"s{i}", "star") for i in range(200)},
        {("y", "x")},
    ]
    components = [{person for edge in edges for person in edge} for edges in edge_sets]
    expected = [
        (person, min(component), len(component))
        for component in components
        for person in component
    ]
    assert collect_sorted(
        connected_components(make_edges_df(spark, set().union(*edge_sets)))
    ) == sorted(expected)


def test_shortest_paths_match_bfs_on_long_chains_cycles_and_dead_ends(spark):
    edges = (
        generate_random_edges(0, 40, 70)
        | add_reverse_edges(make_chain_edges("m", 600))
        | make_chain_edges("o", 300)
        | make_chain_edges("x", 9)
        | make_chain_edges("d", 9)
    )
    edges |= {
        ("m0000", "r0"),
        ("m0599", "r1"),
        ("r1", "r0"),
        ("o0299", "m0250"),
        ("r5", "o0100"),
    }
    edges |= {("x0008", "x0003"), ("r7", "d0000")} | add_reverse_edges(
        make_chain_edges("ring", 7) | {("ring0006", "ring0000")}
    )
    in_neighbors = build_adjacency_lists((friend, person) for person, friend in edges)
    expected, queue = {"r0": 0}, deque(["r0"])
    while queue:
        friend = queue.popleft()
        for person in in_neighbors[friend] - expected.keys():
            expected[person] = expected[friend] + 1
            queue.append(person)

    distances = dict(
        shortest_path_lengths(
            make_edges_df(spark, edges), "r0", plain_passes=2
        ).collect()
    )
    assert distances == {
        person: expected.get(person) for edge in edges for person in edge
    }


def test_suggestions_are_exact_without_expanding_hubs(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 500)
    people = [f"r{i}" for i in range(300)]
    edges = generate_random_edges(1, 300, 400) | add_reverse_edges(
        {(person, "hub1") for person in people}
    )
    edges |= add_reverse_edges({(person, "hub2") for person in people[::2]}) | {
        ("hub2", "hub1")
    }
    adjacency = build_adjacency_lists(edges)
    expected = []
    for person, friends in list(adjacency.items()):
        path_counts = Counter(
            candidate
            for friend in friends
            for candidate in adjacency[friend] - friends - {person}
        )
        top_k = sorted(
            path_counts, key=lambda candidate: (-path_counts[candidate], candidate)
        )[:5]
        expected += [
            (person, rank, candidate, path_counts[candidate])
            for rank, candidate in enumerate(top_k, start=1)
        ]

    edges_df = make_edges_df(spark, edges)
    assert collect_sorted(suggest_friends(edges_df)) == sorted(expected)
    paths = TwoSteps.of(edges_df)
    assert paths.expanded.count() + paths.reach.count() < 20 * len(people)


def test_many_medium_degree_hubs_are_not_expanded(spark):
    edges_df = spark.range(160 * 300).selectExpr(
        "string(id) AS person", "concat('star', id div 300) AS friend"
    )
    paths = TwoSteps.of(
        edges_df.union(edges_df.select("friend", "person")).checkpoint()
    )
    assert paths.expanded.count() + paths.reach.count() < 2 * 96_000


def test_paths_through_low_degree_vertices_are_shuffled_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    edges = generate_random_edges(4, 1000, 20_000)
    edges_df = make_edges_df(spark, edges)
    adjacency = build_adjacency_lists(edges)
    actual = []
    n_shuffled = count_shuffled_rows(
        spark, lambda: actual.extend(collect_sorted(suggest_friends(edges_df)))
    )
    assert actual == compute_expected_suggestions(edges)
    assert n_shuffled < 2 * sum(len(adjacency[friend]) for _, friend in edges)


def test_suggestions_are_exact_with_and_without_hub_groups(spark):
    edges = generate_random_edges(5, 200, 400) | {("long", f"r{i}") for i in range(150)}
    edges |= {(f"r{i}", "long") for i in range(0, 200, 4)} | {
        ("r0", "no list"),
        ("stuck", "no list"),
    }
    edges_df = make_edges_df(spark, edges)
    assert 0 < TwoSteps.of(edges_df).members.filter("circle IS NOT NULL").count() <= 50
    assert collect_sorted(
        suggest_friends(edges_df, k=3)
    ) == compute_expected_suggestions(edges, k=3)


def test_high_out_degree_vertex_does_not_skew_partitions(spark, configure):
    configure(HOT_KEY_ROWS_CONF, 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges = {
        edge for i in range(1000) for edge in [("keen", f"f{i}"), (f"f{i}", f"c{i}")]
    }
    paths = TwoSteps.of(make_edges_df(spark, edges))
    assert (
        max_partition_fraction(paths.evidence(paths.linked).filter("person = 'keen'"))
        < 0.25
    )


def test_malformed_and_duplicate_lines_add_no_suggestions(spark):
    # The malformed lines are synthetic test data.
    lines = [
        None,
        "",
        "a",
        ":b",
        "a:",
        "a:b,b, c ,a,",
        "a:b",
        "b:d,a,c",
        "b:d,a,c",
        "c:d,D",
        "e:nobody",
    ]
    edges_df = parse_links(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    assert collect_sorted(suggest_friends(edges_df)) == [
        ("a", 1, "d", 2),
        ("a", 2, "D", 1),
        ("b", 1, "D", 1),
    ]


def test_count_triangles_on_wheel_graph(spark):
    rim_edges = make_chain_edges("w", 50) | {("w0049", "w0000")}
    wheel_df = make_edges_df(
        spark, rim_edges | {("hub", person) for person, _ in rim_edges}
    )
    expected = [
        ("hub", 50, 50, 2 / 49),
        *[(person, 3, 2, 2 / 3) for person, _ in rim_edges],
    ]
    assert_same_rows(count_triangles(wheel_df).collect(), expected)


@pytest.mark.parametrize("min_jaccard", [0.3, 0.6])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, min_jaccard):
    rng = random.Random(2)
    adjacency = {
        f"p{n:02d}": {"all", *rng.sample("abcdefghijkl", rng.randrange(10))}
        for n in range(80)
    }
    expected = [
        (a, b, jaccard)
        for a, b in combinations(
            [person for person in adjacency if len(adjacency[person]) >= 3], 2
        )
        if (
            jaccard := len(adjacency[a] & adjacency[b])
            / len(adjacency[a] | adjacency[b])
        )
        >= min_jaccard
    ]
    edges_df = make_edges_df(
        spark,
        {(person, friend) for person in adjacency for friend in adjacency[person]},
    )
    assert_same_rows(
        find_similar_friend_lists(edges_df, min_jaccard).collect(), expected
    )
