"""Queries on the graph in ``friend_lists``."""

from pyspark.sql import DataFrame, SparkSession

from linemill.graph.components import connected_components
from linemill.graph.hops import shortest_path_lengths, find_max_in_degree_vertex
from linemill.graph.links import parse_links, reverse_adjacency_lists
from linemill.graph.overlap import find_similar_friend_lists
from linemill.graph.propagation import communities, pagerank
from linemill.graph.suggestions import suggest_friends
from linemill.graph.triangles import count_triangles
from linemill.models.links import fit_link_model, predict_links
from linemill.sources.tables import load_table

GRAPH_SQL = """
    links AS MATERIALIZED (
        SELECT DISTINCT * FROM (
            SELECT trim(split_part(line, ':', 1), ' ') AS person,
                   trim(unnest(string_split(substr(line, instr(line, ':') + 1), ',')), ' ') AS friend
            FROM friend_lists WHERE contains(line, ':'))
        WHERE person <> '' AND friend <> '' AND person <> friend),
    neighbours AS MATERIALIZED (SELECT person, friend FROM links UNION SELECT friend, person FROM links),
    people AS MATERIALIZED (SELECT DISTINCT person FROM neighbours)
"""

REVERSE_LISTS_SQL = f"""
    WITH {GRAPH_SQL}
    SELECT person,
           (SELECT count(*) FROM links l WHERE l.person = p.person) AS n_friends,
           (SELECT count(*) FROM links l WHERE l.friend = p.person) AS n_listed_by,
           (SELECT count(*) FROM links l JOIN links back ON back.person = l.friend AND back.friend = l.person
            WHERE l.person = p.person) AS n_mutual,
           coalesce((SELECT string_agg(l.person, ',' ORDER BY l.person) FROM links l WHERE l.friend = p.person),
                    '') AS listed_by
    FROM people p
"""


def friend_reverse_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's reverse adjacency list and number of mutual links."""
    return reverse_adjacency_lists(_load_links(spark, tables))


SUGGESTIONS_SQL = f"""
    WITH {GRAPH_SQL}
    SELECT a.person,
           CAST(row_number() OVER (PARTITION BY a.person ORDER BY count(*) DESC, b.friend) AS INT) AS position,
           b.friend AS candidate, count(*) AS n_via
    FROM links a JOIN links b ON b.person = a.friend
    ANTI JOIN links known ON known.person = a.person AND known.friend = b.friend
    WHERE b.friend <> a.person GROUP BY a.person, b.friend QUALIFY position <= 5
"""


def friend_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest the top five friends of friends per person, ranked by how many of the person's friends list them."""
    return suggest_friends(_load_links(spark, tables), k=5)


TRIANGLES_SQL = f"""
    WITH {GRAPH_SQL},
    corners AS (
        SELECT a.person, count(*) AS n FROM neighbours a
        JOIN neighbours b ON b.person = a.person AND a.friend < b.friend
        JOIN neighbours c ON c.person = a.friend AND c.friend = b.friend GROUP BY ALL)
    SELECT person, n_neighbours, coalesce(n, 0) AS n_triangles,
           coalesce(n / (n_neighbours * (n_neighbours - 1) / 2), 0) AS clustering
    FROM (SELECT person, count(*) AS n_neighbours FROM neighbours GROUP BY ALL) LEFT JOIN corners USING (person)
"""


def friend_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient."""
    return count_triangles(_load_links(spark, tables))


COMPONENTS_SQL = f"""
    WITH RECURSIVE {GRAPH_SQL},
    labels(person, component) USING KEY (person) AS (
        SELECT person, person FROM people
        UNION ALL
        SELECT n.friend, min(l.component) FROM labels l
        JOIN neighbours n ON n.person = l.person
        JOIN recurring.labels known ON known.person = n.friend AND l.component < known.component
        GROUP BY n.friend)
    SELECT *, count(*) OVER (PARTITION BY component) AS n_members FROM labels
"""


def friend_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the friend graph, ignoring link direction."""
    return connected_components(_load_links(spark, tables))


HOPS_SQL = f"""
    WITH RECURSIVE {GRAPH_SQL},
    reached(person, hops) USING KEY (person) AS (
        (SELECT friend, 0 FROM links GROUP BY friend ORDER BY count(*) DESC, friend LIMIT 1)
        UNION ALL
        SELECT DISTINCT l.person, r.hops + 1 FROM reached r
        JOIN links l ON l.friend = r.person
        ANTI JOIN recurring.reached known ON known.person = l.person)
    SELECT person, hops FROM people LEFT JOIN reached USING (person)
"""


def friend_hops(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's shortest path length to the person with the highest in-degree."""
    links = _load_links(spark, tables)
    return shortest_path_lengths(links, find_max_in_degree_vertex(links))


_PAGERANK_ITERATION_SQL = """
    scores{after} AS MATERIALIZED (
        SELECT person, n, n_friends,
               0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(n_friends = 0, score, 0)) OVER () / n) AS score
        FROM scores{before} LEFT JOIN (
            SELECT friend AS person, sum(score / n_friends) AS received
            FROM scores{before} JOIN links USING (person) GROUP BY friend) USING (person))
"""
PAGERANK_SQL = f"""
    WITH {GRAPH_SQL},
    scores0 AS MATERIALIZED (
        SELECT person, count(*) OVER () AS n, count(friend) AS n_friends, 1 / count(*) OVER () AS score
        FROM people LEFT JOIN links USING (person) GROUP BY person),
    {",".join(_PAGERANK_ITERATION_SQL.format(before=step, after=step + 1) for step in range(20))}
    SELECT person, score FROM scores20
"""


def friend_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's PageRank score after 20 iterations."""
    return pagerank(_load_links(spark, tables), iterations=20)


_LABEL_PROPAGATION_STEP_SQL = """
    labels{after} AS MATERIALIZED (
        SELECT friend AS person, community FROM labels{before} JOIN voters USING (person)
        GROUP BY friend, community
        QUALIFY row_number() OVER (PARTITION BY friend ORDER BY count(*) DESC, community) = 1)
"""
COMMUNITIES_SQL = f"""
    WITH {GRAPH_SQL},
    voters AS MATERIALIZED (FROM neighbours UNION ALL SELECT person, person FROM people),
    labels0 AS (SELECT person, person AS community FROM people),
    {",".join(_LABEL_PROPAGATION_STEP_SQL.format(before=step, after=step + 1) for step in range(10))}
    SELECT *, count(*) OVER (PARTITION BY community) AS n_members FROM labels10
"""


def friend_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities using 10 iterations of label propagation."""
    return communities(_load_links(spark, tables), iterations=10)


SIMILAR_LISTS_SQL = f"""
    WITH {GRAPH_SQL},
    sized AS (SELECT *, count(*) OVER (PARTITION BY person) AS n FROM links QUALIFY n >= 3)
    SELECT a.person AS person_a, b.person AS person_b, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.friend = b.friend AND a.person < b.person
    GROUP BY a.person, b.person, a.n, b.n HAVING jaccard >= 0.5
"""


def approx_similar_friend_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of people whose friend lists have a Jaccard similarity of at least 0.5."""
    return find_similar_friend_lists(
        _load_links(spark, tables), min_jaccard=0.5, min_friends=3
    )


def friend_link_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a link prediction model on the graph and return each person's five most likely missing links."""
    links = _load_links(spark, tables)
    return predict_links(fit_link_model(links), links, k=5)


def _load_links(spark: SparkSession, tables: str) -> DataFrame:
    return parse_links(load_table(spark, tables, "friend_lists"))
