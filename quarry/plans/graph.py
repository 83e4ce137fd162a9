"""Reports over ``friend_lines`` (friend lists) and ``link_lines`` (link graph)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import clicks
from quarry.operators import friends as fof
from quarry.operators import pagerank as pr
from quarry.sources import read_table


# ---------------------------------------------------------------- friends


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return fof.friend_edges(read_table(spark, folder, "friend_lines").select("line"))


def load_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Owner-friend edges, owners without friends kept with a NULL friend."""
    return fof.load_adjacency(read_table(spark, folder, "friend_lines").select("line"))


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every friendship edge with its order-independent pair key."""
    return fof.pair_keys(_edges(spark, folder))


def friend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of two friends of each owner."""
    return fof.friend_pairs(_edges(spark, folder))


def exclude_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Friend pairs whose two people are not already direct friends."""
    edges = _edges(spark, folder)
    return fof.exclude_direct(fof.friend_pairs(edges), edges)


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Owners listing both people of a pair, direct pairs included."""
    return fof.mutual_friend_counts(fof.friend_pairs(_edges(spark, folder)))


def recommend_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Friend-of-friend suggestions with their mutual friend counts."""
    return fof.recommend_friends(_edges(spark, folder))


def top_friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's ten best suggestions."""
    return fof.top_suggestions(fof.recommend_friends(_edges(spark, folder)), k=10)


def friend_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each person's friends know each other."""
    return fof.friend_clustering(read_table(spark, folder, "friend_lines").select("line"))


# ---------------------------------------------------------------- PageRank


def link_graph(spark: SparkSession, folder: str) -> pr.LinkGraph:
    """The cached link graph of ``link_lines``."""
    return pr.build_graph(read_table(spark, folder, "link_lines").select("line"))


def incoming_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every page at rank 1.0 with the share its in-links send it."""
    return pr.incoming_rank(link_graph(spark, folder))


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One PageRank round from every page at rank 1.0."""
    graph = link_graph(spark, folder)
    start = pr.initial_ranks(graph, 1.0)
    return pr.step(start, graph, pr.dangling_mass(start, graph)).select("id", "rank")


def rank_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated change between PageRank rounds 1 and 2 from rank 1.0."""
    graph = link_graph(spark, folder)
    start = pr.initial_ranks(graph, 1.0)
    first = pr.step(start, graph, pr.dangling_mass(start, graph)).select("id", "outdeg", "rank").checkpoint()
    second = pr.step(first, graph, pr.dangling_mass(first, graph)).select("id", "rank")
    return pr.rank_delta(first, second, graph.n)


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank from 1.0 until the mean truncated change is below 0.001."""
    return pr.pagerank(link_graph(spark, folder), spark, init=1.0, tol=0.001).ranks


def pagerank_uniform(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank from 1/N until the total change is below 0.01."""
    return pr.pagerank(link_graph(spark, folder), spark, init="uniform", tol=0.01, criterion="l1").ranks


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred highest-ranked pages after convergence."""
    return pr.top_pages(pagerank(spark, folder), k=100)


def clicks_from_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest clicks from any of ``seed_pages`` to every page."""
    return clicks.clicks_from(read_table(spark, folder, "link_lines").select("line"), read_table(spark, folder, "seed_pages").select("url"))


def format_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's state line after one round from rank 1.0."""
    graph = link_graph(spark, folder)
    start = pr.initial_ranks(graph, 1.0)
    ranks = pr.step(start, graph, pr.dangling_mass(start, graph)).select("id", "rank")
    return pr.rank_state(ranks, graph)



# DuckDB statements stating the same results, used as independent checks.
_FRIEND_EDGES_SQL = r"""
WITH f AS (SELECT string_split(line, ' ') AS p FROM friend_lines),
o AS (SELECT p[1] AS src, p[2:] AS rest FROM f WHERE p[1] <> '')
SELECT DISTINCT src, dst FROM (SELECT src, unnest(rest) AS dst FROM o)
WHERE dst <> '' AND dst <> src
"""

LOAD_ADJACENCY_SQL = f"""
WITH e AS ({_FRIEND_EDGES_SQL}),
owners AS (
  SELECT DISTINCT p[1] AS src FROM (SELECT string_split(line, ' ') AS p FROM friend_lines) WHERE p[1] <> ''
)
SELECT src, dst FROM e
UNION ALL
SELECT src, NULL AS dst FROM owners WHERE src NOT IN (SELECT src FROM e)
"""

PAIR_KEY_SQL = f"""
SELECT src, dst, least(src, dst) || '_' || greatest(src, dst) AS pair FROM ({_FRIEND_EDGES_SQL})
"""

FRIEND_PAIRS_SQL = f"""
WITH e AS ({_FRIEND_EDGES_SQL})
SELECT x.src AS via, x.dst AS a, y.dst AS b FROM e x JOIN e y ON x.src = y.src AND x.dst < y.dst
"""

_DIRECT_SQL = f"""
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ({_FRIEND_EDGES_SQL})
"""

EXCLUDE_DIRECT_SQL = f"""
SELECT p.via, p.a, p.b FROM ({FRIEND_PAIRS_SQL}) p
ANTI JOIN ({_DIRECT_SQL}) d ON p.a = d.a AND p.b = d.b
"""

MUTUAL_FRIEND_COUNTS_SQL = f"SELECT a, b, count(*) AS mutual FROM ({FRIEND_PAIRS_SQL}) GROUP BY a, b"

RECOMMEND_FRIENDS_SQL = f"SELECT a, b, count(*) AS mutual FROM ({EXCLUDE_DIRECT_SQL}) GROUP BY a, b"

TOP_FRIEND_SUGGESTIONS_SQL = f"""
WITH r AS ({RECOMMEND_FRIENDS_SQL}),
both_ways AS (SELECT a AS person, b AS suggestion, mutual FROM r
              UNION ALL SELECT b, a, mutual FROM r)
SELECT person, rank, suggestion, mutual FROM (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY mutual DESC, suggestion) AS rank
  FROM both_ways) WHERE rank <= 10
"""

FRIEND_CLUSTERING_SQL = f"""
WITH e AS ({_FRIEND_EDGES_SQL}), one AS ({_DIRECT_SQL}),
l AS (SELECT a AS person, b AS friend FROM one UNION ALL SELECT b, a FROM one),
people AS (
  SELECT DISTINCT p[1] AS person FROM (SELECT string_split(line, ' ') AS p FROM friend_lines) WHERE p[1] <> ''
  UNION SELECT dst FROM e
),
f AS (SELECT person, count(*) AS friends FROM l GROUP BY person),
t AS (
  SELECT x.person, count(*) AS links FROM l x JOIN l y ON x.person = y.person AND x.friend < y.friend
  JOIN one ON one.a = x.friend AND one.b = y.friend GROUP BY x.person
)
SELECT person, coalesce(friends, 0) AS friends, coalesce(links, 0) AS links,
  CASE WHEN friends > 1 THEN coalesce(links, 0) / (friends * (friends - 1) / 2) END AS clustering
FROM people LEFT JOIN f USING (person) LEFT JOIN t USING (person)
"""

CLICKS_FROM_SEEDS_SQL = r"""
WITH RECURSIVE p AS (SELECT string_split(line, chr(9)) AS f FROM link_lines),
e AS (SELECT DISTINCT src, dst FROM (SELECT f[1] AS src, unnest(f[2:]) AS dst FROM p) WHERE dst <> ''),
v AS (SELECT f[1] AS id FROM p UNION SELECT dst FROM e),
r(id, clicks) AS (
  SELECT id, 0 FROM v WHERE id IN (SELECT url FROM seed_pages)
  UNION SELECT e.dst, r.clicks + 1 FROM r JOIN e ON e.src = r.id WHERE r.clicks < 200
)
SELECT v.id, min(clicks)::INTEGER AS clicks FROM v LEFT JOIN r ON v.id = r.id GROUP BY v.id
"""
