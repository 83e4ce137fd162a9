"""Friend-of-friend recommendation over friend lists.

A friend line is the owner followed by the owner's friends, separated by single
spaces. Empty fields, the owner's own handle and repeated friends are ignored, lines
with an empty owner are dropped, and an owner's several lines merge. Lists are taken
as given: no reverse edges are added. A pair is direct when either person lists the
other; every other pair listed together by some owner is a suggestion, weighted by the
number of owners listing both.

The pair step is a self-join of the edge table on the owner. An owner with ``d``
friends yields ``d(d-1)/2`` pairs, so a very popular owner would put quadratic work in
one task. Owners are therefore split by degree: an owner with more than
``edges_per_task`` friends has its friends hashed into ``B`` buckets, and each of the
``B x B`` bucket pairs becomes its own join key, spreading that owner over ``B^2``
tasks. Small owners keep a single bucket and are not replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import pair_key


def _owner_lists(lines: DataFrame, line_col: str = "line") -> DataFrame:
    fields = F.split(F.col(line_col), " ", -1)
    return lines.select(
        F.get(fields, 0).alias("src"),
        F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(1))).alias("_rest"),
        (F.size(fields) > 1).alias("_has"),
    ).where(F.col("src") != "")


def friend_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``src, dst`` edges from owner to friend."""
    owners = _owner_lists(lines, line_col)
    return (
        owners.where("_has")
        .select("src", F.explode("_rest").alias("dst"))
        .where((F.col("dst") != "") & (F.col("dst") != F.col("src")))
        .distinct()
    )


def load_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src, dst`` edges; an owner with no remaining friend gets one row with NULL dst."""
    edges = friend_edges(lines, line_col)
    owners = _owner_lists(lines, line_col).select("src").distinct()
    lonely = owners.join(edges.select("src").distinct(), "src", "left_anti")
    return edges.unionByName(lonely.select("src", F.lit(None).cast("string").alias("dst")))


def pair_keys(edges: DataFrame) -> DataFrame:
    """``src, dst, pair`` with the order-independent key of each edge."""
    return edges.select("src", "dst", pair_key("src", "dst").alias("pair"))


def friend_pairs(edges: DataFrame, edges_per_task: int = 4096) -> DataFrame:
    """``via, a, b``: every unordered pair of two friends of each owner, ``a < b``."""
    left, right = _pair_sides(edges, edges_per_task)
    return left.join(right, ["src", "_k1", "_k2"]).where(F.col("a") < F.col("b")).select(
        F.col("src").alias("via"), "a", "b"
    )


def _pair_sides(edges: DataFrame, edges_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join that pairs an owner's friends, popular owners split over tasks.

    Columns besides ``src`` and ``dst`` stay, with ``_a`` and ``_b`` behind their names.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_d"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(edges_per_task))).cast("int")
    sized = edges.join(degree.select("src", buckets.alias("_nb")), "src").withColumn(
        "_b", F.pmod(F.xxhash64("dst"), F.col("_nb")).cast("int")
    )
    every = F.sequence(F.lit(0), F.col("_nb") - 1)
    more = [c for c in edges.columns if c not in ("src", "dst")]
    left = sized.select(
        "src", F.col("dst").alias("a"), F.col("_b").alias("_k1"), F.explode(every).alias("_k2"),
        *[F.col(c).alias(f"{c}_a") for c in more],
    )
    right = sized.select(
        "src", F.col("dst").alias("b"), F.explode(every).alias("_k1"), F.col("_b").alias("_k2"),
        *[F.col(c).alias(f"{c}_b") for c in more],
    )
    return left, right


def pairs_with_new(edges: DataFrame, edges_per_task: int = 4096) -> DataFrame:
    """``via, a, b``: the pairs of friends of each owner that hold at least one ``new`` edge.

    Only new edges are paired with others, so an owner with a long list and one new friend
    costs the length of the list and not its square.
    """
    left, right = _pair_sides(edges, edges_per_task)
    once = (F.col("a") != F.col("b")) & (~F.col("new_b") | (F.col("a") < F.col("b")))
    return left.where("new_a").join(right, ["src", "_k1", "_k2"]).where(once).select(
        F.col("src").alias("via"), F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def direct_pairs(edges: DataFrame) -> DataFrame:
    """``a, b`` (``a < b``) for every pair where one lists the other."""
    return edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def exclude_direct(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs whose two people are not direct friends."""
    return pairs.join(direct_pairs(edges), ["a", "b"], "left_anti").select(*pairs.columns)


def mutual_friend_counts(pairs: DataFrame) -> DataFrame:
    """``a, b, mutual``: owners listing both, counted with map-side combining."""
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("mutual"))


def recommend_friends(edges: DataFrame, edges_per_task: int = 4096) -> DataFrame:
    """``a, b, mutual`` for pairs that are not direct, aggregated before the anti-join."""
    counts = mutual_friend_counts(friend_pairs(edges, edges_per_task))
    return exclude_direct(counts, edges)


def top_suggestions(recommendations: DataFrame, k: int = 10) -> DataFrame:
    """``person, rank, suggestion, mutual``: each person's ``k`` best suggestions.

    Ranked by mutual count descending, then handle. The literal bound lets Spark keep
    only the top rows per person in each task before the shuffle.
    """
    both = recommendations.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("person"), F.col("b").alias("suggestion")),
                F.struct(F.col("b").alias("person"), F.col("a").alias("suggestion")),
            )
        ).alias("_p"),
        "mutual",
    ).select("_p.person", "_p.suggestion", "mutual")
    by_person = Window.partitionBy("person").orderBy(F.desc("mutual"), F.asc("suggestion"))
    return (
        both.withColumn("rank", F.row_number().over(by_person))
        .where(F.col("rank") <= k)
        .select("person", F.col("rank").cast("int"), "suggestion", "mutual")
    )


def friend_clustering(lines: DataFrame, line_col: str = "line", edges_per_task: int = 4096) -> DataFrame:
    """``person, friends, links, clustering``: how many of each person's friends know each other.

    Two people are linked when either lists the other. ``links`` counts the linked pairs among
    a person's friends, which is the number of triangles the person is in, and ``clustering``
    is their share of all such pairs (NULL for under two friends).

    Every link is pointed at the better-connected of its two people. Nobody then has more
    outgoing links than the square root of twice their number, so even a person whom everyone
    knows adds only a short list of pairs, and every triangle is found exactly once.
    """
    edges = friend_edges(lines, line_col)
    links = direct_pairs(edges)
    friends = links.select(F.explode(F.array("a", "b")).alias("person")).groupBy("person").agg(F.count(F.lit(1)).alias("friends"))
    one = F.struct(F.col("fa.friends"), F.col("a").alias("person"))
    other = F.struct(F.col("fb.friends"), F.col("b").alias("person"))
    pointed = (
        links.join(friends.alias("fa"), F.col("a") == F.col("fa.person"))
        .join(friends.alias("fb"), F.col("b") == F.col("fb.person"))
        .select(F.least(one, other)["person"].alias("src"), F.greatest(one, other)["person"].alias("dst"))
    )
    triangles = friend_pairs(pointed, edges_per_task).join(links, ["a", "b"])
    inside = triangles.select(F.explode(F.array("via", "a", "b")).alias("person")).groupBy("person").agg(F.count(F.lit(1)).alias("links"))
    people = _owner_lists(lines, line_col).select(F.col("src").alias("person")).unionAll(edges.select("dst")).distinct()
    count, found = F.coalesce("friends", F.lit(0)).cast("long"), F.coalesce("links", F.lit(0)).cast("long")
    return people.join(friends, "person", "left").join(inside, "person", "left").select(
        "person", count.alias("friends"), found.alias("links"),
        F.when(count > 1, found / (count * (count - 1) / 2)).alias("clustering"),
    )
