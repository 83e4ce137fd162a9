"""Friend-of-friend and PageRank against worked examples, SQL and plain Python."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

import graph_oracle
from helpers import assert_same, duck, rows_of, sql_rows
from quarry.operators import friends as fof
from quarry.operators import pagerank as pr
from quarry.plans import graph as plans
from quarry.session import work_dir
from quarry.sources import read_table

FRIEND_LINES = [
    "ana ben cleo",
    "ben ana dov",
    "cleo ana dov eli",
    "dov ben cleo",
    "eli cleo",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_recommend_fixture(spark):
    edges = fof.friend_edges(lines_df(spark, FRIEND_LINES))
    got = {(r.a, r.b): r.mutual for r in fof.recommend_friends(edges).collect()}
    assert got == {("ben", "cleo"): 2, ("ana", "dov"): 2, ("ana", "eli"): 1, ("dov", "eli"): 1}


def test_messy_lists(spark):
    lines = ["a b b a  c", "a d", "x", "", " y z", "B a"]
    adj = {(r.src, r.dst) for r in fof.load_adjacency(lines_df(spark, lines)).collect()}
    assert adj == {("a", "b"), ("a", "c"), ("a", "d"), ("x", None), ("B", "a")}


def test_hot_owner_split_matches_single_task(spark):
    friends = [f"f{i:03d}" for i in range(60)]
    lines = lines_df(spark, ["hub " + " ".join(friends), "other f001 f002 f003"])
    edges = fof.friend_edges(lines)
    split = rows_of(fof.friend_pairs(edges, edges_per_task=7))
    whole = rows_of(fof.friend_pairs(edges, edges_per_task=10_000))
    assert split == whole
    assert sum(split.values()) == 60 * 59 // 2 + 3


@pytest.mark.parametrize(
    "name",
    [
        "load_adjacency", "pair_key", "friend_pairs", "exclude_direct",
        "mutual_friend_counts", "recommend_friends", "top_friend_suggestions",
    ],
)
def test_friend_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    assert_same(rows_of(getattr(plans, name)(spark, folder)), sql_rows(duck(folder), getattr(plans, f"{name.upper()}_SQL")))


LINKS = ["home\tshop\tnews", "shop\thome", "news\tshop\thelp", "help\thome\tnews\tshop"]


def test_pagerank_fixture(spark):
    graph = pr.build_graph(lines_df(spark, LINKS))
    run = pr.pagerank(graph, spark)
    rounds, expected = graph_oracle.run(LINKS)
    assert run.rounds == rounds
    got = {r.id: r.rank for r in run.ranks.collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[k], v, rel_tol=1e-12) for k, v in expected.items())
    uni = pr.pagerank(graph, spark, init="uniform", tol=0.01, criterion="l1")
    rounds, expected = graph_oracle.run(LINKS, init="uniform", tol=0.01, criterion="l1")
    assert uni.rounds == rounds
    got = {r.id: r.rank for r in uni.ranks.collect()}
    assert all(math.isclose(got[v], expected[v], rel_tol=1e-12) for v in expected)


def test_dangling_page(spark):
    graph = pr.build_graph(lines_df(spark, ["A\tB"]))
    start = pr.initial_ranks(graph, 0.5)
    got = {r.id: r.rank for r in pr.step(start, graph, pr.dangling_mass(start, graph)).collect()}
    assert math.isclose(got["A"], 0.2875) and math.isclose(got["B"], 0.7125)


def test_pagerank_matches_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = [r.line for r in read_table(spark, folder, "link_lines").collect()]
    rounds, expected = graph_oracle.run(lines)
    graph = plans.link_graph(spark, folder)
    run = pr.pagerank(graph, spark)
    assert run.rounds == rounds
    got = {r.id: r.rank for r in run.ranks.collect()}
    assert set(got) == set(expected)
    assert all(math.isclose(got[v], expected[v], rel_tol=1e-9) for v in expected)


def test_rank_state_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    state = plans.format_rank_state(spark, folder)
    lines = state.select(F.concat_ws("\t", "id", "state").alias("value"))
    parsed = {r.id: (r.rank, list(r.links)) for r in pr.parse_rank_state(lines).collect()}
    ranks = {r.id: r.rank for r in plans.pagerank_step(spark, folder).collect()}
    assert {k: v[0] for k, v in parsed.items()} == ranks
