"""Friend clustering, clicks from seeds and dictionary candidates against SQL and plain Python."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import pytest

from helpers import assert_same, duck, rows_of, sql_rows
from quarry.operators import clicks, friends
from quarry.operators import text as text_ops
from quarry.plans import graph as plans
from quarry.plans import text as text_plans


@pytest.mark.parametrize("name", ["friend_clustering", "clicks_from_seeds"])
def test_graph_reports_match_sql(spark, sf01, name):
    found = rows_of(getattr(plans, name)(spark, sf01))
    assert found
    assert_same(found, sql_rows(duck(sf01), getattr(plans, f"{name.upper()}_SQL")))


def lines_of(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_clustering_of_a_popular_person(spark):
    # made-up lists: everyone lists "hub", and neighbours on a ring list each other
    ring = [f"p{i:02d}" for i in range(30)]
    lines = lines_of(spark, *[f"{p} hub {ring[i - 1]}  {p}" for i, p in enumerate(ring)], "alone", "", " nobody x", "pair twin", "twin pair pair")
    found = {r.person: (r.friends, r.links, r.clustering) for r in friends.friend_clustering(lines, edges_per_task=4).collect()}
    assert found.pop("hub") == (30, 30, 30 / (30 * 29 / 2))
    assert found.pop("alone") == (0, 0, None)
    assert found.pop("pair") == found.pop("twin") == (1, 0, None)
    assert found == dict.fromkeys(ring, (3, 2, 2 / 3))


def test_clicks_over_chains_and_circles(spark):
    chain = [f"c{i}\tc{i + 1}" for i in range(12)]
    lines = lines_of(spark, *chain, "c12\tc0\t\tside", "c3\tside\tc3", "island\tbeach", "island\tbeach")
    seeds = spark.createDataFrame([("c0",), ("c0",), ("C5",), ("beach",)], "url string")
    found = {r.id: r.clicks for r in clicks.clicks_from(lines, seeds).collect()}
    assert found == {f"c{i}": i for i in range(13)} | {"side": 4, "island": None, "beach": 0}
    assert {r.clicks for r in clicks.clicks_from(lines, seeds.limit(0)).collect()} == {None}


def plain_candidates(texts: list[str], words: set[str]) -> dict:
    longest, terms, pairs = max(map(len, words), default=1), Counter(), Counter()
    for run in itertools.chain.from_iterable(re.findall("[一-鿿]+", t) for t in texts):
        cut, at = [], 0
        while at < len(run):
            size = next((n for n in range(longest, 1, -1) if run[at : at + n] in words and at + n <= len(run)), 1)
            cut.append(run[at : at + size])
            at += size
        terms.update(cut)
        pairs.update(itertools.pairwise(cut))
    t, p = sum(terms.values()), sum(pairs.values())
    return {(a, b, a + b): (n, (n / p) / ((terms[a] / t) * (terms[b] / t))) for (a, b), n in pairs.items()}


def test_candidates_match_plain_python(spark, sf001):
    texts = [r.text for r in text_plans.load_documents(spark, sf001).collect()]
    words = {r.term for r in spark.read.parquet(f"{sf001}/seg_terms.parquet").collect()}
    found = {(r.left_term, r.right_term, r.word): (r["count"], r.lift) for r in text_plans.dictionary_candidates(spark, sf001).collect()}
    expected = plain_candidates(texts, words)
    assert found.keys() == expected.keys() and not any(w in words for _, _, w in found)
    assert all(found[k][0] == n and found[k][1] == pytest.approx(lift) for k, (n, lift) in expected.items())


def test_long_text_is_cut_like_a_short_one(spark, monkeypatch):
    words = {"天地", "地人", "人天地", "一二三四"}
    dictionary = spark.createDataFrame([(w,) for w in words], "term string")
    text = "天地人天地一二三四一二人" * 9000  # longer than 100,000 characters, without punctuation
    docs = spark.createDataFrame([(1, "d", text), (2, "d", "天地 x 人"), (3, "d", "天")], "line_id long, doc_id string, text string")
    found = {(r.left_term, r.right_term, r.word): r["count"] for r in text_ops.dictionary_candidates(docs, dictionary).collect()}
    assert found == {k: n for k, (n, _) in plain_candidates([text, "天地 x 人", "天"], words).items()}
    monkeypatch.setattr(text_ops, "CUT", 3)  # words that lie across cuts are found as well
    short = spark.createDataFrame([(1, "d", text[:100])], "line_id long, doc_id string, text string")
    found = Counter(r.term for r in text_ops.segment_corpus(short, dictionary).collect())
    terms = defaultdict(int)
    for (a, _, _), (n, _) in plain_candidates([text[:100]], words).items():
        terms[a] += n
    assert all(found[t] >= n for t, n in terms.items()) and sum(found.values()) == sum(terms.values()) + 1
