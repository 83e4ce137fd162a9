"""Vector codes and ranked search against plain loops, toxicity against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import lexical_search, vector_codes
from quarry.llm.k2_treap import K2Treap
from quarry.llm.lexical_search import best_documents
from quarry.llm.toxicity import LOWEST_TOXIC, toxicity_scores, train_toxicity_model, with_toxicity
from quarry.llm.vector_codes import coded_vectors, with_codes


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int) -> tuple[list[list[int]], list[int], list]:
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = [[math.floor(256 * x) for x in v] for v in vectors]
    width = len(rows[0]) // parts
    cut = [[tuple(r[p * width : (p + 1) * width]) for p in range(parts)] for r in rows]
    books = [[r[p] for r in cut[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for number in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda j, p=p, r=r: (apart(r[p], books[p][j]), j)) for p in range(parts)] for r in cut]
        if number == rounds:
            return codes, [sum(apart(r[p], books[p][c[p]]) for p in range(parts)) for r, c in zip(cut, codes, strict=True)], books
        for p in range(parts):
            for j in range(len(books[p])):
                ball = [r[p] for r, c in zip(cut, codes, strict=True) if c[p] == j]
                if ball:
                    books[p][j] = tuple(sum(x) // len(ball) for x in zip(*ball, strict=True))


def test_codes_equal_a_full_comparison(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + draw.normal(size=8) * 0.2).round(2).tolist() for i in range(150)]
    vectors[20:30] = [vectors[3]] * 10  # repeated rows
    left_out = [None, [], [1.0] * 7, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [None] + [0.0] * 7]
    rows = [(i, v, "x", i) for i, v in enumerate(vectors)] + [(-1 - i, v, "y", 0) for i, v in enumerate(left_out) if v != [1.0] * 7] + [(999, left_out[2], "y", 0)]
    monkeypatch.setattr(vector_codes, "SLICE_ROWS", 7)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string, parts long").repartition(5)
    coded, books = with_codes(frame, parts=4, entries=10, rounds=2)
    assert coded.columns == ["vec_id", "row", "parts", "code", "error"]
    found = sorted(coded.collect())
    codes, errors, expected = plain_codes(vectors, 4, 10, 2)
    assert [r.vec_id for r in found] == [r.parts for r in found] == list(range(150))
    assert [list(r.code) for r in found] == codes
    assert [r.error for r in found] == errors
    assert books.entries.tolist() == [[list(x) for x in p] for p in expected]
    assert with_codes(frame.limit(0))[0].count() == 0


def test_label_errors_are_sums_over_labels(spark, sf001):
    coded = coded_vectors(spark, sf001).toPandas()
    kept = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label").toPandas().merge(coded, on="vec_id")
    assert len(kept) == len(coded) > 0
    assert (kept.groupby("label", dropna=False).error.transform("sum") == kept.label_error).all()


def test_grid_gives_the_largest_sums():
    draw = np.random.default_rng(2)
    for rows, columns, cells in ((1, 1, 1), (5, 40, 60), (30, 300, 2000), (3, 1000, 900)):
        place = draw.choice(rows * columns, min(cells, rows * columns), replace=False)
        values = draw.integers(1, 9, len(place))
        full = np.zeros((rows, columns), np.int64)
        full[place // columns, place % columns] = values
        grid = K2Treap(place // columns, place % columns, values)
        item, row = np.repeat(np.arange(7), min(3, rows)), np.concatenate([draw.choice(rows, min(3, rows), replace=False) for _ in range(7)])
        times = draw.integers(1, 3, len(row))
        found = [list(zip(*x, strict=True)) for x in [[a.tolist() for a in grid.best_columns(item, row, times, 20)]]][0]
        sums = [times[item == i] @ full[row[item == i]] for i in range(7)]
        assert sorted(found) == sorted((i, c, int(s[c])) for i, s in enumerate(sums) for c in np.lexsort((np.arange(columns), -s))[:20] if s[c] > 0)


def plain_search(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    """Every document scored for every item."""
    terms = lambda text: [w.lower() for w in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())]
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held, out = Counter(w for _, c in counted for w in c), []
    for name, text in items:
        scores = []
        for doc, c in counted:
            size = 75 + 25 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * size)) for w in terms(text) if c[w])
            scores += [(-score, doc)] if score > 0 else []
        out += [(name, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:most])]
    return out


def test_search_equals_scoring_everything(spark, monkeypatch):
    draw = np.random.default_rng(6)
    words = np.array([f"w{i}" for i in range(60)] + ["Été", "日本", "don't", "A1"])
    texts = [" ".join(draw.choice(words, n, p=np.arange(64, 0, -1) / 2080)) for n in draw.integers(1, 60, 300)]
    texts[7:12] = [None, "", " .,; ", texts[0], texts[0].upper()]
    docs = list(enumerate(texts))
    items = [(f"i{n}", " ".join(draw.choice(words, 6))) for n in range(25)] + [("none", None), ("unknown", "zzz"), ("twice", "w5 w5 w9")]
    # small blocks and grids, so that several of each are searched and merged
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 600)
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, terms int").repartition(6)
    asked = spark.createDataFrame(items, "item_id string, text string")
    assert sorted(map(tuple, best_documents(frame, asked).collect())) == sorted(plain_search(docs, items, 20))
    assert best_documents(frame.limit(0), asked).count() == best_documents(frame, asked.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark, sf01):
    found = toxicity_scores(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("toxic is not null").toPandas()
    assert (found.predicted == found.toxic).mean() > 0.9
    assert found[found.toxic == 1].score.mean() > found[found.toxic == 0].score.mean() + 0.4


@pytest.fixture(scope="module")
def made_up_model():
    # made-up texts in which one invented word marks the toxic ones
    draw = np.random.default_rng(8)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    clean = [" ".join(draw.choice(words, 40)) for _ in range(200)]
    return train_toxicity_model([(t.replace(t.split()[9], "Grumpf", 1), 1) for t in clean[:100]] + [(t, 0) for t in clean[100:]])


def test_toxic_words_are_located(spark, made_up_model):
    texts = [None, "", "  ", "wordab Ünd grumpf, wordcd 🎉 GRUMPF", "wordab wordcd wordef", "x" * 100_000]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, chance string")
    rows = sorted(with_toxicity(frame, made_up_model, spans_col="spans").collect())
    assert [r.chance for r in rows] == ["own"] * 6
    assert [[texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows] == [[], [], [], ["grumpf", "GRUMPF"], [], []]
    assert [r.score >= LOWEST_TOXIC for r in rows] == [False, False, False, True, False, False]
    assert with_toxicity(frame, None).select(F.max("score")).first()[0] == 0.5
    assert with_toxicity(frame.limit(0), made_up_model).count() == 0
