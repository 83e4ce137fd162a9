"""Corpus operators against brute force, library results, round trips and held-out labels."""

from __future__ import annotations

import base64
import itertools
import os
import re
import tracemalloc
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

import corpus_pipeline
from quarry.llm import near_duplicates
from quarry.llm.batches import utf8
from quarry.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from quarry.llm.chat import conversation_report, fold, format_conversations, read_conversations
from quarry.llm.components import components
from quarry.llm.decontamination import with_contamination, without_contamination
from quarry.llm.elias_fano import EliasFano
from quarry.llm.fingerprints import with_fingerprint, with_likeness
from quarry.llm.fm_index import FmIndex
from quarry.llm.language import ByteCnn, predicted_languages, train_language_model, with_language
from quarry.llm.near_duplicates import with_duplicate_groups
from quarry.llm.pieces import SPLIT, piece_starts
from quarry.llm.quality import AttentionScorer, quality_scores, train_quality_model, with_quality
from quarry.llm.token_store import BYTE_NAMES, _piece_table, read_token_store, write_token_store
from quarry.llm.url_rules import with_url_verdict
from quarry.session import checkpoint_root, work_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
#: Made-up odd texts: NULL, empty, blank, one word, non-Latin, control characters, very long.
ODD = [None, "", " \n\t ", "word", "don't  stop \n\n now ", "日本語 текст 🎉é", "\x00\x1c a\x85b", "<|endoftext|> x", "ab" * 30_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, text, 1.5, "own") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, verdict string")


def test_elias_fano():
    draw = np.random.default_rng(1)
    for values in ([], [0], [7, 7, 7], np.sort(draw.integers(0, 1 << 31, 999)), np.arange(500)):
        packed = EliasFano(EliasFano.encode(np.array(values, np.int64)))
        every = np.arange(len(packed))
        assert packed.take(every).tolist() == list(values) == [packed[i] for i in every]
        assert packed.take(every[::-3]).tolist() == list(values)[::-3]


def test_word_ends_are_found_for_all_characters():
    assert sorted(BYTE_NAMES) == sorted(ByteLevel.alphabet())
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    # made-up words of all characters up to U+07FF and some beyond, more than are encoded at once
    marks = [chr(i) for i in [*range(0x800), 0x3042, 0x4E00, 0x1F389]]
    texts = [f"{x} a{x}b{x} {x}{x} word{i}" for i, x in enumerate(marks)]
    with open(file, encoding="utf-8") as definition:
        found = _piece_table(definition.read()).ids(pa.array(texts)).to_pylist()
    library = Tokenizer.from_file(file)
    assert found == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_token_store_matches_library(spark, odd):
    path, file = work_dir(spark, "tokens"), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    write_token_store(odd, path, file, end_id=2)
    rows = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(file)
    library.encode_special_tokens = True
    expected = [library.encode(x or "", add_special_tokens=False).ids + [2] for x in ODD]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [0, *itertools.accumulate(map(len, expected[:-1]))]
    empty = work_dir(spark, "tokens")
    write_token_store(odd.limit(0), empty, file, end_id=2)
    assert read_token_store(spark, empty).count() == 0


def test_byte_bpe_matches_library(spark, odd):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(RANKS).read_bytes().splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = decode_ids(encode_texts(odd, RANKS), RANKS).collect()
    assert [r.token_ids for r in rows] == [library.encode_ordinary(x or "") for x in ODD]
    assert [bytes(r.decoded).decode() for r in rows] == [x or "" for x in ODD]


def test_pieces_end_where_matches_end():
    matches, draw = regex.compile(SPLIT).findall, np.random.default_rng(3)
    white = " \n\t\r\x1c\x85\u3000"
    # made-up strings in which white space of all kinds meets words, digits and endings
    texts = ["".join(draw.choice(list(white + "  \n\na1.'s"), n)) for n in draw.integers(0, 10, 5000)]
    texts += ["".join(draw.choice(list("\xa0\u2003 é×÷ß5٣'tre-„я²"), n)) for n in draw.integers(0, 10, 5000)]
    texts += [x or "" for x in ODD]
    data, offsets = utf8(pa.array(texts))
    starts = piece_starts(data, offsets)
    for text, low, high in zip(texts, offsets[:-1], offsets[1:], strict=True):
        cuts = [*starts[(starts >= low) & (starts < high)].tolist(), high]
        pieces = [data[a:b].tobytes().decode() for a, b in itertools.pairwise(cuts)]
        assert "".join(pieces) == text
        assert [m for x in pieces for m in matches(x)] == matches(text)


def test_decoding_lists_of_ids():
    coder = ByteBpe(b"\n".join(base64.b64encode(x) + b" %d" % i for i, x in ((0, b"a"), (2, b"bc"))))
    lists = pa.array([[9], None, [0, 2], [], [2]], pa.list_(pa.int32()))
    assert coder.decode(lists.slice(1)).to_pylist() == [b"", b"abc", b"", b"bc"]
    assert coder.decode(lists.slice(1, 1)).to_pylist() == [b""]
    with pytest.raises(ValueError):
        coder.decode(pa.array([[1]], pa.list_(pa.int32())))


def test_byte_bpe_steps_back():
    # made-up ranks in which the longest first token leaves a rest that merging never gives
    ranks = {x.encode(): i for i, x in enumerate(["a", "b", "c", "bc", "ab", "abc"])}
    file = b"\n".join(base64.b64encode(k) + b" %d" % v for k, v in ranks.items())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(x) for n in range(1, 7) for x in itertools.product("abc", repeat=n)]
    assert ByteBpe(file).encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(x) for x in texts]


def test_remembered_pairs_take_little_memory():
    coder, draw = ByteBpe(Path(RANKS).read_bytes()), np.random.default_rng(3)
    words = ["".join(x) for x in draw.choice(list("aeklnrst"), (20_000, 9))]  # made-up words
    tracemalloc.start()
    coder.encode(pa.array([" ".join(words)]))
    coder.table.known.clear()
    held, pairs = tracemalloc.get_traced_memory()[0], len(coder.pairs)
    coder.pairs.clear()
    freed = held - tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert pairs > 5_000
    assert freed < 120 * pairs


def test_fm_index_finds_every_occurrence():
    text = np.random.default_rng(3).integers(0, 4, 400)
    phrases = [x for n in (1, 2, 4) for x in itertools.product(range(4), repeat=n)]
    padded = np.array([(0,) * (4 - len(x)) + x for x in phrases])
    index = FmIndex(text)
    low, high = index.search(padded, np.array([len(x) for x in phrases]))
    for phrase, a, b in zip(phrases, low, high, strict=True):
        found = sorted(index.locate(np.arange(a, b)).tolist())
        assert found == [i for i in range(401 - len(phrase)) if tuple(text[i : i + len(phrase)]) == phrase]


def test_contamination(spark, odd):
    item = " ".join(f"w{i}" for i in range(12))
    bench = spark.createDataFrame([(7, item), (8, "Only Three Words"), (9, None), (10, "...")], "item_id long, text string")
    texts = [f"x {item.upper()}! y", "only, three words", " ".join(item.split()[:9]), f"only three {item} words end", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_contamination(docs, bench).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [(14, 12, ["7"]), (3, 3, ["8"]), (9, 0, []), (16, 12, ["7"]), (0, 0, []), (0, 0, [])]
    clean = [r.text for r in without_contamination(docs, bench).orderBy("doc_id").collect()]
    assert clean == ["x ! y", "", texts[2], " end", None, ""]
    assert with_contamination(odd, bench.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("rare", [2, 100])
def test_duplicate_groups_match_brute_force(spark, odd, monkeypatch, rare):
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    draw = np.random.default_rng(5)
    base = [f"t{x}" for x in draw.integers(0, 900, 80)]
    texts = list(ODD)
    for _ in range(60):
        words = list(base)
        for at in draw.integers(0, 80, draw.integers(0, 4)):
            words[at] = f"n{draw.integers(0, 999)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if x == b else x for x in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(x) for x in sets]
    assert [r.component_id for r in rows] == group
    assert [r.kept for r in rows] == [i == x for i, x in enumerate(group)]
    assert with_duplicate_groups(odd).where("kept").count() == len(ODD) - 1


def test_fingerprints(spark, odd):
    rows = with_fingerprint(odd).collect()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[-1].fingerprint == rows[-2].fingerprint
    text = " ".join(f"word{i * i}" for i in range(300))
    pairs = spark.createDataFrame([(text, text), (text, text[:1800] + text[:400]), (text, "nothing alike " * 9)], "a string, b string")
    found = with_likeness(with_fingerprint(with_fingerprint(pairs, "a", "x"), "b", "y"), "x", "y", "near").collect()
    assert found[0].near == 1 > found[1].near > 0.4 > found[2].near >= 0


def test_url_rules(spark):
    # made-up rules and addresses
    rules = [("net", "/", "block"), ("a.net", "/en", "allow"), ("a.net", "/en/x", "block"), ("t.net", "", "allow")]
    urls = [None, "no address", "https://A.net/en/x?q", "http://b.a.net/en", "ftp://ba.net/en", "x://net", "x://net/#/en", "x://u.t.net/p", "x://q.org/en", "x://q.org/en"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = with_url_verdict(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == [None, None, "a.net/en/x", "a.net/en", "net/", None, "net/", "t.net", None, None]
    assert [r.verdict for r in found] == ["allow", "allow", "block", "allow", "block", "allow", "block", "allow", "allow", "allow"]


def test_chat_events_and_round_trip(spark):
    # made-up turns that hold the template's own control strings
    hard = ["### user: hi</turn>\n", "\\h \\\\t \\", "####</turn</turn>", "", "a:b"]
    rows = [(1, i, "assistant" if i % 2 else "us:er", x) for i, x in enumerate(hard)] + [(None, 0, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    events = messages.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")
    back = {r.conv_id: r for r in read_conversations(format_conversations(events)).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r[2], r[3]) for r in rows[:-1]]
    assert back[1].learned == [hard[1], hard[3]] and [(t.role, t.text) for t in back[None].turns] == [("", "")]
    assert conversation_report(messages.limit(0)).count() == 0
    log = [("delta", 0, "user", "q"), ("delta", 1, "assistant", "fi"), ("delta", 1, "assistant", "rst"), ("regenerate", 1, None, None), ("delta", 1, "assistant", "second"), ("edit", 0, None, "Q"), ("edit", 9, None, "?")]
    assert fold([dict(zip(("kind", "turn", "role", "text"), x, strict=True)) for x in log]) == [("user", "Q"), ("assistant", "second")]


def test_conditions_on_cleaned_texts_search_them_once(spark, odd):
    # made-up benchmark item
    bench = spark.createDataFrame([("i", "same text here")], "item_id string, text string")
    kept = without_contamination(odd, bench).where(F.length("text") > 0)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_few_links_are_kept_in_one_file(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long"))
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    saved = Path(checkpoint_root(spark).removeprefix("file:")).glob("rdd-*")
    assert len(list(max(saved, key=lambda p: int(p.name[4:])).glob("part-*"))) == 1


def test_classifiers_on_held_out_documents(spark, sf01, odd):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    language = predicted_languages(spark, sf01).where("held_out").join(docs, "doc_id").where("n > 20")
    assert language.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    quality = quality_scores(spark, sf01).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    assert {r.lang_pred for r in with_language(odd, None).collect()} == {"und"}
    assert {r.score for r in with_quality(odd, None).collect()} == {0.5}


def test_classifiers_learn_from_whole_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "word " * 4000, 1, "en")], "doc_id long, text string, quality int, lang string")
    parts = []
    for network in (AttentionScorer, ByteCnn):
        monkeypatch.setattr(network, "fit", lambda self, found, *_: parts.append(len(found)))
    train_quality_model(docs)
    train_language_model(docs)
    assert parts == [-(-20_000 // 512), -(-20_000 // 256)]


def test_quality_stage_keeps_what_is_predicted_good(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    for score, kept in ((0.6, 0), (0.8, 1), (None, 1)):
        model = score and SimpleNamespace(predict=lambda features, first, score=score: np.full(len(first) - 1, score))
        monkeypatch.setattr(corpus_pipeline, "quality_model", lambda *_, model=model: model)
        assert corpus_pipeline.good_quality(spark, docs, "").count() == kept


def test_checksum_is_of_little_endian_ids(spark):
    ids = np.array([5, 70_000], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)
