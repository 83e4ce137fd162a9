"""Toxic words and documents by a linear-chain conditional random field.

Every word is toxic or clean. What a word says for either comes from the word itself and from
how it begins, so that inflected and compound forms are known too; what its neighbours say
comes from the transitions. Forward and backward passes give the probability that a word is
toxic. A document's score follows from how many toxic words are expected in it, in all and for
its length.

A text is cut into chains of equal length, which are worked through side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.adam import Adam
from quarry.llm.batches import text_slices
from quarry.llm.samples import in_holdout, labelled_texts
from quarry.llm.shingles import BASE, BASE_INVERSE, mix
from quarry.sources import read_table

CHAIN = 64
STARTS = (3, 4, 5, 6, 7, 8, 9)  # bytes of a word's beginning; only of longer words
SLOTS = 1 << 22  # of hashed features
TEXTS = 300  # counted together
LEAST_TEXTS = 3  # that hold a feature which gets a weight
LOWEST_TOXIC = 0.3
TELLING = 2.5  # log of how much more frequent a feature is in toxic documents

WORDY = np.zeros(256, bool)
WORDY[[*range(ord("a"), ord("z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True


class Words:
    """The words of some texts: their features, their places in bytes, and each text's first."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = WORDY[data]
        new = np.zeros(len(data) + 1, bool)
        new[offsets] = True  # a word ends with its text
        before = np.concatenate([[False], inside[:-1]]) & ~new[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~new[1:]
        self.start, self.end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        powers = np.cumprod(np.full(len(data), BASE), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * (data.astype(np.uint64) + np.uint64(1)), dtype=np.uint64)])
        back = np.cumprod(np.full(len(data), BASE_INVERSE), dtype=np.uint64)[self.start]
        self.features = np.zeros((len(self.start), len(STARTS) + 1), np.int32)
        for i, length in enumerate((0, *STARTS)):
            cut = self.start + length if length else self.end
            longer = cut < self.end if length else np.ones(len(cut), bool)
            hashes = mix((sums[np.minimum(cut, self.end)] - sums[self.start]) * back + np.uint64(i))
            # feature 0 stands for none
            self.features[:, i] = np.where(longer, (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1, 0)

    def __len__(self) -> int:
        return len(self.start)


def _chains(first: np.ndarray) -> tuple[np.ndarray, int]:
    """The place of each word in rows of ``CHAIN`` places, and how many rows there are."""
    counts = np.diff(first)
    rows = -(-counts // CHAIN)
    start = np.cumsum(rows) - rows
    return np.arange(first[-1]) - np.repeat(first[:-1] - start * CHAIN, counts), int(rows.sum())


class ChainTagger:
    """The conditional random field: weights of the ``known`` features and of the four transitions."""

    def __init__(self, known: np.ndarray, params: dict[str, np.ndarray] | None = None):
        self.known = known
        self.params = params or {"features": np.zeros(len(known) + 1), "bias": np.full(1, -4.0), "steps": np.zeros((2, 2))}
        self.places = np.zeros(SLOTS, np.int32)  # 0 for features without a weight
        self.places[known] = np.arange(1, len(known) + 1)

    def __reduce__(self):
        return ChainTagger, (self.known, self.params)  # the table of places is built anew where it is needed

    def _emissions(self, places: np.ndarray) -> np.ndarray:
        return np.clip(self.params["features"][places].sum(axis=1) + self.params["bias"][0], -30, 30)

    def _passes(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of toxic against clean from all words up to each one, and from all after it."""
        step = np.exp(self.params["steps"])
        forward, backward = np.empty_like(odds), np.ones_like(odds)
        forward[:, 0] = odds[:, 0]
        for t in range(1, odds.shape[1]):
            past = forward[:, t - 1]
            forward[:, t] = np.clip(odds[:, t] * (past * step[1, 1] + step[0, 1]) / (past * step[1, 0] + step[0, 0]), 1e-30, 1e30)
        for t in reversed(range(odds.shape[1] - 1)):
            next_ = odds[:, t + 1] * backward[:, t + 1]
            backward[:, t] = (next_ * step[1, 1] + step[1, 0]) / (next_ * step[0, 1] + step[0, 0])
        return forward, backward

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each word to be toxic; ``first`` holds each text's first word."""
        places, rows = _chains(first)
        odds = np.full(rows * CHAIN, 1e-13)  # places after a text's last word are clean
        odds[places] = np.exp(self._emissions(self.places[features]))
        forward, backward = self._passes(odds.reshape(rows, CHAIN))
        both = (forward * backward).ravel()[places]
        return both / (1 + both)

    def fit(self, features: np.ndarray, toxic: np.ndarray, steps: int = 300, batch: int = 256) -> ChainTagger:
        """Learn from full chains: hashed ``features`` of each of their words, and which words are toxic.

        Half of each batch are chains with a toxic word, if there are any.
        """
        draw, adam, p = np.random.default_rng(5), Adam(self.params, 0.05), self.params
        held, every = np.flatnonzero(toxic.any(axis=1)), np.arange(len(toxic))
        for _ in range(steps):
            rows = np.concatenate([draw.choice(x, batch // 2) for x in (held if len(held) else every, every)])
            x, y = self.places[features[rows]], toxic[rows].astype(float)
            odds = np.exp(self._emissions(x.reshape(-1, x.shape[2]))).reshape(y.shape)
            forward, backward = self._passes(odds)
            marginal = forward * backward / (1 + forward * backward)
            error = (marginal - y) / batch
            # expected transitions less those seen
            step, before, after = np.exp(p["steps"]), forward[:, :-1], odds[:, 1:] * backward[:, 1:]
            pairs = np.stack([np.full_like(before, step[0, 0]), after * step[0, 1], before * step[1, 0], before * after * step[1, 1]])
            pairs = (pairs / pairs.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)
            seen = np.bincount((2 * y[:, :-1] + y[:, 1:]).astype(int).ravel(), minlength=4).reshape(2, 2)
            grad = np.bincount(x.ravel(), np.repeat(error.ravel(), x.shape[2]), minlength=len(p["features"]))
            grad[0] = 0
            adam.update({"features": grad + 1e-6 * p["features"], "bias": error.sum(keepdims=True).reshape(1), "steps": (pairs - seen) / batch})
        return self


def telling_words(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words to learn as toxic when only whole documents are labelled, and the features worth a weight.

    Toxic words are those of toxic documents with a feature that is far more frequent in toxic
    documents than in others, and too often so for chance, given how many features there are.
    It must occur in a fiftieth of the toxic documents, which words of one copied text don't.
    """
    owner, held = np.repeat(np.arange(len(toxic)), np.diff(first)), np.zeros((2, SLOTS), np.int64)
    for low in range(0, len(toxic), TEXTS):
        part = slice(first[low], first[min(low + TEXTS, len(toxic))])
        pairs = np.unique(owner[part, None] * SLOTS + features[part])
        for x in (0, 1):
            held[x] += np.bincount(pairs[toxic[pairs // SLOTS] == x] % SLOTS, minlength=SLOTS)
    counts = [np.count_nonzero(toxic == x) for x in (0, 1)]
    both = held[0] + held[1]
    both[0] = 0  # stands for no feature
    ratio = np.log((held[1] + 0.5) / (counts[1] + 1)) - np.log((held[0] + 0.5) / (counts[0] + 1))
    share = counts[1] / len(toxic)
    # log of the chance that so many of the documents with a feature are toxic
    surprise = sum(held[x] * np.log(np.maximum(held[x], 1) / np.maximum(both, 1) / (share if x else 1 - share)) for x in (0, 1))
    known = both >= LEAST_TEXTS
    telling = known & (held[1] >= counts[1] // 50) & (ratio > TELLING) & (surprise > np.log(np.count_nonzero(known) + 1))
    return telling[features].any(axis=1) & (toxic[owner] == 1), np.flatnonzero(known)


def _evidence(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score rests on: toxic words expected in all and per word, and a constant."""
    total = np.diff(np.concatenate([[0], np.cumsum(marginals)])[first])
    total = np.maximum(total, 0)
    return np.stack([np.log1p(total), np.log((total + 0.01) / (np.diff(first) + 20)) / 4, np.ones(len(total))], axis=1)


class ToxicityModel:
    """A tagger of words and the weights that turn its marginals into document scores."""

    def __init__(self, tagger: ChainTagger, weights: np.ndarray):
        self.tagger, self.weights = tagger, weights

    def judge(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text and the marginal of each word."""
        marginals = self.tagger.marginals(words.features, words.first)
        return 1 / (1 + np.exp(-np.clip(_evidence(marginals, words.first) @ self.weights, -30, 30))), marginals


def _folded(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))


def train_toxicity_model(sample: list[tuple[str, int]], shares: dict[int, float] | None = None) -> ToxicityModel | None:
    """Learn from texts labelled 1 (toxic) or 0 as a whole; None without texts of both kinds.

    ``shares`` says how frequent each label is where the sample comes from; by default as in
    the sample.
    """
    labels = np.array([label for _, label in sample], np.int64)
    if len(set(labels.tolist())) < 2:
        return None
    parts = [Words(*part) for part in text_slices(_folded(pa.array([text for text, _ in sample], pa.string())))]
    words = np.concatenate([x.features for x in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x.first) for x in parts]))])
    toxic, known = telling_words(words, first, labels)
    places, rows = _chains(first)
    features = np.zeros((rows * CHAIN, len(STARTS) + 1), np.int32)
    tags = np.zeros(rows * CHAIN, bool)
    features[places], tags[places] = words, toxic
    tagger = ChainTagger(known).fit(features.reshape(rows, CHAIN, -1), tags.reshape(rows, CHAIN))

    evidence, weights = _evidence(tagger.marginals(words, first), first), {"weights": np.zeros(3)}
    ratio = np.array([(shares or {}).get(x, 1) / max(1, np.count_nonzero(labels == x)) if shares else 1 / len(labels) for x in (0, 1)])
    adam = Adam(weights, 0.05)
    for _ in range(2000):
        score = 1 / (1 + np.exp(-np.clip(evidence @ weights["weights"], -30, 30)))
        adam.update({"weights": evidence.T @ ((score - labels) * ratio[labels]) + 1e-4 * weights["weights"]})
    return ToxicityModel(tagger, weights["weights"])


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "score", spans_col: str | None = None) -> DataFrame:
    """Add ``score_col``, 0 to 1: how likely the whole text is toxic, judged from the text alone.

    With ``spans_col``, also add the toxic words: an array of ``start`` and ``end`` (in
    characters, the end not included) and ``chance``. NULL and blank texts are scored like a text
    without words and have no spans. Without a model every score is 0.5. Columns already named
    like the new ones are replaced; all other columns and rows stay.
    """
    span = "array<struct<start:int,end:int,chance:double>>"
    if model is None:
        return docs.withColumns({score_col: F.lit(0.5)} | ({spans_col: F.array().cast(span)} if spans_col else {}))

    def score(texts: pa.Array) -> pa.Array:
        found = [model.judge(Words(*part))[0] for part in text_slices(_folded(texts))]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_slices(_folded(texts)):
            words = Words(data, offsets)
            marginals = model.judge(words)[1]
            before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # characters, not bytes
            toxic = np.flatnonzero(marginals >= 0.5)
            text = np.searchsorted(offsets, words.start[toxic], side="right") - 1
            found: list[list] = [[] for _ in offsets[1:]]
            for i, word in zip(text.tolist(), toxic.tolist(), strict=True):
                start, end = (int(before[x] - before[offsets[i]]) for x in (words.start[word], words.end[word]))
                found[i].append({"start": start, "end": end, "chance": float(marginals[word])})
            out += found
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])))

    added = {score_col: F.arrow_udf(score, "double")(F.col(text_col))}
    if spans_col:
        added[spans_col] = F.arrow_udf(spans, span)(F.col(text_col))
    return docs.withColumns(added)


def toxicity_model(spark: SparkSession, folder: str, most: int = 3000) -> ToxicityModel | None:
    """The model learned from at most ``most`` labelled documents, without the held-out quarter."""
    labels = read_table(spark, folder, "labels").where(~in_holdout())
    return train_toxicity_model(*labelled_texts(read_table(spark, folder, "documents"), labels, "toxic", most))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = LOWEST_TOXIC) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = with_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return docs.select("doc_id", in_holdout().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
