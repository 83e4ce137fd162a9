"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled. A document is cut into passages; each is described by
the bytes it uses and by how often it repeats itself, and encoded by a small layer. Gated
attention weighs the passages, and the weighted mean of their codes is scored. The
attention learns which passages decide, so a document with one spoilt stretch can be told
from a clean one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.adam import Adam
from quarry.llm.batches import text_slices
from quarry.llm.samples import in_holdout, labelled_sample, labelled_texts
from quarry.sources import read_table

PASSAGE = 512
KINDS = 40
REPEAT_BINS = 512
CODES, GATES = 16, 8
LOWEST_GOOD = 0.7


def _kinds() -> np.ndarray:
    """One kind per ASCII sign, and shared ones for letters, digits and control characters."""
    table = np.zeros(256, np.uint8)
    signs = [c for c in range(33, 127) if not chr(c).isalnum()]
    table[signs] = 8 + np.arange(len(signs)) % (KINDS - 8)
    for chars, kind in (("abcdefghijklmnopqrstuvwxyz", 1), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), ("0123456789", 3), (" ", 4), ("\n", 5)):
        table[[ord(c) for c in chars]] = kind
    table[128:192], table[192:] = 6, 7
    return table


KIND = _kinds()


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, in order, and the index of each text's first passage.

    Features are the share of each kind of byte, the share of four-byte stretches that
    occur often in the passage, and how full the passage is. An empty text is one empty
    passage.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)])
    total = int(first[-1])
    at = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    passage = at // PASSAGE + np.repeat(first[:-1], sizes)
    held = np.bincount(passage, minlength=total)
    shares = np.bincount(passage * KINDS + KIND[data], minlength=total * KINDS).reshape(total, KINDS)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    bins = (four * np.uint32(0x9E3779B1)) >> np.uint32(23)
    repeats = np.bincount(passage * REPEAT_BINS + bins, minlength=total * REPEAT_BINS).reshape(total, REPEAT_BINS)
    often = np.where(repeats > 8, repeats, 0).sum(axis=1)
    scale = np.maximum(held, 1)[:, None]
    # square roots spread out the small shares of rare signs
    features = np.concatenate([np.sqrt(shares / scale), often[:, None] / scale, held[:, None] / PASSAGE], axis=1)
    return features.astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionScorer:
    """The trained network: passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (KINDS + 2, CODES), "shift": (CODES,), "tanh": (CODES, GATES), "gate": (CODES, GATES), "weigh": (GATES,), "score": (CODES,), "prior": (1,)}
        self.params = {k: draw.normal(0, 0.3, shape) for k, shape in shapes.items()}

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        codes = np.tanh(features @ p["encode"] + p["shift"])
        tanh, gate = np.tanh(codes @ p["tanh"]), _sigmoid(codes @ p["gate"])
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        logits = (tanh * gate) @ p["weigh"]
        weight = np.exp(logits - np.maximum.reduceat(logits, first[:-1])[owner])
        weight /= np.add.reduceat(weight, first[:-1])[owner]
        pooled = np.add.reduceat(codes * weight[:, None], first[:-1])
        return {"codes": codes, "tanh": tanh, "gate": gate, "owner": owner, "weight": weight, "pooled": pooled, "score": _sigmoid(pooled @ p["score"] + p["prior"])}

    def predict(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each document's probability of label 1."""
        return self._forward(features, first)["score"]

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64) -> AttentionScorer:
        draw, adam, p = np.random.default_rng(4), Adam(self.params, 0.01), self.params
        for _ in range(steps):
            docs = draw.integers(0, len(labels), batch)
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            x, starts = features[rows], np.concatenate([[0], np.cumsum(first[docs + 1] - first[docs])])
            f = self._forward(x, starts)
            error = (f["score"] - labels[docs]) / batch
            to_pooled = error[:, None] * p["score"]
            spread = to_pooled[f["owner"]]
            to_weight = (spread * f["codes"]).sum(axis=1)
            to_logit = f["weight"] * (to_weight - np.add.reduceat(to_weight * f["weight"], starts[:-1])[f["owner"]])
            to_tanh = to_logit[:, None] * p["weigh"] * f["gate"] * (1 - f["tanh"] ** 2)
            to_gate = to_logit[:, None] * p["weigh"] * f["tanh"] * f["gate"] * (1 - f["gate"])
            to_codes = spread * f["weight"][:, None] + to_tanh @ p["tanh"].T + to_gate @ p["gate"].T
            to_sum = to_codes * (1 - f["codes"] ** 2)
            adam.update({
                "encode": x.T @ to_sum, "shift": to_sum.sum(axis=0), "tanh": f["codes"].T @ to_tanh, "gate": f["codes"].T @ to_gate,
                "weigh": (f["tanh"] * f["gate"]).T @ to_logit, "score": f["pooled"].T @ error, "prior": error.sum(keepdims=True),
            })
        return self


def train_quality_model(labelled: DataFrame, label_col: str = "quality", most: int = 3000) -> AttentionScorer | None:
    """Fit the scorer on all passages of at most ``most`` labelled texts, as many of either label.

    None if there are no labels.
    """
    return fit_quality(labelled_sample(labelled, label_col, most))


def fit_quality(sample: list[tuple[str, int]]) -> AttentionScorer | None:
    """Fit the scorer on all passages of texts with their labels; None without any."""
    if not sample:
        return None
    parts = list(text_slices(pa.array([text for text, _ in sample], pa.string())))
    found = [passages(*part) for part in parts]
    counts = np.concatenate([np.diff(first) for _, first in found])
    labels = np.array([label for _, label in sample], np.float64)
    return AttentionScorer().fit(np.concatenate([x for x, _ in found]), np.concatenate([[0], np.cumsum(counts)]), labels)


def with_quality(docs: DataFrame, model: AttentionScorer | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, 0 to 1: how likely label 1 is, judged from the whole text alone.

    NULL is scored like the empty text, and without a model every score is 0.5. A column
    already named ``score_col`` is replaced; all other columns and rows stay.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.predict(*passages(*part)) for part in text_slices(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col)))


def quality_model(spark: SparkSession, folder: str, most: int = 3000) -> AttentionScorer | None:
    """The scorer learned from at most ``most`` of ``labels``, without the held-out quarter of documents."""
    labels = read_table(spark, folder, "labels").where(~in_holdout())
    return fit_quality(labelled_texts(read_table(spark, folder, "documents"), labels, "quality", most)[0])


def quality_scores(spark: SparkSession, folder: str, threshold: float = LOWEST_GOOD) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from ``threshold`` on."""
    docs = with_quality(read_table(spark, folder, "documents").select("doc_id", "text"), quality_model(spark, folder))
    return docs.select("doc_id", in_holdout().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
