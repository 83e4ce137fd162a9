"""Language identification with a convolutional network over bytes.

Bytes are folded into 64 symbols (letters without case, the bytes of non-ASCII characters,
one symbol for everything else). Filters over 2, 3 and 4 symbols are pooled by their
maximum over a window of fixed length, and a softmax layer gives each language's
probability. A text is cut into windows, and its probabilities are the mean over them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.adam import Adam
from quarry.llm.batches import slices, utf8
from quarry.llm.columns import helper_columns
from quarry.llm.samples import in_holdout, labelled_sample
from quarry.sources import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SYMBOLS = 64
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    letters = np.arange(26)
    table[letters + ord("a")] = table[letters + ord("A")] = letters + 1
    high = np.arange(128, 256)
    table[high] = 27 + high % 37
    return table


SYMBOL = _symbols()


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class ByteCnn:
    """The trained network; ``windows`` are rows of ``WINDOW`` symbols."""

    def __init__(self, languages: list[str], seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.params = {f"w{n}": draw.normal(0, 0.3, (n, SYMBOLS, FILTERS)).astype(np.float32) for n in WIDTHS}
        self.params["bias"] = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.params["out"] = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.params["prior"] = np.zeros(len(languages), np.float32)

    def fit(self, windows: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 64) -> ByteCnn:
        """Learn from windows of texts drawn evenly, so that long texts don't outweigh short ones."""
        draw, adam = np.random.default_rng(2), Adam(self.params, 0.01)
        for _ in range(steps):
            texts = draw.integers(0, len(labels), batch)
            rows = draw.integers(first[texts], first[texts + 1])
            x, p = windows[rows], self.params
            peaks, at = [], []
            for n in WIDTHS:
                response = sum(p[f"w{n}"][j][x[:, j : WINDOW - n + 1 + j]] for j in range(n))
                at.append(response.argmax(axis=1))
                peaks.append(np.take_along_axis(response, at[-1][:, None], 1)[:, 0])
            pooled = np.concatenate(peaks, axis=1) + p["bias"]
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ p["out"] + p["prior"])
            error[np.arange(batch), labels[texts]] -= 1
            error /= batch
            back = (error @ p["out"].T) * (pooled > 0)
            grads = {"out": hidden.T @ error, "prior": error.sum(axis=0), "bias": back.sum(axis=0)}
            for i, n in enumerate(WIDTHS):
                grad = np.zeros_like(p[f"w{n}"])
                for j in range(n):
                    np.add.at(grad[j], (x[np.arange(batch)[:, None], at[i] + j], np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
                grads[f"w{n}"] = grad
            adam.update(grads)
        return self

    def _tables(self) -> tuple[np.ndarray, ...]:
        """Responses to each pair of symbols, which halves the look-ups."""
        w2, w3, w4 = (self.params[f"w{n}"] for n in WIDTHS)
        pair = lambda a, b: (a[:, None] + b[None]).reshape(SYMBOLS * SYMBOLS, FILTERS)
        return pair(w2[0], w2[1]), pair(w3[0], w3[1]), w3[2], pair(w4[0], w4[1]), pair(w4[2], w4[3])

    def predict(self, windows: np.ndarray, rows: int = 128) -> np.ndarray:
        """Each window's probability of every language."""
        two, three, last, front, back = self._tables()
        out = []
        for low in range(0, len(windows), rows):
            x = windows[low : low + rows].astype(np.int64)
            pairs = x[:, :-1] * SYMBOLS + x[:, 1:]
            peaks = [
                two[pairs].max(axis=1),
                (three[pairs[:, :-1]] + last[x[:, 2:]]).max(axis=1),
                (front[pairs[:, :-2]] + back[pairs[:, 2:]]).max(axis=1),
            ]
            hidden = np.maximum(np.concatenate(peaks, axis=1) + self.params["bias"], 0)
            out.append(_softmax(hidden @ self.params["out"] + self.params["prior"]))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts, in order, and the index of each text's first window.

    The last window of a text is filled up with the symbol for non-letters.
    """
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    first = np.concatenate([[0], np.cumsum(counts)])
    flat = np.zeros(first[-1] * WINDOW, np.uint8)
    flat[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], np.diff(offsets))] = SYMBOL[data]
    return flat.reshape(-1, WINDOW), first


def train_language_model(docs: DataFrame, label_col: str = "lang", most: int = 2000) -> ByteCnn | None:
    """Fit the network on all windows of at most ``most`` labelled texts; None if there are no labels."""
    sample = labelled_sample(docs.where(F.col("text").rlike(r"\p{L}")), label_col, most)
    if not sample:
        return None
    languages = sorted({label for _, label in sample})
    data, offsets = utf8(pa.array([text for text, _ in sample], pa.string()))
    windows, first = cut_windows(data, offsets)
    labels = np.array([languages.index(label) for _, label in sample])
    return ByteCnn(languages).fit(windows, first, labels)


@helper_columns("_language")
def with_language(docs: DataFrame, model: ByteCnn | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text.

    Only the text is looked at, and all of it. NULL texts, texts without a letter, and all
    texts when there is no model, get ``und`` with score 0. Columns already named
    ``lang_pred`` or ``score`` are replaced; all other columns and rows stay.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        data, offsets = utf8(texts)
        for low, high in slices(offsets):
            ends = offsets[low : high + 1]
            windows, first = cut_windows(data[ends[0] : ends[-1]], ends - ends[0])
            mean = np.add.reduceat(model.predict(windows), first[:-1]) / np.diff(first)[:, None]
            names += [model.languages[x] for x in mean.argmax(axis=1)]
            scores += np.clip(mean.max(axis=1), 0, 1).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = docs.withColumn("_language", predict(F.col(text_col)))
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(known, F.col("_language.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("_language.score")).otherwise(0.0),
    }).drop("_language")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~in_holdout()))
    found = with_language(docs.drop("lang"), model)
    return found.select("doc_id", in_holdout().alias("held_out"), "lang_pred", "score")
