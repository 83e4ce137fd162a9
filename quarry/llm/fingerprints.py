"""Locality-sensitive text fingerprints: quartile digests of hashed byte triplets.

Each text's byte triplets are counted in 256 buckets. A bucket is coded by the quartile of
its count among the text's buckets (two bits), so edits that touch a part of a text move
few codes. The length is coded on a logarithmic scale. Two digests are compared by a
bounded sum of code differences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import text_slices

BUCKETS = 256
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
LENGTH_STEP = np.log(1.1)
DIGEST_BYTES = 2 + BUCKETS // 4


def digests(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``DIGEST_BYTES`` bytes per text; see the module's description."""
    rows, size = len(offsets) - 1, len(data)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(rows, dtype=np.int64) * BUCKETS, sizes)
    left = np.repeat(offsets[1:], sizes) - np.arange(size)
    counts = np.zeros(rows * BUCKETS, np.int64)
    for salt, (i, j, k) in enumerate(TRIPLETS, start=1):
        mixed = padded[i : i + size] * np.uint32(0x9E3779B1) ^ padded[j : j + size] * np.uint32(0x85EBCA77) ^ padded[k : k + size] * np.uint32(0xC2B2AE3D) * np.uint32(salt)
        mixed ^= mixed >> np.uint32(15)
        bucket = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(24)
        inside = left > k
        counts += np.bincount((row + bucket)[inside], minlength=rows * BUCKETS)
    counts = counts.reshape(rows, BUCKETS)
    ranked = np.sort(counts, axis=1)
    codes = sum((counts > ranked[:, [BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    length = np.round(np.log1p(sizes) / LENGTH_STEP).astype(">u2")
    return np.concatenate([length.view(np.uint8).reshape(rows, 2), packed], axis=1)


def with_fingerprint(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Add the digest of the whole text as a lower-case hex string.

    Equal texts have equal digests; NULL counts as the empty text. A column already named
    ``fingerprint_col`` is replaced; all other columns and rows stay.
    """

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes().hex() for part in text_slices(texts) for x in digests(*part)], pa.string())

    return docs.withColumn(fingerprint_col, fingerprint(F.col(text_col)))


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for those that differ as much as unrelated ones or more.

    A bucket adds the distance of its quartiles, 0 to 3. Codes drawn at random differ by
    1.25 on average, which is the bound. A length that differs by a factor of two costs
    about a tenth.
    """
    apart = np.zeros(len(left))
    for shift in (0, 2, 4, 6):
        a, b = left[:, 2:] >> shift & 3, right[:, 2:] >> shift & 3
        apart += np.abs(a.astype(np.int8) - b.astype(np.int8)).sum(axis=1)
    lengths = [x[:, 0].astype(int) * 256 + x[:, 1] for x in (left, right)]
    apart = apart / (1.25 * BUCKETS) + np.abs(lengths[0] - lengths[1]) / 70
    return np.clip(1 - apart, 0, 1)


def with_likeness(pairs: DataFrame, left_col: str, right_col: str, likeness_col: str) -> DataFrame:
    """Add the likeness, 0 to 1, of the two digests in each row; NULL if either is NULL."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        whole = [(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)]
        known = [(bytes.fromhex(a), bytes.fromhex(b)) for a, b in whole if a is not None and b is not None]
        sides = [np.frombuffer(b"".join(x), np.uint8).reshape(-1, DIGEST_BYTES) for x in zip(*known, strict=True)] or [np.zeros((0, DIGEST_BYTES), np.uint8)] * 2
        found = iter(likeness(*sides).tolist())
        return pa.array([None if a is None or b is None else next(found) for a, b in whole], pa.float64())

    return pairs.withColumn(likeness_col, compare(F.col(left_col), F.col(right_col)))
