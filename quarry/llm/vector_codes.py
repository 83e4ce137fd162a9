"""Short codes for vectors: every part of a vector becomes the index of a codebook entry.

The codebooks are learned by ball k-means. The parts that an entry was last nearest to form
its ball. No other entry can be nearer to a part than its own one unless the two entries are
at most twice as far apart as the part is from its own. A ball's radius therefore tells which
entries are neighbours at all, parts near the middle need no comparison, and the rings around
it each bring in one more neighbour. All distances are whole numbers, so nothing is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE, LARGEST = 256, 1 << 24
SLICE_ROWS = 4096
FEW_LABELS = 1_000_000


def scaled(vectors: pa.Array, size: int) -> pa.Array:
    """Each vector as ``size`` little-endian 32-bit numbers; NULL if it can't be coded."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    out = []
    for low in range(0, len(vectors), SLICE_ROWS):
        part = vectors.slice(low, SLICE_ROWS)
        fits = part.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size
        flat = part.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)  # NULL is NaN here
        fits[fits] = np.isfinite(flat).all(axis=1)
        flat = flat[np.isfinite(flat).all(axis=1)]
        whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype("<i4")
        rows = iter(whole)
        out += [next(rows).tobytes() if fit else None for fit in fits]
    return pa.array(out, pa.binary())


class Codebooks:
    """The entries of every part position, as an array of positions, entries and components."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        positions, count, _ = entries.shape
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3).reshape(positions * count, count)
        apart[np.arange(positions * count), np.tile(np.arange(count), positions)] = -1  # an entry is its own first neighbour
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, 1)

    def assign(self, vectors: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part and its squared distance; ties go to the lower index.

        ``codes`` says which ball each part is in. Any code gives the right result, and the
        code of the round before saves most of the work.
        """
        positions, count, width = self.entries.shape
        parts = vectors.reshape(-1, width).astype(np.int64)
        first = np.tile(np.arange(positions) * count, len(vectors))
        entries = self.entries.reshape(-1, width)
        best = codes.ravel().astype(np.int64)
        ball = first + best
        own = ((parts - entries[ball]) ** 2).sum(axis=1)
        least = own.copy()
        radius = np.zeros(len(entries), np.int64)
        np.maximum.at(radius, ball, own)
        neighbours = (self.apart <= 4 * radius[:, None]).sum(axis=1)
        open_parts = np.flatnonzero(neighbours[ball] > 1)
        for ring in range(1, int(neighbours.max(initial=1))):
            open_parts = open_parts[self.apart[ball[open_parts], ring] <= 4 * own[open_parts]]
            if not len(open_parts):
                break
            other = self.order[ball[open_parts], ring]
            distance = ((parts[open_parts] - entries[first[open_parts] + other]) ** 2).sum(axis=1)
            nearer = (distance < least[open_parts]) | (distance == least[open_parts]) & (other < best[open_parts])
            found = open_parts[nearer]
            best[found], least[found] = other[nearer], distance[nearer]
        return best.reshape(codes.shape).astype(np.uint8), least.reshape(codes.shape)

    def digest(self) -> str:
        """SHA-256 of all components as comma-joined decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind).reshape(len(column), -1)


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` (``row``, ``parts`` and ``code``) with new codes and the ``error`` of each vector."""

    @F.arrow_udf("code binary, error bigint")
    def assign(parts: pa.Array, codes: pa.Array) -> pa.Array:
        found, errors = [], []
        for low in range(0, len(parts), SLICE_ROWS):
            new, distances = books.assign(_matrix(parts.slice(low, SLICE_ROWS), "<i4"), _matrix(codes.slice(low, SLICE_ROWS), "u1"))
            found += [x.tobytes() for x in new]
            errors += distances.sum(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(found, pa.binary()), pa.array(errors, pa.int64())], ["code", "error"])

    return rows.select("row", "parts", assign("parts", "code").alias("found")).select("row", "parts", "found.code", "found.error")


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the floored mean of its parts; unused ones stay.

    Tasks add up their own parts, so at most one row per component leaves each of them.
    """
    positions, count, width = books.entries.shape

    def sums(batches):
        totals, used = np.zeros((positions * count, width), np.int64), np.zeros(positions * count, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                ball = (_matrix(part.column(1), "u1") + np.arange(positions) * count).ravel()
                np.add.at(totals, ball, _matrix(part.column(0), "<i4").reshape(-1, width))
                used += np.bincount(ball, minlength=len(used))
        held = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(held, width)), pa.array(np.tile(np.arange(width), len(held))), pa.array(totals[held].ravel()), pa.array(np.repeat(used[held], width))],
            names=["entry", "at", "total", "used"],
        )

    found = rows.select("parts", "code").mapInArrow(sums, "entry long, at long, total long, used long")
    entries = books.entries.reshape(-1, width).copy()
    for entry, at, total, used in found.groupBy("entry", "at").agg(F.sum("total"), F.sum("used")).collect():
        entries[entry, at] = total // used
    return Codebooks(entries.reshape(books.entries.shape))


def with_codes(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks | None]:
    """Replace ``vector_col`` by ``code`` (a byte per part) and ``error``; also give the codebooks.

    A component x counts as floor(256 * x), within 24 bits. The codebooks start as the parts
    of the vectors with the smallest ids (equal ids by their vectors, NULL ids last), and are
    moved ``rounds`` times. ``error`` is the sum of squared distances to the entries. Vectors
    that are NULL, hold a NULL or non-finite component, or differ in length from the one with
    the smallest id are left out; ``parts`` must divide that length. Without any vector there
    are no codebooks. Repeated rows all stay, and so do other columns, except ones named
    ``code`` or ``error``.

    Every round is written to the shared checkpoint folder. Only the codebooks pass the driver.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-codes")
    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in (vector_col, "code", "error")]
    whole = vectors.where(F.expr(f"`{vector_col}` is not null and size(`{vector_col}`) > 0 and forall(`{vector_col}`, x -> x is not null and abs(x) < double('infinity'))"))
    ids, values = F.col(id_col), F.col(vector_col)
    first = whole.orderBy(ids.asc_nulls_last(), values).select(F.size(values)).first()
    if first is None:
        return vectors.limit(0).select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), None
    size = first[0]
    if size % parts:
        raise ValueError(f"{parts} parts don't divide vectors of {size} components")
    narrow = F.arrow_udf(lambda x: scaled(x, size), "binary")
    smallest = whole.where(F.size(values) == size).orderBy(ids.asc_nulls_last(), values).limit(entries)
    start = np.stack([np.frombuffer(r[0], "<i4") for r in smallest.select(ids, values).select(narrow(values)).collect()]).astype(np.int64)
    books = Codebooks(start.reshape(len(start), parts, size // parts).transpose(1, 0, 2).copy())

    rows = vectors.select(F.struct(*kept).alias("row"), narrow(values).alias("parts")).where("parts is not null").withColumn("code", F.lit(bytes(parts)))
    for number in range(rounds + 1):
        _assigned(rows, books).write.option("compression", "zstd").parquet(f"{path}/{number}")
        rows = spark.read.parquet(f"{path}/{number}")
        if number < rounds:
            books = _moved(rows, books)
    return rows.select("row.*", "code", "error"), books


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector of ``embeddings``, its error and that of all vectors of its label."""
    coded, books = with_codes(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.checkpoint()
    if totals.count() <= FEW_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest() if books else hashlib.sha256().hexdigest()).alias("codebooks_sha256")
    )
