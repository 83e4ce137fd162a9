"""Near-duplicate groups by min-max hashing of word shingles.

Each hash function yields both the smallest and the largest value over a document's
shingles, so a signature needs half as many functions. Four values make a band. Documents
that share a band are candidates, and a link needs the shingle sets themselves to overlap
by three quarters.

Documents with equal sets are one node throughout, so a group of copies costs no more than
its size. Within a band, every node is first compared with a few leaders. What that connects
needs no further comparison. Nodes of a band that are still apart may be many near copies
that all differ a little too much, so they are not compared pair by pair: their rarest
shingles tell which of them can be links at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import text_slices
from quarry.llm.columns import helper_columns
from quarry.llm.components import components
from quarry.llm.shingles import mix, shingle_sets
from quarry.session import work_dir
from quarry.sources import read_table

BANDS = 32
PER_BAND = 2  # hash functions, each with a minimum and a maximum
RARE = 100  # a shingle is rare if at most as many of the compared nodes have it
SKETCH = 16  # 64-bit numbers that hold the bits of a set
LIKE, OF = 75, 100
BROADCAST_ROWS = 1_000_000

SEEDS = mix(np.arange(1, BANDS * PER_BAND + 1, dtype=np.uint64))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The band hashes of each set, ``BANDS`` per row; every set needs a member."""
    bands = np.zeros((len(first) - 1, BANDS), np.uint64)
    for i, seed in enumerate(SEEDS):
        values = (hashes ^ seed) * (seed | np.uint64(1))
        low, high = np.minimum.reduceat(values, first[:-1]), np.maximum.reduceat(values, first[:-1])
        bands[:, i // PER_BAND] = mix(bands[:, i // PER_BAND] + low) + high
    return mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64))


def _describe(texts: pa.Array) -> pa.Array:
    """A digest of the shingle set, its size and the bands of each text."""
    sets, sizes, bands = [], [], []
    for data, offsets in text_slices(texts):
        hashes, first = shingle_sets(data, offsets)
        count = np.diff(first)
        full = np.flatnonzero(count)
        found = np.zeros((len(count), BANDS), np.uint64)
        sums = np.zeros((len(count), 2), np.uint64)
        if len(full):
            starts = np.append(first[full], len(hashes))
            found[full] = signatures(hashes, starts)
            sums[full, 0] = np.add.reduceat(mix(hashes), starts[:-1])
            sums[full, 1] = np.add.reduceat(mix(hashes ^ SEEDS[0]), starts[:-1])
        sets += [x.tobytes() for x in sums]
        sizes.append(count)
        bands.append(found)
    flat = np.concatenate(bands).view(np.int64).ravel() if bands else np.zeros(0, np.int64)
    ends = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
    return pa.StructArray.from_arrays(
        [pa.array(sets, pa.binary()), pa.array(np.concatenate(sizes) if sizes else [], pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
        ["set", "size", "bands"],
    )


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for part in text_slices(texts):
        hashes, first = shingle_sets(*part)
        yield from np.split(hashes, first[1:-1])


def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts overlap enough."""
    found = []
    for one, other in zip(_sets(left), _sets(right), strict=True):
        both = len(np.intersect1d(one, other, assume_unique=True))
        found.append(OF * both >= LIKE * (len(one) + len(other) - both))
    return pa.array(found, pa.bool_())


def _shingles(texts: pa.Array) -> pa.Array:
    """The shingle set of each text as a list, and a bit string with a bit set for each of them."""
    sets, bits = list(_sets(texts)), np.zeros((len(texts), SKETCH * 64), bool)
    for own, shingles in zip(bits, sets, strict=True):
        own[mix(shingles) % np.uint64(SKETCH * 64)] = True
    lists = []
    for flat, sizes in ((np.concatenate([np.zeros(0, np.uint64), *sets]), [len(x) for x in sets]), (np.packbits(bits, axis=1), [SKETCH] * len(sets))):
        ends = np.cumsum([0, *sizes], dtype=np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel().view(np.int64))))
    return pa.StructArray.from_arrays(lists, ["shingles", "bits"])


def _sized(keys: DataFrame) -> DataFrame:
    """Narrow rows, cheap to read twice, to join with wide ones: sent to all tasks if they are few, else shuffled."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose shingle sets overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = texts.join(_sized(wanted), "node", "left_semi")
    sides = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    sides = sides.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
    return sides.where(F.arrow_udf(_alike, "boolean")("left", "right")).select("a", "b")


def _sizes_allow(a: str, b: str) -> F.Column:
    return OF * F.least(a, b) >= LIKE * F.greatest(a, b)


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands whose nodes are in several components, and each band's largest."""
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shares = placed.groupBy("band", "component").count().groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
    return placed.join(shares.where("n > 1").select("band", "main"), "band")


def _possible(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes in different components of ``apart`` that can be links.

    Linked sets have three quarters of either set in common. So if each set is ordered from
    its rarest shingle to its most frequent one, they share a shingle in the first quarter.
    If a rare one is shared there, it brings the pair together, and no rare shingle brings
    many together. The first one that they share must also leave enough after it in both.
    Otherwise all that the two share is frequent, and only nodes of a band
    that have enough frequent shingles for a link are paired. In any case a shingle whose bit
    the other set lacks is not in it, which rules out most pairs before texts are compared.
    """
    nodes = apart.select("node", "size", "component").distinct()
    sets = F.arrow_udf(_shingles, "shingles array<bigint>, bits array<bigint>")("text")
    sets = texts.join(_sized(nodes), "node").select("node", "size", "component", sets.alias("set")).checkpoint()
    shingles, sketches = sets.select("node", "size", "component", F.explode("set.shingles").alias("shingle")), sets.select("node", "set.bits")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    of_node = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(of_node) + F.row_number().over(of_node.orderBy("held", "shingle"))
    ranked = shingles.join(counts, "shingle").select("*", place.alias("place"), F.count_if(F.col("held") > RARE).over(of_node).alias("frequent"))
    ranked = ranked.where(OF * (F.col("place") - 1) <= (OF - LIKE) * F.col("size")).checkpoint()

    def covers(overlap: F.Column) -> F.Column:
        return (OF + LIKE) * overlap >= LIKE * (F.col("a.size") + F.col("b.size"))

    lacking = sum(F.bit_count(F.col("a.bits")[i].bitwiseAND(F.bitwise_not(F.col("b.bits")[i]))) for i in range(SKETCH))

    def pairs(rows: DataFrame, key: str, bound: F.Column) -> DataFrame:
        rows = rows.join(sketches, "node")
        one, other = (rows.select(key, F.struct(*[c for c in rows.columns if c != key]).alias(side)) for side in "ab")
        apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & covers(F.col("a.size") - lacking)
        return one.join(other, key).where(apart & _sizes_allow("a.size", "b.size") & bound).select("a.node", F.col("b.node").alias("other"))

    enough = covers(F.least("a.frequent", "b.frequent"))
    left = covers(1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")))
    # nodes may share many bands, and are paired in the first of them
    once = F.col("band") == F.array_min(F.array_intersect("a.bands", "b.bands"))
    frequent = ranked.where(F.col("held") > RARE).select("node", "frequent").distinct()
    frequent = apart.groupBy("node").agg(F.collect_set("band").alias("bands")).join(frequent, "node").join(apart, "node")
    found = pairs(ranked.where(F.col("held") <= RARE), "shingle", left).unionAll(pairs(frequent, "band", enough & once))
    return found.toDF("a", "b").distinct()


def _linked(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes that are linked with another.

    ``nodes`` has ``node``, ``size`` and ``bands``; ``texts`` has ``node`` and ``text``. Every
    band draws a leader, so a node meets up to ``BANDS`` of them. What is still apart then is
    compared where a link is possible.
    """
    members = nodes.select("node", "size", F.explode("bands").alias("band")).repartition("band")
    crowded = members.groupBy("band").count().where("count > 1").select("band")
    members = members.join(crowded, "band").select("band", "node", "size").checkpoint()
    drawn = F.min_by(F.struct("node", "size"), F.xxhash64("node"))
    led = members.join(members.groupBy("band").agg(drawn.alias("lead")), "band").where((F.col("node") != F.col("lead.node")) & _sizes_allow("size", "lead.size"))
    led = led.select(F.least("lead.node", "node").alias("a"), F.greatest("lead.node", "node").alias("b")).distinct().checkpoint()
    groups = components(_confirmed(led, texts))
    between = _possible(_placed(members, groups).checkpoint(), texts).join(led, ["a", "b"], "left_anti").checkpoint()
    return components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionAll(_confirmed(between, texts)))


@helper_columns("_found", "_row", "_id", "_kept")
def with_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row.

    ``component_id`` is the smallest id among the documents reachable over links, and
    ``kept`` is true for one row of each group, one that has this id. NULL and blank texts
    have no shingles and are linked with nothing. Rows with equal ids are separate
    documents; a NULL id never names a group that has another. Columns of these three names
    are replaced.

    The rows are written once and texts are shuffled only where a link is in question.
    """
    spark = docs.sparkSession
    plain = docs.drop("n_shingles", "component_id", "kept")
    describe = F.arrow_udf(_describe, "set binary, size int, bands array<bigint>")
    path = work_dir(spark, "near-duplicates")
    plain.withColumn("_found", describe(F.col(text_col))).withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)

    narrow = rows.select(F.col("_row").alias("row"), F.col(id_col).alias("id"), F.col("_found.set").alias("set"), F.col("_found.size").alias("size")).where("size > 0")
    best = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("best")
    sets = narrow.groupBy("set").agg(F.min("row").alias("node"), F.count("*").alias("n"), best).checkpoint()
    firsts = _sized(sets.select("node"))
    node = F.col("_row").alias("node")
    nodes = rows.select(node, F.col("_found.size").alias("size"), F.col("_found.bands").alias("bands")).join(firsts, "node", "left_semi")
    groups = _linked(nodes, rows.select(node, F.col(text_col).alias("text")))

    placed = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shared = placed.groupBy("component").agg(F.min("best").alias("best"), F.sum("n").alias("n")).where("n > 1").select("component", "best")
    owners = placed.select("set", "component").join(shared, "component").select("set", "best")
    decided = narrow.join(owners, "set").select(F.col("row").alias("_row"), F.col("best.id").alias("_id"), (F.col("row") == F.col("best.row")).alias("_kept")).checkpoint()
    return rows.join(_sized(decided), "_row", "left").select(
        *[F.col(c) for c in plain.columns],
        F.col("_found.size").cast("long").alias("n_shingles"),
        F.when(F.col("_kept").isNull(), F.col(id_col)).otherwise(F.col("_id")).alias("component_id"),
        F.coalesce("_kept", F.lit(True)).alias("kept"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return with_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
