"""Multi-stage batch jobs with explicit input and output locations.

Every job reads raw line files (plain or compressed), quarantines lines it cannot
parse instead of failing, writes its outputs as text or Parquet, and returns its
result as a DataFrame. Jobs that replace an earlier output say so; all others refuse
to overwrite.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import date_label, format_rank_state
from quarry.operators import cells as cell_ops
from quarry.operators import friends as fof
from quarry.operators import pagerank as pr
from quarry.operators import text as text_ops
from quarry.operators import weather as weather_ops
from quarry.sources import text as io
from quarry.sources.cell_store import CellStore

# Raw line files end lines at LF only, so a stray carriage return stays in the line
# and is judged by the parser like any other character.
RAW = "\n"

# ---------------------------------------------------------------- word counts


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count whitespace words of every line file below ``input_path``.

    Writes ``word TAB count`` lines to ``output_path``, replacing an earlier output,
    and returns ``word, count`` read back from what was written.
    """
    counts = text_ops.word_count(io.read_lines(spark, input_path, RAW), "value")
    io.write_key_value(counts, output_path, "word", "count", replace=True)
    back = io.read_key_value(spark, output_path)
    return back.select(F.col("key").alias("word"), F.col("value").cast("long").alias("count"))


def word_count_spaces_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count single-space words of every line file; write ``(word,count)`` lines.

    Returns ``word, count``. Words may hold TABs or carriage returns, so the result is
    returned from the counts rather than re-parsed from the written lines.
    """
    counts = text_ops.word_count_spaces(io.read_lines(spark, input_path, RAW), "value").cache()
    io.write_tuples(counts, output_path)
    return counts


# ---------------------------------------------------------------- TF-IDF


@dataclass
class TfIdfOutputs:
    """Where the stages of a TF-IDF run were written."""

    rejects: str
    term_frequency: str  # doc_id TAB term TAB tf lines, plus the corpus-size file
    document_frequency: str  # term TAB df lines
    vectors: str  # doc_id TAB term:weight ... lines


CORPUS_SIZE_PART = "part=corpus_size"
TERM_FREQUENCY_PART = "part=term_frequency"


def _stage_paths(out_dir: str) -> TfIdfOutputs:
    return TfIdfOutputs(
        rejects=f"{out_dir}/rejects",
        term_frequency=f"{out_dir}/term_frequency",
        document_frequency=f"{out_dir}/document_frequency",
        vectors=f"{out_dir}/vectors",
    )


def _write_vectors(weights: DataFrame, path: str) -> None:
    vectors = text_ops.term_vectors(weights)
    io.write_lines(vectors.select(F.concat_ws("\t", "doc_id", "vector").alias("value")), path)


def tfidf_job(
    spark: SparkSession, lines: DataFrame, dictionary: DataFrame, out_dir: str, idf: str = "floor"
) -> DataFrame:
    """The three-stage TF-IDF job: term frequencies with N, document frequencies, vectors.

    ``lines`` has ``line_id, line``. Rejected lines go to ``rejects`` with their reason.
    Stage outputs are text: ``term_frequency/part=term_frequency`` holds ``doc_id TAB
    term TAB tf`` lines and ``term_frequency/part=corpus_size`` the line ``count TAB N``;
    ``document_frequency`` holds ``term TAB df`` and ``vectors`` one line per post id.
    Returns ``doc_id, term, weight``.
    """
    out = _stage_paths(out_dir)
    parsed = text_ops.parse_posts(lines)
    rejects = parsed.where(~F.col("accepted")).select(
        F.concat_ws("\t", F.col("line_id").cast("string"), F.lit("short_line"), "line").alias("value")
    )
    io.write_lines(rejects, out.rejects)
    docs = parsed.where("accepted").select("line_id", "doc_id", "text")
    n = text_ops.corpus_size(docs).first()[0]
    tf = text_ops.term_frequency(text_ops.corpus_terms(docs, dictionary)).cache()
    io.write_lines(
        tf.select(F.concat_ws("\t", "doc_id", "term", F.col("tf").cast("string")).alias("value")),
        f"{out.term_frequency}/{TERM_FREQUENCY_PART}",
    )
    io.write_lines(
        spark.createDataFrame([(f"count\t{n}",)], "value string"), f"{out.term_frequency}/{CORPUS_SIZE_PART}"
    )
    dfreq = text_ops.document_frequency(tf)
    io.write_key_value(dfreq, out.document_frequency, "term", "df", replace=False)
    weights = text_ops.tf_idf(tf, spark.read.text(out.document_frequency).select(
        F.substring_index("value", "\t", 1).alias("term"),
        F.substring_index("value", "\t", -1).cast("long").alias("df"),
    ), n, idf)
    _write_vectors(weights, out.vectors)
    return weights.select("doc_id", "term", "weight")


def tfidf_scoring_from_saved(
    spark: SparkSession, stage_dir: str, vectors_path: str, idf: str = "floor"
) -> DataFrame:
    """Run only the last TF-IDF stage from saved term and document frequencies.

    Reads ``term_frequency`` (skipping the corpus-size file by its path), the corpus
    size, and ``document_frequency`` below ``stage_dir``; writes vectors to
    ``vectors_path`` and returns ``doc_id, term, weight``.
    """
    out = _stage_paths(stage_dir)
    tf_lines = io.read_excluding(spark, out.term_frequency, CORPUS_SIZE_PART, on="path")
    fields = F.split("value", "\t", -1)
    tf = tf_lines.select(
        F.get(fields, 0).alias("doc_id"), F.get(fields, 1).alias("term"), F.get(fields, 2).cast("long").alias("tf")
    )
    n_line = io.read_lines(spark, f"{out.term_frequency}/{CORPUS_SIZE_PART}").first().value
    n = int(n_line.split("\t")[1])
    dfreq = io.read_key_value(spark, out.document_frequency).select(
        F.col("key").alias("term"), F.col("value").cast("long").alias("df")
    )
    weights = text_ops.tf_idf(tf, dfreq, n, idf)
    _write_vectors(weights, vectors_path)
    return weights.select("doc_id", "term", "weight")


# ---------------------------------------------------------------- weather


def hottest_days_job(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, outputs: int = 3, k: int = 2
) -> DataFrame:
    """Parse reading files, quarantine bad lines, pick each month's hottest days.

    Bad lines are written to ``quarantine_path`` as ``reason TAB line``. The chosen days
    are written as ``label TAB temp`` lines into ``output_path/route=<(year+month) mod
    outputs>``. Returns ``year, month, rank, day, temp, label, route``.
    """
    lines = io.read_lines(spark, input_path, RAW).select(F.col("value").alias("line"))
    parsed = weather_ops.parse_readings(lines).cache()
    io.write_lines(
        parsed.where(F.col("reason").isNotNull()).select(F.concat_ws("\t", "reason", "line").alias("value")),
        quarantine_path,
    )
    valid = parsed.where(F.col("reason").isNull()).select("ts", "temp")
    top = weather_ops.top_days_per_month(weather_ops.daily_max(valid), k)
    result = top.select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "day", "temp",
        F.concat_ws("-", "year", "month", "day").alias("label"),
        weather_ops.route_of("year", "month", outputs).alias("route"),
    ).cache()
    io.write_routed(result.select(F.concat_ws("\t", "label", F.col("temp").cast("string")).alias("value"), "route"), "route", output_path)
    return result


def monthly_climate_job(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Compare each month's daily maxima with those of the same month in 1991 to 2020.

    Lines that fail parsing are written to ``quarantine_path`` with their ``line_id`` and reason.
    """
    weather_ops.rejected_lines(lines).write.parquet(quarantine_path)
    return weather_ops.monthly_climate(weather_ops.daily_max(weather_ops.load_readings(lines)))


# ---------------------------------------------------------------- friends


def friend_recommendation_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Friend lists in (plain, gzip or bzip2), ``a_b TAB mutual`` bzip2 lines out.

    Replaces an earlier output. Returns ``a, b, mutual, pair``.
    """
    edges = fof.friend_edges(io.read_compressed(spark, input_path, RAW), "value")
    recs = fof.recommend_friends(edges).withColumn("pair", F.concat_ws("_", "a", "b")).cache()
    io.write_compressed(
        recs.select(F.concat_ws("\t", "pair", F.col("mutual").cast("string")).alias("value")),
        output_path, "bzip2", mode="overwrite",
    )
    return recs


# ---------------------------------------------------------------- PageRank


def _state_writer(graph: pr.LinkGraph, state_dir: str):
    links = pr.out_links(graph).cache()  # every round writes them, and they come from compressed text

    def write(rnd: int, state: DataFrame, total: int, mean: float, l1: float) -> None:
        lines = state.join(links, "id", "left").select(
            F.concat_ws("\t", "id", format_rank_state("rank", "links")).alias("value")
        )
        folder = f"{state_dir}/text/round={rnd:04d}-{uuid.uuid4().hex[:8]}"
        io.write_compressed(lines, folder, "bzip2")
        # the line is written last: a round without one was cut off and is never read
        done = state.sparkSession.createDataFrame([(f"{rnd}\t{total}\t{mean!r}\t{l1!r}\t{folder}",)], "value string")
        io.append_lines(done.coalesce(1), f"{state_dir}/progress")

    return write


def pagerank_job(
    spark: SparkSession,
    input_path: str,
    state_dir: str,
    tol: float = 0.001,
    max_rounds: int = 100,
    stop_after: int | None = None,
) -> pr.PageRankRun:
    """PageRank over link files, saving every round's state as bzip2 text.

    Round ``i`` is written to ``state_dir/text/round=<i>-<id>`` as ``id TAB rank TAB links``
    lines, with the round's change measures appended to ``state_dir/progress``.
    Raises if ``max_rounds`` pass without convergence; ``stop_after`` ends a run early
    so that :func:`pagerank_resume` can finish it.
    """
    graph = pr.build_graph(io.read_compressed(spark, input_path, RAW), "value")
    return _run_rounds(spark, graph, pr.initial_ranks(graph, 1.0), state_dir, 0, tol, max_rounds, stop_after)


def _run_rounds(spark, graph, ranks, state_dir, start, tol, max_rounds, stop_after) -> pr.PageRankRun:
    return pr.iterate(
        graph, ranks, start_round=start, tol=tol, max_rounds=max_rounds,
        stop_after=stop_after, on_round=_state_writer(graph, state_dir), fail_at_limit=True,
    )


def last_saved_round(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """Number and state lines of the last round that was written in full."""
    fields = F.split("value", "\t")
    done = spark.read.text(f"{state_dir}/progress").select(fields[0].cast("int").alias("round"), fields[4].alias("folder"))
    last = done.agg(F.max(F.struct("round", "folder"))).first()[0]
    if last is None:
        raise FileNotFoundError(f"no finished round below {state_dir}")
    return last["round"], io.read_compressed(spark, last["folder"], RAW)


def pagerank_resume(
    spark: SparkSession, state_dir: str, tol: float = 0.001, max_rounds: int = 100
) -> pr.PageRankRun:
    """Continue a stopped run from the last round saved as text in ``state_dir``.

    The graph is rebuilt from the saved state lines (each names a page's links), so the
    original input is not needed; the round count continues from the saved round.
    """
    last_round, saved = last_saved_round(spark, state_dir)
    state = pr.parse_rank_state(saved)
    graph = pr.graph_from_adjacency(state.select("id", "links"))
    ranks = state.select("id", "rank")
    return _run_rounds(spark, graph, ranks, state_dir, last_round, tol, max_rounds, None)


# ---------------------------------------------------------------- bulk load


def bulk_load_job(
    spark: SparkSession,
    input_path: str,
    store_root: str,
    quarantine_path: str,
    ts: int,
) -> DataFrame:
    """Load ``row key TAB url TAB name`` files into a cell store as ``f1`` cells.

    Short lines go to ``quarantine_path`` as ``line id TAB line``. Accepted lines become
    cells with version ``ts`` and sequence numbers above the store's, rising with the
    line's position in the input; they are written sorted into row-key ranges and
    appended to the store's current version (creating the store if missing). Returns
    ``row_key, url, name`` of each key's last accepted line, whatever the store hides.
    """
    raw = numbered_lines(spark, input_path)
    rejected = cell_ops.rejected_load_lines(raw)
    io.write_lines(rejected.select(F.concat_ws("\t", F.col("line_id").cast("string"), "line").alias("value")), quarantine_path)
    store = CellStore(spark, store_root)
    first_seq = cell_ops.next_seq(store.read()) if store.exists() else 1
    cells = cell_ops.loaded_cells(cell_ops.rows_to_cells(raw), ts, first_seq)
    store.append(cells)
    return loaded_rows(raw)


def numbered_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """``line_id, line``: lines numbered from 0 in file-name order, then file order.

    Lines are numbered within each block of a file that one task reads, and each block is
    offset by the lines before it, so only one count per block is ever put in order.
    """
    lines = spark.read.option("lineSep", RAW).text(input_path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    sizes = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("file", "block")) - F.col("_n")
    numbered = lines.withColumn("_pos", F.row_number().over(Window.partitionBy("file", "block").orderBy("_at")))
    return numbered.join(sizes.select("file", "block", before.alias("_offset")), ["file", "block"]).select(
        (F.col("_offset") + F.col("_pos") - 1).cast("long").alias("line_id"), "line"
    )


def loaded_rows(raw: DataFrame) -> DataFrame:
    """``row_key, url, name`` of the last accepted line of each key."""
    cells = cell_ops.rows_to_cells(raw)
    newest = lambda name: F.max_by(F.when(F.col("qualifier") == name, F.col("value")), F.when(F.col("qualifier") == name, F.col("line_id"))).alias(name)
    return cells.groupBy("row_key").agg(newest("url"), newest("name"))


# ---------------------------------------------------------------- compaction


def cell_compaction_job(spark: SparkSession, store: CellStore, policy: DataFrame) -> DataFrame:
    """Compact the store's current log into a new version, verify it, then switch.

    The new version drops writes no read can see (see :func:`quarry.operators.cells.compact`).
    Before readers are switched, the newest-version reads of both versions are compared
    row by row; any difference aborts the switch.
    Returns the new current log.
    """
    old = store.read()
    path = store.write_version(cell_ops.compact(old, policy))
    new = spark.read.parquet(path).select(*cell_ops.LOG_COLUMNS)
    # Each read has one row per column, so rows that both agree on come in twos, NULL keys included.
    reads = cell_ops.scan_latest(old, policy).unionAll(cell_ops.scan_latest(new, policy))
    differing = reads.groupBy(*cell_ops.READ_COLUMNS).count().where("count != 2").limit(1).count()
    if differing:
        raise RuntimeError(f"compacted log at {path} reads differently; readers not switched")
    store.switch(path)
    return store.read()
