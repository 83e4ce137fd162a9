"""PageRank over link lines.

A link line is a page followed by the pages it links to, separated by TABs. Exact
repeated lines count once; every link occurrence on a line is an edge, repeats and
self-links included; empty fields are skipped. Vertices are all pages and link
targets, and N counts them. A vertex without edges is dangling and spreads its rank
evenly over all vertices. One round maps ranks ``r`` to::

    r'(v) = (1 - d) / N + d * (sum over edges u->v of r(u) / outdeg(u)
                              + sum over dangling u of r(u) / N)

Execution: edges are reduced to ``(src, dst, multiplicity)``, partitioned by source
and cached once, so every round shuffles only the rank table (one row per vertex) and
the contributions, which are summed per target before their shuffle. Each round's
ranks are checkpointed into the shared checkpoint folder, so the plan does not grow
with the rounds and a lost executor costs at most the current round. Only a few
scalars per round (change measures and dangling mass) reach the driver, through an
``Observation``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import format_rank_state
from quarry.session import checkpoint_root

DAMPING = 0.85


def parse_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line, page, links``: each distinct line with its non-empty out-links in order."""
    fields = F.split(F.col("line"), "\t", -1)
    return (
        lines.select(F.col(line_col).alias("line"))
        .distinct()
        .select(
            "line",
            F.get(fields, 0).alias("page"),
            F.filter(F.slice(fields, 2, F.greatest(F.size(fields), F.lit(1))), lambda x: x != "").alias(
                "links"
            ),
        )
    )


@dataclass
class LinkGraph:
    """Vertices with out-degrees and multiplicity-weighted edges."""

    vertices: DataFrame  # id, outdeg
    edges: DataFrame  # src, dst, mult, outdeg
    n: int
    dangling: int
    links: DataFrame = field(repr=False, default=None)  # id, links (in line order)


def build_graph(lines: DataFrame, line_col: str = "line", partitions: int | None = None) -> LinkGraph:
    """Parse link lines into a cached graph, edges partitioned by source."""
    parsed = parse_links(lines, line_col)
    return graph_from_adjacency(parsed.select(F.col("page").alias("id"), "links", "line"), partitions)


def graph_from_adjacency(adjacency: DataFrame, partitions: int | None = None) -> LinkGraph:
    """Graph from ``id, links`` rows (several rows of one id add their links)."""
    spark = adjacency.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = adjacency.select(F.col("id").alias("src"), F.explode("links").alias("dst"))
    outdeg = raw.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    edges = (
        raw.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
        .join(outdeg, "src")
        .repartition(parts, "src")
        .cache()
    )
    ids = adjacency.select("id").unionByName(raw.select(F.col("dst").alias("id"))).distinct()
    vertices = (
        ids.join(outdeg.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.coalesce("outdeg", F.lit(0)).cast("long").alias("outdeg"))
        .repartition(parts, "id")
        .cache()
    )
    stats = vertices.agg(F.count(F.lit(1)), F.sum(F.when(F.col("outdeg") == 0, 1).otherwise(0))).first()
    return LinkGraph(vertices, edges, int(stats[0]), int(stats[1] or 0), adjacency)


def incoming(ranks: DataFrame, graph: LinkGraph) -> DataFrame:
    """``id, incoming``: sum of ``r(u) / outdeg(u)`` over edges into each target."""
    return (
        graph.edges.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("mult") * (F.col("rank") / F.col("outdeg"))).alias("incoming"))
    )


def incoming_rank(graph: LinkGraph, init: float = 1.0) -> DataFrame:
    """``id, rank, incoming`` at a constant starting rank; dangling shares excluded."""
    ranks = graph.vertices.select("id", F.lit(float(init)).alias("rank"))
    return ranks.join(incoming(ranks, graph), "id", "left").select(
        "id", "rank", F.coalesce("incoming", F.lit(0.0)).alias("incoming")
    )


def step(ranks: DataFrame, graph: LinkGraph, dangling_mass: float, damping: float = DAMPING) -> DataFrame:
    """One round: ``id, outdeg, old, rank`` from the ranks of every vertex.

    ``ranks`` has ``id, rank`` and, when it comes from a saved round, ``outdeg``; with
    ``outdeg`` present the vertex table is not joined again.
    """
    n = graph.n
    base = (1.0 - damping) / n
    spread = dangling_mass / n
    if "outdeg" in ranks.columns:
        with_old = ranks.select("id", "outdeg", F.col("rank").alias("old"))
    else:
        with_old = graph.vertices.join(ranks.select("id", F.col("rank").alias("old")), "id")
    return with_old.join(incoming(ranks, graph), "id", "left").select(
        "id",
        "outdeg",
        "old",
        (F.lit(base) + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0)) + F.lit(spread))).alias("rank"),
    )


def dangling_mass(ranks: DataFrame, graph: LinkGraph) -> float:
    """Sum of the ranks of dangling vertices."""
    got = (
        graph.vertices.where("outdeg = 0").join(ranks.select("id", "rank"), "id").agg(F.sum("rank")).first()[0]
    )
    return float(got or 0.0)


def initial_ranks(graph: LinkGraph, init: float | str = 1.0) -> DataFrame:
    """Every vertex at ``init``; ``'uniform'`` starts at ``1/N``."""
    value = 1.0 / graph.n if init == "uniform" else float(init)
    return graph.vertices.select("id", F.lit(value).alias("rank"))


@dataclass
class PageRankRun:
    """Result of an iterative run."""

    ranks: DataFrame  # id, rank
    rounds: int
    converged: bool
    last_total: int | None = None
    last_mean: float | None = None
    last_change: float | None = None
    history: list[tuple[int, int, float, float]] = field(default_factory=list)


def iterate(
    graph: LinkGraph,
    ranks: DataFrame,
    start_round: int = 0,
    tol: float = 0.001,
    criterion: str = "truncated",
    max_rounds: int = 100,
    stop_after: int | None = None,
    damping: float = DAMPING,
    on_round=None,
    fail_at_limit: bool = False,
) -> PageRankRun:
    """Run rounds from ``ranks`` (the state after ``start_round``) until convergence.

    ``criterion='truncated'`` stops when ``sum(floor(1000 |r' - r|)) / (1000 N)`` is
    below ``tol``; ``criterion='l1'`` stops when ``sum |r' - r|`` is below ``tol``.
    Each round is one job: an eager checkpoint into the session's shared checkpoint
    folder, which cuts the lineage, keeps the rank table's partitioning for the next
    round, and reports the round's change measures through an ``Observation``.
    ``on_round`` is called after each round with its number, the DataFrame of id, outdeg
    and rank, and the three change measures. ``stop_after`` ends the run early (unconverged) after that round number.
    After ``max_rounds`` the last ranks are returned, or an error raised with
    ``fail_at_limit``.
    """
    if criterion not in ("truncated", "l1"):
        raise ValueError("criterion must be 'truncated' or 'l1'")
    checkpoint_root(ranks.sparkSession)
    mass = dangling_mass(ranks, graph)
    history = []
    current = ranks
    rnd = start_round
    while True:
        if rnd >= max_rounds:
            raise RuntimeError(f"PageRank already ran {rnd} of at most {max_rounds} rounds")
        rnd += 1
        obs = Observation(f"pagerank_round_{rnd}")
        nxt = step(current, graph, mass, damping).observe(
            obs,
            F.sum(F.floor(F.abs(F.col("rank") - F.col("old")) * 1000).cast("long")).alias("total"),
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("l1"),
            F.sum(F.when(F.col("outdeg") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        )
        current = nxt.select("id", "outdeg", "rank").checkpoint(eager=True)
        got = obs.get
        total = int(got["total"] or 0)
        l1 = float(got["l1"] or 0.0)
        mass = float(got["dangling"] or 0.0)
        mean = total / (1000.0 * graph.n)
        history.append((rnd, total, mean, l1))
        if on_round is not None:
            on_round(rnd, current, total, mean, l1)
        done = mean < tol if criterion == "truncated" else l1 < tol
        if done or (stop_after is not None and rnd >= stop_after):
            return PageRankRun(current.select("id", "rank"), rnd, done, total, mean, l1, history)
        if rnd >= max_rounds:
            if fail_at_limit:
                raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
            return PageRankRun(current.select("id", "rank"), rnd, False, total, mean, l1, history)


def pagerank(
    graph: LinkGraph,
    spark: SparkSession,
    init: float | str = 1.0,
    tol: float = 0.001,
    criterion: str = "truncated",
    max_rounds: int = 100,
) -> PageRankRun:
    """PageRank from ``init`` until the chosen change measure drops below ``tol``."""
    return iterate(graph, initial_ranks(graph, init), tol=tol, criterion=criterion, max_rounds=max_rounds)


def rank_delta(first: DataFrame, second: DataFrame, n: int) -> DataFrame:
    """One row ``total, mean``: summed truncated thousandths of change and its mean."""
    joined = first.select("id", F.col("rank").alias("a")).join(second.select("id", F.col("rank").alias("b")), "id")
    return joined.agg(
        F.sum(F.floor(F.abs(F.col("b") - F.col("a")) * 1000).cast("long")).alias("total")
    ).select(
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        (F.coalesce("total", F.lit(0)) / F.lit(1000.0 * n)).alias("mean"),
    )


def out_links(graph: LinkGraph) -> DataFrame:
    """``id, links``: each page's out-links in line order, repeats kept."""
    adj = graph.links
    if "line" in adj.columns:
        ordered = adj.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("line", "links"))).alias("_l"))
        return ordered.select("id", F.flatten(F.transform("_l", lambda e: e["links"])).alias("links"))
    return adj.groupBy("id").agg(F.flatten(F.collect_list("links")).alias("links"))


def rank_state(ranks: DataFrame, graph: LinkGraph) -> DataFrame:
    """``id, state``: ``rank TAB link ...`` for every vertex (the rank alone if dangling)."""
    return ranks.join(out_links(graph), "id", "left").select(
        "id", format_rank_state("rank", "links").alias("state")
    )


def parse_rank_state(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``id, rank, links`` from ``id TAB rank TAB link ...``; lines with a bad rank dropped."""
    fields = F.split(F.col(line_col), "\t", -1)
    return (
        lines.select(
            F.get(fields, 0).alias("id"),
            F.get(fields, 1).try_cast("double").alias("rank"),
            F.slice(fields, 3, F.greatest(F.size(fields), F.lit(1))).alias("links"),
        )
        .where(F.col("rank").isNotNull())
    )


def top_pages(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``position, id, rank``: the ``k`` highest ranks, ties by id.

    A global top-k: every task keeps its own best ``k`` before one small final sort.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rank"), F.asc("id"))).cast("int").alias("position"),
        "id",
        "rank",
    )
