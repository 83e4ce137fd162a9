"""Versioned wide-column tables kept as an append-only cell log.

A cell is ``(row_key, family, qualifier, ts) -> value``; ``seq`` orders writes and
``kind`` is ``put`` or a delete marker. A family policy gives each family its
``max_versions`` and ``keep_deleted`` setting. Every read resolves the log the same way:

1. Exact repeated writes count once; of puts with equal coordinates and ``ts`` only the
   highest ``seq`` counts. Cells of families missing from the policy are ignored, but
   ``del_row`` markers always apply.
2. Markers hide puts: ``del_row`` of the row with ``marker.ts >= put.ts``;
   ``del_column`` of the column, ``>=``; ``del_version`` of the column, equal ``ts``;
   ``del_family_version`` of the row and family, equal ``ts``. A read as of time ``t``
   ignores markers newer than ``t`` for families that keep deleted cells.
3. Each column retains its ``max_versions`` newest remaining puts by ``ts``.

Execution: range markers are reduced to their maximum ``ts`` per row or column and
equality markers to distinct keys, so each marker kind is one join against the put
stream; Spark sizes those joins at run time and splits a skewed row key (one key may
hold a large share of the log) across tasks. The newest-version read needs no window
at all: it is one grouped maximum of ``(ts, seq, value)`` per column, combined on the
map side. Version limits use a ranking window with a literal bound, so each task keeps
only a column's newest rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import tab_fields

COLUMN = ["row_key", "family", "qualifier"]
LOG_COLUMNS = ["seq", "row_key", "family", "qualifier", "ts", "kind", "value"]
READ_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
MARKER_KINDS = ("del_row", "del_version", "del_column", "del_family_version")

# Largest policy table that is shipped whole to every task.
POLICY_BROADCAST_LIMIT = 100_000


def _policy(policy: DataFrame) -> DataFrame:
    """The policy, broadcast when its row count is within the checked bound."""
    small = policy.select("family", "max_versions", "keep_deleted")
    if small.limit(POLICY_BROADCAST_LIMIT + 1).count() <= POLICY_BROADCAST_LIMIT:
        return F.broadcast(small)
    return small


def _version_bound(policy: DataFrame) -> int:
    return int(policy.agg(F.max("max_versions")).first()[0] or 1)


def unique_writes(cells: DataFrame) -> DataFrame:
    """The log with exact repeated writes once (a write is identified by ``seq``)."""
    return cells.dropDuplicates(["seq"])


def _markers(cells: DataFrame, kind: str) -> DataFrame:
    return cells.where(F.col("kind") == kind)


def _range_marker_max(cells: DataFrame, kind: str, keys: list[str], as_of: int | None) -> DataFrame:
    """Per key, the newest marker ``ts`` and (for historical reads) the newest ``<= t``."""
    aggs = [F.max("ts").alias(f"_{kind}_all")]
    if as_of is not None:
        aggs.append(F.max(F.when(F.col("ts") <= as_of, F.col("ts"))).alias(f"_{kind}_upto"))
    return _markers(cells, kind).groupBy(*keys).agg(*aggs)


def visible_puts(
    cells: DataFrame,
    policy: DataFrame,
    as_of: int | None = None,
    with_hidden: bool = False,
) -> DataFrame:
    """Puts of policy families after the equal-``ts`` rule, with visibility applied.

    Returns ``seq, row_key, family, qualifier, ts, value, max_versions, keep_deleted``
    and, when ``with_hidden``, every put with a ``hidden`` flag instead of dropping the
    hidden ones.
    """
    pol = _policy(policy)
    # Version deletes have the keys of the equal-ts rule, so one aggregate serves both. It
    # works on the partitions that the join with family-version deletes needs.
    is_put, named = F.col("kind") == "put", F.col("row_key").isNotNull() & F.col("qualifier").isNotNull()
    puts = (
        cells.where(F.col("kind").isin("put", "del_version"))
        .repartition("row_key", "family", "ts")
        .groupBy(*COLUMN, "ts")
        .agg(F.max(F.when(is_put, F.struct("seq", "value"))).alias("_w"), F.bool_or(~is_put & named).alias("_ver_hit"))
        .where(F.col("_w").isNotNull())
        .select(*COLUMN, "ts", F.col("_w.seq").alias("seq"), F.col("_w.value").alias("value"), "_ver_hit")
        .join(pol, "family")
    )
    row_del = _range_marker_max(cells, "del_row", ["row_key"], as_of)
    col_del = _range_marker_max(cells, "del_column", COLUMN, as_of)
    fam_del = (
        _markers(cells, "del_family_version")
        .select("row_key", "family", "ts")
        .distinct()
        .withColumn("_fam_hit", F.lit(True))
    )
    # the column join comes last, as readers go on to group by column
    joined = (
        puts.join(fam_del, ["row_key", "family", "ts"], "left")
        .join(row_del, "row_key", "left")
        .join(col_del, COLUMN, "left")
    )

    def bound(kind: str) -> Column:
        if as_of is None:
            return F.col(f"_{kind}_all")
        return F.when(F.col("keep_deleted"), F.col(f"_{kind}_upto")).otherwise(F.col(f"_{kind}_all"))

    equal_applies = F.lit(True) if as_of is None else (~F.col("keep_deleted")) | (F.col("ts") <= as_of)
    hidden = (
        (F.col("ts") <= bound("del_row"))
        | (F.col("ts") <= bound("del_column"))
        | (F.col("_ver_hit") & equal_applies)
        | (F.coalesce(F.col("_fam_hit"), F.lit(False)) & equal_applies)
    )
    by_kind = {
        "del_row": F.coalesce(F.col("ts") <= bound("del_row"), F.lit(False)),
        "del_column": F.coalesce(F.col("ts") <= bound("del_column"), F.lit(False)),
        "del_version": F.col("_ver_hit") & equal_applies,
        "del_family_version": F.coalesce(F.col("_fam_hit"), F.lit(False)) & equal_applies,
    }
    hidden_by = F.coalesce(*[F.when(flag, F.lit(kind)) for kind, flag in by_kind.items()])
    out = joined.select(
        "seq", *COLUMN, "ts", "value", "max_versions", "keep_deleted",
        F.coalesce(hidden, F.lit(False)).alias("hidden"),
        hidden_by.alias("hidden_by"),
    )
    return out if with_hidden else out.where(~F.col("hidden")).drop("hidden", "hidden_by")


def unhidden_writes(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """The log less the puts that its own markers or later puts of equal ``ts`` hide from every read of now."""
    puts = visible_puts(cells, policy).withColumn("kind", F.lit("put")).select(*LOG_COLUMNS)
    return puts.unionAll(cells.where(F.col("kind").isin(*MARKER_KINDS)).select(*LOG_COLUMNS))


def retained_versions(cells: DataFrame, policy: DataFrame, as_of: int | None = None) -> DataFrame:
    """Visible puts within their family's version limit, with ``version`` (1 = newest)."""
    bound = _version_bound(policy)
    newest_first = Window.partitionBy(*COLUMN).orderBy(F.desc("ts"))
    return (
        visible_puts(cells, policy, as_of)
        .withColumn("version", F.row_number().over(newest_first))
        .where(F.col("version") <= bound)
        .where(F.col("version") <= F.col("max_versions"))
        .withColumn("version", F.col("version").cast("int"))
    )


def scan_latest(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """The newest visible version of every column: ``row_key, family, qualifier, ts, value``."""
    newest = visible_puts(cells, policy).groupBy(*COLUMN).agg(F.max(F.struct("ts", "seq", "value")).alias("_n"))
    return newest.select(*COLUMN, F.col("_n.ts").alias("ts"), F.col("_n.value").alias("value"))


def get_versions(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """Every retained version, numbered newest first."""
    return retained_versions(cells, policy).select(*READ_COLUMNS, "version")


def get_at_timestamp(cells: DataFrame, policy: DataFrame, ts: int) -> DataFrame:
    """``row_key, family, qualifier, value`` of retained puts written at exactly ``ts``."""
    return retained_versions(cells, policy).where(F.col("ts") == ts).select(*COLUMN, "value")


def scan_as_of(cells: DataFrame, policy: DataFrame, ts: int) -> DataFrame:
    """Historical newest-version read at ``ts``.

    Families that keep deleted cells still see puts deleted by later markers. Version
    limits count versions of all times; then only puts written up to ``ts`` remain.
    """
    kept = retained_versions(cells, policy, as_of=ts).where(F.col("ts") <= ts)
    newest = kept.groupBy(*COLUMN).agg(F.max(F.struct("ts", "seq", "value")).alias("_n"))
    return newest.select(*COLUMN, F.col("_n.ts").alias("ts"), F.col("_n.value").alias("value"))


def scan_range(cells: DataFrame, policy: DataFrame, start: str, stop: str, include_stop: bool = False) -> DataFrame:
    """Newest cells of rows with ``start <= row_key < stop`` in byte order.

    The key filter is applied to the log before resolution, so it reaches the Parquet
    scan; every marker of a row shares the row's key, so nothing needed is filtered out.
    """
    upper = F.col("row_key") <= stop if include_stop else F.col("row_key") < stop
    return scan_latest(cells.where((F.col("row_key") >= start) & upper), policy)


def scan_raw(cells: DataFrame) -> DataFrame:
    """The unresolved log, exact repeats once, all seven columns."""
    return unique_writes(cells).select(*LOG_COLUMNS)


def get_rows(cells: DataFrame, policy: DataFrame, keys: DataFrame) -> DataFrame:
    """Newest cells of the rows named in ``keys`` (column ``row_key``)."""
    wanted = keys.select("row_key").distinct()
    return scan_latest(cells.join(wanted, "row_key", "left_semi"), policy)


def _only_columns(cells: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """The writes that bear on the ``(family, qualifier)`` columns, delete markers included."""
    wanted = F.col("family").isNull()
    for family, qualifier in columns:
        wanted |= (F.col("family") == family) & (F.col("qualifier").isNull() | (F.col("qualifier") == qualifier))
    return cells.where(wanted)


def get_column(cells: DataFrame, policy: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value``: one column's newest value per key, NULL when absent."""
    wanted = keys.select("row_key").distinct()
    scoped = _only_columns(cells.join(wanted, "row_key", "left_semi"), [(family, qualifier)])
    found = scan_latest(scoped, policy).where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return wanted.join(found.select("row_key", "value"), "row_key", "left")


_OPS = {
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def filter_rows(
    cells: DataFrame,
    policy: DataFrame,
    predicates: list[tuple[str, str, str, str]],
    how: str = "all",
    keep_missing: bool = True,
    cast: str | None = None,
) -> DataFrame:
    """Newest cells of the rows whose newest values satisfy column predicates.

    ``predicates`` are ``(family, qualifier, op, value)``. Values compare as UTF-8 bytes
    unless ``cast`` names a type. A row lacking a predicate's column passes that
    predicate when ``keep_missing``. ``how`` combines predicates with AND (``'all'``)
    or OR (``'any'``). Only the tested columns are resolved to find the rows, so a row with
    many cells is never gathered into one window.
    """
    tested = scan_latest(_only_columns(cells, [(fam, qual) for fam, qual, _, _ in predicates]), policy)
    names = [f"_p{i}" for i in range(len(predicates))]
    picks = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual, _, _) in zip(names, predicates)
    ]
    has = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.lit(True))).alias(f"{name}_has")
        for name, (fam, qual, _, _) in zip(names, predicates)
    ]
    per_row = tested.groupBy("row_key").agg(*picks, *has)
    tests = []
    for name, (_, _, op, value) in zip(names, predicates):
        col = F.col(name) if cast is None else F.col(name).try_cast(cast)
        lit = F.lit(value) if cast is None else F.lit(value).try_cast(cast)
        passed = F.coalesce(_OPS[op](col, lit), F.lit(False))
        present = F.coalesce(F.col(f"{name}_has"), F.lit(False))
        tests.append(F.when(present, passed).otherwise(F.lit(keep_missing)))
    combined = tests[0]
    for t in tests[1:]:
        combined = (combined & t) if how == "all" else (combined | t)
    latest = scan_latest(cells, policy).where(F.col("row_key").isNotNull())
    if keep_missing:  # rows without any tested column pass too
        return latest.join(per_row.where(~combined), "row_key", "left_anti")
    return latest.join(per_row.where(combined), "row_key", "left_semi")


def filter_by_column(
    cells: DataFrame,
    policy: DataFrame,
    family: str,
    qualifier: str,
    op: str,
    value: str,
    keep_missing: bool = True,
    cast: str | None = None,
) -> DataFrame:
    """Newest cells of the rows whose newest ``family:qualifier`` satisfies ``op value``."""
    return filter_rows(cells, policy, [(family, qualifier, op, value)], "all", keep_missing, cast)


def cells_to_rows(latest: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One record per row key with a column ``family_qualifier`` per requested column.

    Rows with none of the requested columns are left out.
    """
    names = [f"{fam}_{qual}" for fam, qual in columns]
    wanted = F.lit(False)
    for fam, qual in columns:
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return (
        latest.where(wanted)
        .withColumn("_name", F.concat_ws("_", "family", "qualifier"))
        .groupBy("row_key")
        .pivot("_name", names)
        .agg(F.first("value"))
        .select("row_key", *names)
    )


# ---------------------------------------------------------------- changes


def next_seq(cells: DataFrame) -> int:
    """The first sequence number above every write in the log."""
    return int(cells.agg(F.max("seq")).first()[0] or 0) + 1


def fresh_seq(first_seq: int) -> Column:
    """A distinct sequence number at or above ``first_seq`` for every new write.

    Numbers rise with the partition and the position inside it, so no task has to
    order all new writes; they are unique but not contiguous.
    """
    return (F.lit(first_seq) + F.monotonically_increasing_id()).cast("long")


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """The log with new puts (``seq, row_key, family, qualifier, ts, value``) appended."""
    return cells.select(*LOG_COLUMNS).unionByName(
        puts.select("seq", *COLUMN, "ts", F.lit("put").alias("kind"), "value")
    )


def add_markers(cells: DataFrame, markers: DataFrame, kind: str) -> DataFrame:
    """The log with delete markers of one kind appended.

    ``markers`` has ``seq, row_key, ts`` plus ``family`` and ``qualifier`` where the
    kind needs them.
    """
    if kind not in MARKER_KINDS:
        raise ValueError(f"unknown marker kind {kind!r}")
    family = F.col("family") if kind != "del_row" else F.lit(None).cast("string")
    qualifier = F.col("qualifier") if kind in ("del_version", "del_column") else F.lit(None).cast("string")
    return cells.select(*LOG_COLUMNS).unionByName(
        markers.select(
            "seq", "row_key", family.alias("family"), qualifier.alias("qualifier"), "ts",
            F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("value"),
        )
    )


def delete_rows(cells: DataFrame, keys: DataFrame, ts: int, seq: int) -> DataFrame:
    """Delete every family, column and version of the given rows written up to ``ts``."""
    markers = keys.select("row_key").distinct().select(fresh_seq(seq).alias("seq"), "row_key", F.lit(ts).cast("long").alias("ts"))
    return add_markers(cells, markers, "del_row")


def delete_columns(cells: DataFrame, keys: DataFrame, family: str, qualifier: str, ts: int, seq: int) -> DataFrame:
    """Delete all versions of one column written up to ``ts`` in the given rows."""
    markers = keys.select("row_key").distinct().select(
        fresh_seq(seq).alias("seq"), "row_key", F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"), F.lit(ts).cast("long").alias("ts"),
    )
    return add_markers(cells, markers, "del_column")


def delete_latest_version(cells: DataFrame, policy: DataFrame, family: str, qualifier: str, seq: int) -> DataFrame:
    """Delete the newest retained version of one column in every row holding it."""
    newest = scan_latest(cells, policy).where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    markers = newest.select(fresh_seq(seq).alias("seq"), "row_key", "family", "qualifier", "ts")
    return add_markers(cells, markers, "del_version")


def delete_family_version(cells: DataFrame, policy: DataFrame, family: str, seq: int) -> DataFrame:
    """Delete each row's cells of ``family`` at the version of its newest write there."""
    newest = (
        scan_latest(cells, policy)
        .where(F.col("family") == family)
        .groupBy("row_key", "family")
        .agg(F.max("ts").alias("ts"))
    )
    markers = newest.select(fresh_seq(seq).alias("seq"), "row_key", "family", "ts")
    return add_markers(cells, markers, "del_family_version")


def alter_families(
    cells: DataFrame,
    policy: DataFrame,
    drop: list[str] = (),
    add: dict[str, tuple[int, bool]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Drop families with their cells and add empty ones; returns ``(cells, policy)``.

    Stored cells of a family that no policy named until now don't come back with it.
    """
    spark = policy.sparkSession
    kept = policy.select("family", "max_versions", "keep_deleted").where(~F.col("family").isin(list(drop)))
    if add:
        rows = [(name, int(v), bool(k)) for name, (v, k) in add.items()]
        extra = spark.createDataFrame(rows, "family string, max_versions int, keep_deleted boolean")
        kept = kept.join(extra.select("family"), "family", "left_anti").unionByName(extra)
    remaining = cells.where(F.col("family").isNull() | ~F.col("family").isin(list(drop)))
    if add:
        new = extra.select("family").join(policy.select("family"), "family", "left_anti")
        remaining = remaining.join(new, "family", "left_anti").select(cells.columns)
    return remaining, kept


def compact(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """The log without writes that no read can see any more, all seven columns.

    Kept: ``del_row`` markers; other markers of policy families; puts that win their
    equal-``ts`` group and are either visible within their family's version limit or
    hidden in a family that keeps deleted cells. Newest-version reads of the compacted
    log equal those of the original.
    """
    markers = unique_writes(cells.where(F.col("kind") != "put")).select(*LOG_COLUMNS)
    kept_markers = markers.where(F.col("kind") == "del_row").unionByName(
        markers.where(F.col("kind") != "del_row").join(_policy(policy).select("family"), "family", "left_semi")
    )
    # Every hidden put is a group of its own, so the limit counts visible ones only and both
    # kinds come from one pass over the log.
    newest_first = Window.partitionBy(*COLUMN, "hidden", F.when(F.col("hidden"), F.col("ts"))).orderBy(F.desc("ts"))
    kept_puts = (
        visible_puts(cells, policy, with_hidden=True)
        .where(~F.col("hidden") | F.col("keep_deleted"))
        .withColumn("_v", F.row_number().over(newest_first))
        .where(F.col("_v") <= _version_bound(policy))
        .where(F.col("hidden") | (F.col("_v") <= F.col("max_versions")))
        .withColumn("kind", F.lit("put"))
    )
    return kept_puts.select(*LOG_COLUMNS).unionByName(kept_markers.select(*LOG_COLUMNS))


def rows_to_cells(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``line_id, row_key, family, qualifier, value``: ``f1:url`` and ``f1:name`` cells.

    A load line is ``row key<TAB>url<TAB>name``, split at TABs with trailing empty
    fields dropped and nothing trimmed; lines with fewer than three fields are skipped
    (see :func:`rejected_load_lines`).
    """
    parsed = lines.select(F.col(id_col).alias("line_id"), tab_fields(line_col).alias("_f")).where(F.size("_f") >= 3)
    return parsed.select(
        "line_id",
        F.get("_f", 0).alias("row_key"),
        F.lit("f1").alias("family"),
        F.explode(
            F.array(
                F.struct(F.lit("url").alias("qualifier"), F.get("_f", 1).alias("value")),
                F.struct(F.lit("name").alias("qualifier"), F.get("_f", 2).alias("value")),
            )
        ).alias("_c"),
    ).select("line_id", "row_key", "family", "_c.qualifier", "_c.value")


def rejected_load_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Load lines with fewer than three fields: ``line_id, line, fields``."""
    return (
        lines.select(F.col(id_col).alias("line_id"), F.col(line_col).alias("line"), F.size(tab_fields(line_col)).alias("fields"))
        .where(F.col("fields") < 3)
        .withColumn("fields", F.col("fields").cast("int"))
    )


def loaded_cells(cell_rows: DataFrame, ts: int, first_seq: int) -> DataFrame:
    """Log rows for loaded cells: one ``ts``; ``seq`` rising with the load line id.

    Each cell is its own write: a line's ``url`` and ``name`` cells take the two
    sequence numbers ``first_seq + 2 * line_id`` and the one after it.
    """
    return cell_rows.select(
        (F.lit(first_seq) + 2 * F.col("line_id") + (F.col("qualifier") == "name").cast("long")).cast("long").alias("seq"),
        *COLUMN,
        F.lit(ts).cast("long").alias("ts"),
        F.lit("put").alias("kind"),
        "value",
    )


def audit_puts(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """What reads make of every distinct put: ``seq, row_key, family, qualifier, ts,
    status, version``.

    ``status`` is ``newest`` or ``retained`` (with its ``version``), ``beyond_limit``
    (visible but past the family's version limit), ``hidden_by_<marker kind>`` (the
    first of row, column, version and family-version deletes that hides it),
    ``superseded`` (a higher ``seq`` wrote the same cell at the same version) or
    ``unknown_family``. Retained versions come from the bounded top-k window, and
    everything else is a join on ``seq``, so no column's history is sorted in one task.
    """
    puts = unique_writes(cells).where(F.col("kind") == "put").select("seq", *COLUMN, "ts")
    flagged = visible_puts(cells, policy, with_hidden=True).select("seq", "hidden", "hidden_by")
    kept = retained_versions(cells, policy).select("seq", "version")
    known = _policy(policy).select("family", F.lit(True).alias("_known"))
    joined = (
        puts.join(known, "family", "left")
        .join(flagged, "seq", "left")
        .join(kept, "seq", "left")
    )
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_family"))
        .when(F.col("hidden").isNull(), F.lit("superseded"))
        .when(F.col("hidden"), F.concat(F.lit("hidden_by_"), F.col("hidden_by")))
        .when(F.col("version") == 1, F.lit("newest"))
        .when(F.col("version").isNotNull(), F.lit("retained"))
        .otherwise(F.lit("beyond_limit"))
    )
    return joined.select("seq", *COLUMN, "ts", status.alias("status"), "version")
