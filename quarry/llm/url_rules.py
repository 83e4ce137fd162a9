"""Allow and block rules for URLs, matched by sweeps over sorted keys.

With its labels in reverse order, a host is a prefix of all its subdomains, so a rule covers
an interval of sorted keys. Rules' intervals are nested or apart. A sweep over the sorted
keys of rules and URLs therefore needs only the stack of rules that are open at each point.
A first sweep finds the open rule hosts of each distinct host, a second one the longest open
path of each rule host. No URL is compared with rules that don't cover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import helper_columns
from quarry.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH_MARK = "\x01"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_of(url: F.Column) -> F.Column:
    """From behind the first ``://`` to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: F.Column) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: str) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _open_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``key`` and ``stack``: the prefixes that start each key, shortest first.

    Both inputs have one column ``key`` of distinct strings. The keys are put in order over
    all partitions. Each prefix brings the stack that is open behind it, and a key takes the
    stack of the last prefix before it, less what has closed since. A partition starts with
    the last stack of those before it; for this, one row per partition is looked at.
    """
    size = F.length("key")
    around = prefixes.select(F.col("key").alias("inner"), F.explode(F.transform(F.sequence(F.lit(1), size), lambda i: F.substring("key", F.lit(1), i))).alias("key"))
    stacks = around.join(prefixes, "key").groupBy("inner").agg(F.array_sort(F.collect_list("key")).alias("opens"))
    events = stacks.select(F.col("inner").alias("key"), "opens").unionByName(keys.select("key", F.lit(None).cast("array<string>").alias("opens")))
    events = events.repartitionByRange("key").withColumn("part", F.spark_partition_id()).checkpoint()
    last = events.groupBy("part").agg(F.max_by("opens", F.when(F.col("opens").isNotNull(), F.col("key"))).alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", F.col("opens").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.join(carried, "part").withColumn("open", F.coalesce(F.last("opens", ignorenulls=True).over(sweep), "carried"))
    return swept.where(F.col("opens").isNull() & F.col("open").isNotNull()).select("key", F.filter("open", lambda p: F.startswith("key", p)).alias("stack"))


@helper_columns("_best")
def with_url_verdict(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the rule, or NULL) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    if the URL's path starts with the rule's. The rule with the longest text wins, then the
    one with the longer host; of equal rules ``block`` wins over ``allow``. A URL that is NULL
    or has no ``://`` has an empty host and path and fits no rule. A NULL path of a rule
    counts as empty, and rules without a host are ignored. Columns of the four names are
    replaced; every row stays. Select the columns you need first, as rows are shuffled.
    """
    rules = rules.where("host != ''").groupBy(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("in_host", _host_key("host")).withColumn("prefix", F.concat("in_host", F.lit(PATH_MARK), "path"))
    url = F.col(url_col)
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)}).drop("rule", "verdict")
    places = pages.select("host", "path").distinct().withColumn("key", _host_key("host"))
    hosts = _open_prefixes(places.select("key").distinct(), rules.select(F.col("in_host").alias("key")).distinct())
    found = places.join(hosts, "key").select("host", "path", F.explode("stack").alias("in_host"))
    found = found.withColumn("key", F.concat("in_host", F.lit(PATH_MARK), "path"))
    paths = _open_prefixes(found.select("key").distinct(), rules.select(F.col("prefix").alias("key")).distinct())
    # of one rule host's paths the last on the stack is the longest
    fits = found.join(paths.where(F.size("stack") > 0), "key").select("host", "path", F.element_at("stack", -1).alias("prefix"))
    text = F.concat("rules.host", "rules.path")
    rank = F.struct(F.length(text), F.length("rules.host"))
    best = fits.alias("fits").join(rules.alias("rules"), "prefix").groupBy("fits.host", "fits.path").agg(F.max_by(F.struct(text.alias("rule"), "rules.verdict"), rank).alias("_best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(*[F.col(c) for c in pages.columns], F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page, by the rules in ``RULES``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return with_url_verdict(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
