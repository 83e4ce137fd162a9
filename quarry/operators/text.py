"""Word counts, post parsing, tokenization, dictionary segmentation and TF-IDF.

Post lines are ``id<TAB>content``. A line is trimmed like Java's ``trim`` and split at
TABs with trailing empty fields dropped; lines with fewer than two fields go to a
quarantine. Terms are the lower-cased maximal runs of Unicode letters and digits.
Inside a run, every stretch of ideographs (U+4E00 to U+9FFF) is cut by forward longest
match against a dictionary, falling back to single characters; any other stretch of
the run is one term.

Segmentation is a Spark job: the distinct ideograph stretches are expanded into their
dictionary-length substrings, joined with the dictionary, and the longest match at
each position is kept. Only the final left-to-right walk over those match lengths is
done by a small Arrow-batched function, because each cut depends on the previous one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from quarry.functions import format_weight, java_trim, space_words, tab_fields, whitespace_words

# Maximal runs of Unicode letters and digits (categories L and N).
_RUN_PATTERN = r"[\p{L}\p{N}]+"
# The ideograph block that dictionary segmentation applies to, and its complement.
_IDEOGRAPHS = r"\x{4E00}-\x{9FFF}"
_STRETCH_PATTERN = rf"[{_IDEOGRAPHS}]+|[^{_IDEOGRAPHS}]+"
_IDEOGRAPH_STRETCH = rf"\A[{_IDEOGRAPHS}]+\z"

# Characters of a stretch that are compared with the dictionary together.
CUT = 1000


# ---------------------------------------------------------------- word counts


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``word, count`` over runs of characters other than space, TAB, LF, CR, FF."""
    return (
        lines.select(F.explode(whitespace_words(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_spaces(lines: DataFrame, col: str = "line") -> DataFrame:
    """``word, count`` with words cut at every single space (empty words count)."""
    return (
        lines.select(F.explode(space_words(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# ---------------------------------------------------------------- posts


def parse_posts(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``line_id, line, accepted, doc_id, text`` for every post line."""
    fields = tab_fields(java_trim(line_col))
    return lines.select(
        F.col(id_col).alias("line_id"),
        F.col(line_col).alias("line"),
        fields.alias("_f"),
    ).select(
        "line_id",
        "line",
        (F.size("_f") >= 2).alias("accepted"),
        java_trim(F.get("_f", 0)).alias("doc_id"),
        java_trim(F.get("_f", 1)).alias("text"),
    )


def load_documents(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Accepted posts: ``line_id, doc_id, text``; repeated lines stay."""
    return (
        parse_posts(lines, id_col, line_col)
        .filter("accepted")
        .select("line_id", "doc_id", "text")
    )


def rejected_posts(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Lines with fewer than two fields: ``line_id, line, reason='short_line'``."""
    return (
        parse_posts(lines, id_col, line_col)
        .filter(~F.col("accepted"))
        .select("line_id", "line", F.lit("short_line").alias("reason"))
    )


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row ``n``: accepted lines, counting repeats and lines without terms."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- tokens


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """``line_id, pos, doc_id, term``: lower-cased letter-and-digit runs, unsegmented."""
    return docs.select(
        "line_id",
        "doc_id",
        F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(_RUN_PATTERN), 0)).alias("p", "term"),
    ).select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "doc_id", "term")


def _stretches(docs: DataFrame) -> DataFrame:
    """``line_id, doc_id, run, part, stretch, ideo`` for every stretch of every run."""
    runs = docs.select(
        "line_id",
        "doc_id",
        F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(_RUN_PATTERN), 0)).alias("run", "word"),
    )
    return runs.select(
        "line_id",
        "doc_id",
        "run",
        F.posexplode(F.regexp_extract_all("word", F.lit(_STRETCH_PATTERN), 0)).alias("part", "stretch"),
    ).withColumn("ideo", F.col("stretch").rlike(_IDEOGRAPH_STRETCH))


@pandas_udf(ArrayType(StringType()))
def _walk_longest(stretch: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    """Cut each stretch left to right, taking the longest match at each cut point."""
    out = []
    for text, pos, lens in zip(stretch, starts, lengths):
        best: dict[int, int] = {}
        for p, n in zip(pos if pos is not None else [], lens if lens is not None else []):
            if n > best.get(p, 1):
                best[p] = n
        terms, i, n = [], 0, len(text)
        while i < n:
            step = best.get(i, 1)
            terms.append(text[i : i + step])
            i += step
        out.append(terms)
    return pd.Series(out)


def segment_stretches(stretches: DataFrame, dictionary: DataFrame, term_col: str = "term") -> DataFrame:
    """``stretch, terms`` for each distinct ideograph stretch with a dictionary match.

    ``stretches`` has one string column ``stretch`` (stretches of two or more
    characters). The candidates are the substrings of each stretch no longer than the
    longest dictionary entry; an inner join with the distinct dictionary keeps the real
    words, and only those matches are shuffled, once, to gather each stretch's matches
    for the walk. Stretches without any match are absent: they cut into single
    characters. Spark chooses how to join the dictionary from its measured size.

    Candidates carry a digest of their stretch and lie in short cuts of it, so the work
    grows with a stretch's length and not with its square.
    """
    words = dictionary.select(F.col(term_col).alias("cand")).where(F.length("cand") > 1).distinct()
    longest = max(words.agg(F.max(F.length("cand"))).first()[0] or 1, 2)
    keyed = stretches.select("stretch").distinct().withColumn("key", F.unhex(F.sha2("stretch", 256)))
    # overlapping cuts, so that every candidate lies within one of them
    cuts = keyed.select("key", "stretch", F.explode(F.sequence(F.lit(0), F.length("stretch") - 2, F.lit(CUT))).alias("from")).select(
        "key", "from", F.substring("stretch", F.col("from") + 1, F.lit(CUT + longest - 1)).alias("cut")
    )
    places = cuts.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(CUT), F.length("cut") - 1) - 1)).alias("i"))
    sizes = places.select("*", F.explode(F.sequence(F.lit(2), F.least(F.lit(longest), F.length("cut") - F.col("i")))).alias("len"))
    cands = sizes.select("key", (F.col("from") + F.col("i")).alias("i"), "len", F.substring("cut", F.col("i") + 1, F.col("len")).alias("cand"))
    found = cands.join(words, "cand").groupBy("key").agg(
        F.collect_list("i").alias("starts"), F.collect_list("len").alias("lengths")
    )
    return keyed.join(found, "key").select("stretch", _walk_longest("stretch", "starts", "lengths").alias("terms"))


def corpus_terms(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``line_id, doc_id, run, part, sub, term``: every term occurrence with its place."""
    parts = _stretches(docs)
    plain = parts.filter(~F.col("ideo")).select(
        "line_id", "doc_id", "run", "part", F.lit(0).alias("sub"), F.col("stretch").alias("term")
    )
    plain = plain.unionByName(
        parts.where(F.col("ideo") & (F.length("stretch") == 1)).select(
            "line_id", "doc_id", "run", "part", F.lit(0).alias("sub"), F.col("stretch").alias("term")
        )
    )
    ideo = parts.where(F.col("ideo") & (F.length("stretch") > 1))
    cut = segment_stretches(ideo.select("stretch"), dictionary)
    singles = F.split(F.col("stretch"), "")
    segmented = ideo.join(cut, "stretch", "left").select(
        "line_id", "doc_id", "run", "part", F.posexplode(F.coalesce("terms", singles)).alias("sub", "term")
    )
    return plain.unionByName(segmented)


def segment_corpus(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``line_id, pos, doc_id, term`` with dictionary segmentation of ideograph text."""
    in_line = Window.partitionBy("line_id").orderBy("run", "part", "sub")
    return corpus_terms(docs, dictionary).select(
        "line_id", F.row_number().over(in_line).cast("int").alias("pos"), "doc_id", "term"
    )


def dictionary_candidates(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``left_term, right_term, word, count, lift``: neighbouring terms that may be one word.

    Ideograph text is cut by forward longest match. Every two neighbouring terms of a run
    are a pair, and ``lift`` says how much more often the two meet than chance would have
    it, given how frequent both are. Runs that occur often are cut once and counted with
    their number.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{_IDEOGRAPHS}]+"), 0)).alias("stretch"))
    runs = runs.groupBy("stretch").agg(F.count(F.lit(1)).alias("times"))
    cut = segment_stretches(runs.where(F.length("stretch") > 1), dictionary)
    cut = runs.join(cut, "stretch", "left").select("times", F.coalesce("terms", F.split("stretch", "")).alias("terms")).checkpoint()
    n_terms, n_pairs = cut.agg(F.sum(F.col("times") * F.size("terms")), F.sum(F.col("times") * (F.size("terms") - 1))).first()

    terms = cut.select("times", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("times").alias("n"))
    neighbours = F.arrays_zip(F.slice("terms", 1, F.size("terms") - 1).alias("left"), F.slice("terms", 2, F.size("terms") - 1).alias("right"))
    pairs = cut.where(F.size("terms") > 1).select("times", F.explode(neighbours).alias("p"))
    pairs = pairs.groupBy(F.col("p.left").alias("left_term"), F.col("p.right").alias("right_term")).agg(F.sum("times").alias("count"))
    left, right = (terms.select(F.col("term").alias(f"{side}_term"), F.col("n").alias(f"_{side}")) for side in ("left", "right"))
    chance = (F.col("_left") / F.lit(n_terms)) * (F.col("_right") / F.lit(n_terms))
    return pairs.join(left, "left_term").join(right, "right_term").select(
        "left_term", "right_term", F.concat("left_term", "right_term").alias("word"), "count", (F.col("count") / F.lit(n_pairs) / chance).alias("lift")
    )


# ---------------------------------------------------------------- TF-IDF


def term_frequency(terms: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: occurrences per post id, with no length normalization."""
    return terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df``: distinct post ids per term (``tf`` has one row per id and term)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tf_idf(tf: DataFrame, df: DataFrame, n: int, idf: str = "floor") -> DataFrame:
    """``doc_id, term, tf, df, weight`` with ``weight = tf * ln(ratio)``.

    ``idf='floor'`` uses the integer quotient ``n div df``, so a term in more than half
    of the posts weighs 0; ``idf='real'`` uses the real ratio. ``n`` is the corpus size.
    """
    if idf == "floor":
        ratio = F.floor(F.lit(n) / F.col("df"))
    elif idf == "real":
        ratio = F.lit(n) / F.col("df")
    else:
        raise ValueError(f"idf must be 'floor' or 'real', not {idf!r}")
    return tf.join(df, "term").select(
        "doc_id", "term", "tf", "df", (F.col("tf") * F.log(ratio.cast("double"))).alias("weight")
    )


def with_weight_text(weights: DataFrame) -> DataFrame:
    """Adds ``weight_text``, the display form of ``weight``."""
    return weights.withColumn("weight_text", format_weight("weight"))


def term_vectors(weights: DataFrame) -> DataFrame:
    """``doc_id, vector``: ``term:weight`` entries sorted by term, TAB-joined."""
    entries = F.array_sort(F.collect_list(F.struct("term", format_weight("weight").alias("w"))))
    return weights.groupBy("doc_id").agg(
        F.array_join(F.transform(entries, lambda e: F.concat(e["term"], F.lit(":"), e["w"])), "\t").alias(
            "vector"
        )
    )


def top_terms(weights: DataFrame, k: int = 3) -> DataFrame:
    """``doc_id, rank, term, weight``: the ``k`` heaviest terms of each post id."""
    by_doc = Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("term"))
    return (
        weights.withColumn("rank", F.row_number().over(by_doc))
        .filter(F.col("rank") <= k)
        .select("doc_id", F.col("rank").cast("int"), "term", "weight")
    )


def approx_document_frequency(terms: DataFrame, log_size: int = 14) -> DataFrame:
    """``term, df_estimate``: estimate of distinct post ids per term from a HyperLogLog sketch.

    A sketch of a rare term is a short list and exact; a full one has ``2 ** log_size``
    registers and is within one or two hundredths.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", log_size))
    return terms.groupBy("term").agg(F.greatest(estimate.cast("double"), F.lit(1.0)).alias("df_estimate"))


def approx_distinct_terms(terms: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``n_terms_estimate``: HyperLogLog++ estimate of the vocabulary size."""
    return terms.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_estimate"))
