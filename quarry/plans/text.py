"""Reports over ``post_lines`` (raw ``id<TAB>content`` posts) and ``seg_terms``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text as ops
from quarry.plans import jobs
from quarry.session import work_dir
from quarry.sources import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_lines").select("line_id", "line")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.load_documents(_lines(spark, folder))


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return ops.corpus_terms(_docs(spark, folder), read_table(spark, folder, "seg_terms"))


def _weights(spark: SparkSession, folder: str, idf: str = "floor") -> DataFrame:
    """TF-IDF weights. Term frequencies feed both the join and the document
    frequencies, so they are kept (memory, then disk) rather than segmented twice."""
    docs = _docs(spark, folder)
    n = ops.corpus_size(docs).first()[0]
    tf = ops.term_frequency(ops.corpus_terms(docs, read_table(spark, folder, "seg_terms")))
    tf = tf.persist(StorageLevel.MEMORY_AND_DISK)
    return ops.tf_idf(tf, ops.document_frequency(tf), n, idf=idf)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-separated words of every post line, case and punctuation kept."""
    return ops.word_count(_lines(spark, folder))


def word_count_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Words cut at every single space of every post line."""
    return ops.word_count_spaces(_lines(spark, folder))


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts: ``line_id, doc_id, text``."""
    return _docs(spark, folder)


def rejected_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines without an id and a content field."""
    return ops.rejected_posts(_lines(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """N, the number of accepted post lines."""
    return ops.corpus_size(_docs(spark, folder))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Letter-and-digit tokens of every accepted post, without segmentation."""
    return ops.tokenize_corpus(_docs(spark, folder))


def segment_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of every accepted post, ideograph text cut by the dictionary."""
    return ops.segment_corpus(_docs(spark, folder), read_table(spark, folder, "seg_terms"))


def dictionary_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring terms that the dictionary may lack as one word."""
    return ops.dictionary_candidates(load_documents(spark, folder), read_table(spark, folder, "seg_terms"))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term per post id."""
    return ops.term_frequency(_terms(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct post ids per term."""
    return ops.document_frequency(ops.term_frequency(_terms(spark, folder)))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF with the integer quotient of corpus size and document frequency."""
    return _weights(spark, folder, "floor")


def tf_idf_real(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF with the real ratio of corpus size and document frequency."""
    return _weights(spark, folder, "real")


def format_weight(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights with their display text."""
    return ops.with_weight_text(_weights(spark, folder)).select("doc_id", "term", "weight", "weight_text")


def term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted ``term:weight`` vector line per post id."""
    return ops.term_vectors(_weights(spark, folder))


def top_terms_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """The three heaviest TF-IDF terms of each post id."""
    return ops.top_terms(_weights(spark, folder), k=3)


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated document frequency of every term."""
    return ops.approx_document_frequency(_terms(spark, folder))


def tfidf_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staged TF-IDF job over the post table, outputs written to a new folder."""
    return jobs.tfidf_job(
        spark, _lines(spark, folder), read_table(spark, folder, "seg_terms"), work_dir(spark, "tfidf")
    )


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size of the corpus."""
    return ops.approx_distinct_terms(_terms(spark, folder))


# DuckDB statements stating the same results, used as independent checks.
_ACCEPTED_POSTS_SQL = r"""
WITH t AS (
  SELECT line_id, line,
         string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM post_lines
)
SELECT line_id, line, len(f) >= 2 AS accepted,
       regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
FROM t
"""

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM post_lines)
GROUP BY word
"""

WORD_COUNT_SPACES_SQL = r"""
SELECT word, count(*) AS count
FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM post_lines)
GROUP BY word
"""

LOAD_DOCUMENTS_SQL = f"SELECT line_id, doc_id, text FROM ({_ACCEPTED_POSTS_SQL}) WHERE accepted"

REJECTED_POSTS_SQL = f"SELECT line_id, line, 'short_line' AS reason FROM ({_ACCEPTED_POSTS_SQL}) WHERE NOT accepted"

CORPUS_SIZE_SQL = f"SELECT count(*) AS n FROM ({LOAD_DOCUMENTS_SQL})"
