"""From raw documents to token ids: filters, near-duplicate removal, decontamination, encoding.

Each stage takes the session, the rows that the stage before it kept and the folder of the
input tables. ``run`` applies the stages to ``documents`` and keeps every result as Parquet
in the shared checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import encode_texts
from quarry.llm.decontamination import without_contamination
from quarry.llm.language import UNKNOWN, train_language_model, with_language
from quarry.llm.near_duplicates import with_duplicate_groups
from quarry.llm.quality import LOWEST_GOOD, quality_model, with_quality
from quarry.llm.samples import in_holdout
from quarry.session import work_dir
from quarry.sources import read_table

LOWEST_LANGUAGE_SCORE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good; all if there are no labels."""
    model = quality_model(spark, folder)
    if model is None:
        return docs
    return with_quality(docs, model, score_col="_quality").where(F.col("_quality") >= LOWEST_GOOD).drop("_quality")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that ``documents`` is labelled with."""
    model = train_language_model(read_table(spark, folder, "documents").where(~in_holdout()))
    found = with_language(docs, model)
    kept = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LOWEST_LANGUAGE_SCORE)
    return found.where(kept).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return with_duplicate_groups(docs).where("kept").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of ``benchmark``; documents that were nothing else go."""
    cut = without_contamination(docs, read_table(spark, folder, "benchmark"))
    cut = cut.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every text by the rank file in the folder named by TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over ``documents``."""
    docs, root = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
