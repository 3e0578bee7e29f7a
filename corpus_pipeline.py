"""From raw documents to token ids for training a language model, in five stages.

Low-quality documents go, one of each group of near copies stays, documents that
hold benchmark passages go, personal data gives way to pseudonyms, and what
remains is encoded. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import contamination, jobs, near_duplicates, pieces, pseudonyms, quality
from shelfwise.llm.frames import Workspace
from shelfwise.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose labelled neighbours are mostly of low quality."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, jobs.KEEP_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once if its row is repeated.

    Different texts under one id stay unless all of them are copies. Without an id a text stays.
    """
    groups = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(groups.where(~F.col("kept")), "doc_id", "left_anti").select(docs.columns).dropDuplicates(
        ["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with too many words from benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), 1 / jobs.CONTAMINATED)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return pieces.encode(docs, jobs.piece_model())


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal data", with_pseudonyms),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
