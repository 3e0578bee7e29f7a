"""The operators applied to a folder of corpus tables, one function per job.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding, label). A learned job holds out a fixed share of the
documents, chosen by a checksum of the id, and says which they are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    contamination,
    language,
    language_model,
    lexical_search,
    near_duplicates,
    periodic_runs,
    pieces,
    pseudonyms,
    quality,
    repeats,
    secrets,
    vector_links,
)
from shelfwise.llm.frames import Workspace
from shelfwise.sources.tables import read_table

# Texts scored below this are too likely of low quality to keep.
KEEP_QUALITY = 0.3
# A document is contaminated if at least this share of its words lies in benchmark passages.
CONTAMINATED = 20
# Pseudonyms stay the same under one key. Set the variable to a secret of your own.
PSEUDONYM_KEY_VARIABLE = "PSEUDONYM_KEY"


def in_fold(parts: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether an id falls in one of ``parts`` folds by the CRC-32 of its decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to train on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~in_fold(5, 0)))
    return quality.score_quality(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document and the one document kept of each group."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from those with a known one."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~in_fold(4, 2)))
    return language.predict_languages(docs, model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind and all places, with a digest of the plain patterns' places."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    basic = secrets.KINDS[:3]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(places(of(*basic)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they are too many to keep it."""
    found = contamination.find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "spans")


def pseudonym_key() -> bytes:
    return os.environ.get(PSEUDONYM_KEY_VARIABLE, "shelfwise").encode()


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data, and where they are."""
    return pseudonyms.find_personal(read_table(spark, folder, "documents"), pseudonym_key())


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and whether they decode to its text."""
    return pieces.encode(read_table(spark, folder, "documents"), piece_model())


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a language model, and under plain word frequencies."""
    docs, work = read_table(spark, folder, "documents"), Workspace(spark, "language-model")
    model = language_model.fit(work, docs.where(~in_fold(5, 1)))
    return language_model.score(work, docs, model).select(
        "doc_id", in_fold(5, 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between near-duplicate embeddings and the one that stands for each linked group."""
    return vector_links.link_vectors(read_table(spark, folder, "embeddings"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest, and digests of all and of the collapsed text."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"].alias("length"), (-x["start"]).alias("before"), (-x["period"]).alias("less"))))
    lines = F.array_join(F.transform("runs", lambda x: F.concat(
        F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left without it."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
