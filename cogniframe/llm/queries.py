"""Corpus queries over a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogniframe.llm import gam, langid, linededup, lines, mixing, overlap, pieces, repeats, resample, search, secrets
from cogniframe.llm.samples import fold
from cogniframe.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = langid.train(docs.where(~held_out))
    found = langid.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and rule outcome of every document, with its boilerplate lines."""
    docs = read_table(spark, folder, "documents")
    return lines.judge_documents(docs, lines.train(docs, read_table(spark, folder, "labels")))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secrets.find_secrets(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    held_out = fold("doc_id", 5) == 0
    docs = read_table(spark, folder, "documents")
    model = gam.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = gam.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return search.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return linededup.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "removed_lines", "text")


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every document; ``model`` defaults to the file in the folder TOKENIZER_DIR names."""
    tokenizer = pieces.Tokenizer.load(model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, probability and draw of every document."""
    return mixing.mix(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of the text left without repeated passages."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return overlap.similar_documents(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document against the benchmark texts, and the rank of the drawn tenth."""
    drawn = resample.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
