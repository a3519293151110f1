"""Prepares a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table, which ``run`` stores
before the next stage reads it. All stages but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogniframe.llm import langid, linededup, mixing, overlap, pieces
from cogniframe.llm.queries import PIECE_MODEL
from cogniframe.llm.store import stored
from cogniframe.sources.tables import read_table


def _keeping_columns(docs: DataFrame, added: set[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which adds columns ``added``; the table's own ones of these names are set aside meanwhile."""
    aside = {}
    for c in docs.columns:
        if c.lower() in added:
            name = f"own_{c}"
            while name.lower() in (x.lower() for x in docs.columns):
                name = f"own_{name}"
            aside[c] = name
    done = work(docs.withColumnsRenamed(aside))
    return done.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language cannot be told, null and empty texts among them, and fills in missing languages.

    Repeated rows are treated alike; all other columns stay as they are.
    """
    tell = lambda d: langid.identify(d, langid.train(d)).where("not rejected").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return _keeping_columns(docs, {"lang_pred", "score", "rejected"}, tell)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages of several lines that an earlier document holds.

    A document that loses four fifths of its lines or all its words is a copy, and goes as a
    whole. Repeated rows are treated alike; ``n_chars`` follows the text and all other columns stay.
    """
    left = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    original = (F.col("removed_lines") == 0) | ((F.trim("text") != "") & (F.col("removed_lines") < 4 * left))
    return _keeping_columns(docs, {"removed_lines"}, lambda d: linededup.remove_repeated_lines(d).where(original))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of similar ones; rows that share this id all stay."""
    kept = overlap.similar_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get their target shares; rows that share an id stay or go together."""
    drawn = mixing.mix(docs).where("sampled").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, docs["doc_id"] == drawn["drawn_id"], "left_semi")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``n_tokens``, ``ids`` and ``restored``, replacing columns of these names; the model is read from the folder TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, pieces.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))


STAGES = [
    ("language", known_languages),
    ("lines", unique_lines),
    ("near copies", one_of_near_copies),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
