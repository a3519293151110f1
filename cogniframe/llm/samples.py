"""Bounded training samples and held-out splits by a checksum of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """``crc32`` of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of every value of ``label``, chosen by a hash of ``doc_id``.

    All rows of a smaller class are kept. Labels must have few values.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < size / n))
    return rows.where(keep)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(doc_id, text, ``label``) of about ``size`` labelled documents of every value of ``label``.

    The choice is made among the labels, so only the chosen ids, bounded by ``size``,
    go to every task and no text is shuffled. A label given twice counts once.
    """
    chosen = per_class(labels.select("doc_id", label).distinct(), label, size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
