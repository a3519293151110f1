"""Mixes sources to target weights by iterative proportional fitting.

Each document belongs to a cell: its source, its language and its topic. The
token weights of the cells are scaled to meet the target share of every source,
then of every language, then of every topic, over and over until all agree. A
cell's weight then sets the probability with which its documents are sampled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm.shape import CLASSES
from cogniframe.llm.store import stored
from cogniframe.llm.words import pieces, sums

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the observed ones to this power, scaled to add up to one: 1 keeps them, 0 makes them equal.
TEMPERING = {"source": 0.7, "lang": 0.7, "topic": 0.8}
TOPICS = 6
ROUNDS, TOLERANCE = 500, 1e-9


def _traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word counts, and what kinds of characters the texts are made of."""
    words, rows = [], []
    for piece in pieces(texts):
        total = {name: sums(table[piece.data], piece.edges) for name, table in CLASSES.items()}
        n, chars = piece.n_words, np.maximum(total["chars"], 1)
        words.append(n)
        rows.append(np.column_stack([np.log1p(n) / 4, *(np.sqrt(total[c] / chars) * 4 for c in ("capitals", "digits", "symbols", "stops", "marks"))]))
    return (np.concatenate(words), np.concatenate(rows)) if rows else (np.empty(0, np.int64), np.empty((0, 6)))


def with_traits(docs: DataFrame) -> DataFrame:
    """(doc_id, source, lang, n_tokens, traits) of every document; tokens are words, and a null text has null traits."""

    def run(batches):
        for batch in batches:
            words, x = _traits(batch["text"])
            traits = pa.array([r.tobytes() for r in x], pa.binary())
            traits = pc.if_else(batch["text"].is_null(), pa.scalar(None, pa.binary()), traits)
            yield pa.record_batch([batch["doc_id"], batch["source"], batch["lang"], pa.array(words, pa.int64()), traits], names=["doc_id", "source", "lang", "n_tokens", "traits"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(run, "doc_id long, source string, lang string, n_tokens long, traits binary")


def _distances(traits: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of traits, and their squared distances to all centres; null traits are zeros."""
    x = np.frombuffer(b"".join(traits.fill_null(bytes(48)).to_pylist()), np.float64).reshape(-1, 6)
    return x, ((x[:, None] - centres) ** 2).sum(2)


def fit_topics(measured: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of ``topics`` clusters of all texts, from their traits."""
    known = measured.select("doc_id", "traits").where("traits is not null")
    start = known.orderBy("doc_id", "traits").first()
    if start is None:
        return np.zeros((1, 6))
    centres = np.frombuffer(start["traits"]).reshape(1, 6)
    while len(centres) < topics:  # each next centre is the row farthest from those chosen

        def distant(batches, centres=centres):
            for batch in batches:
                far = _distances(batch["traits"], centres)[1].min(1)
                yield pa.record_batch([batch["doc_id"], batch["traits"], pa.array(far)], names=["doc_id", "traits", "far"])

        rows = known.mapInArrow(distant, "doc_id long, traits binary, far double")
        centres = np.vstack([centres, np.frombuffer(rows.orderBy(F.desc("far"), "doc_id", "traits").first()["traits"])])
    for _ in range(30):

        def add_up(batches, centres=centres):
            total = np.zeros((len(centres), 7))
            for batch in batches:
                x, distances = _distances(batch["traits"], centres)
                total += np.eye(len(centres))[distances.argmin(1)].T @ np.column_stack([x, np.ones(len(x))])
            yield pa.record_batch([pa.array([total.tobytes()])], names=["total"])

        total = np.sum([np.frombuffer(r["total"]) for r in known.mapInArrow(add_up, "total binary").collect()], axis=0).reshape(-1, 7)
        # Rounded, since the last digits depend on the order in which rows are added.
        moved = np.where(total[:, 6:] > 0, np.round(total[:, :6] / np.maximum(total[:, 6:], 1), 12), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def with_topics(measured: DataFrame, centres: np.ndarray) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens) of every document."""

    def run(batches):
        for batch in batches:
            topic = pa.array([f"t{k}" for k in _distances(batch["traits"], centres)[1].argmin(1)], pa.string())
            yield pa.record_batch([batch["doc_id"], batch["source"], batch["lang"], topic, batch["n_tokens"]], names=["doc_id", "source", "lang", "topic", "n_tokens"])

    return measured.mapInArrow(run, "doc_id long, source string, lang string, topic string, n_tokens long")


def rake(cells: pd.DataFrame, targets: dict[str, dict[str, float]]) -> np.ndarray:
    """Token weights of ``cells`` scaled to the target share of every value of every dimension.

    ``cells`` has one column per dimension and ``tokens``; the result adds up to one.
    Targets that the cells cannot all meet are met as nearly as the rounds allow, the last dimension first.
    """
    weights = cells["tokens"].to_numpy(np.float64)
    weights = weights / max(weights.sum(), 1.0)
    for _ in range(ROUNDS):
        before = weights
        for name, target in targets.items():
            now = pd.Series(weights).groupby(cells[name].to_numpy()).transform("sum").to_numpy()
            wanted = cells[name].map(target).to_numpy(np.float64)
            weights = np.where(now > 0, weights * wanted / np.where(now > 0, now, 1), 0.0)
        if np.abs(weights - before).max(initial=0) < TOLERANCE:
            break
    return weights


def calibrate(tokens: np.ndarray, weights: np.ndarray, share: float) -> np.ndarray:
    """Sampling probabilities by cell, in proportion to weight over tokens and at most 1, that keep ``share`` of all tokens."""
    ratio = np.where(tokens > 0, weights / np.maximum(tokens, 1), 0.0)
    low, high = 0.0, 1 / max(ratio[ratio > 0].min(initial=1.0), 1e-300)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if (tokens * np.minimum(1, middle * ratio)).sum() < share * tokens.sum() else (low, middle)
    return np.where(tokens > 0, np.minimum(1, high * ratio), 1.0)


def _tempered(tokens: pd.Series, power: float) -> dict[str, float]:
    """Target share of every value, from the tokens by value."""
    raised = tokens.astype(float) ** power
    return (raised / raised.sum()).to_dict()


def _to_sources(batch: pa.RecordBatch, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair and weight of each cell of the batch's sources, with ``factors`` by pair and every source scaled to its target."""
    cells, lengths = batch["cells"].flatten(), pc.list_value_length(batch["cells"]).to_numpy()
    pair = cells.field("pair").to_numpy()
    weights = cells.field("tokens").to_numpy() * factors[pair]
    now = np.add.reduceat(weights, np.cumsum(lengths) - lengths)
    return pair, weights * np.repeat(np.where(now > 0, batch["target"].to_numpy() / np.where(now > 0, now, 1), 0.0), lengths)


def rake_sources(cells: DataFrame, tempering: dict[str, float] = TEMPERING) -> DataFrame:
    """(source, lang, topic, tokens, share) of all ``cells`` with tokens, ``share`` being the raked one.

    Every source, language and topic has a target of its own. Sources can be many, so
    Spark scales them; what it adds up by language and topic is then scaled by ``rake``.
    """
    spark, cells = cells.sparkSession, cells.where("tokens > 0")
    pairs = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).toPandas().sort_values(["lang", "topic"], ignore_index=True)
    targets = {n: _tempered(pairs.groupby(n)["tokens"].sum(), tempering[n]) for n in ("lang", "topic")}
    names = pairs[["lang", "topic"]].assign(pair=np.arange(len(pairs)))
    coded = cells.join(F.broadcast(spark.createDataFrame(names, "lang string, topic string, pair int")), ["lang", "topic"])
    raised = F.pow(F.sum("tokens").cast("double"), F.lit(tempering["source"]))
    sources = stored(coded.groupBy("source").agg(raised.alias("raised"), F.sort_array(F.collect_list(F.struct("pair", "tokens"))).alias("cells")), "mixing-sources")
    whole = sources.agg(F.sum("raised")).first()[0] or 1.0
    sources = sources.select("source", (F.col("raised") / whole).alias("target"), "cells")

    factors, before, step = np.ones(len(pairs)), None, np.ones(len(pairs))
    for _ in range(ROUNDS if len(pairs) else 0):

        def run(batches, factors=factors, before=before):
            total, change = np.zeros(len(factors)), 0.0 if before is not None else np.inf
            for batch in batches:
                if batch.num_rows:
                    pair, weights = _to_sources(batch, factors)
                    total += np.bincount(pair, weights, len(factors))
                    if before is not None:
                        change = max(change, np.abs(weights - _to_sources(batch, before)[1]).max())
            yield pa.record_batch([pa.array([total.tobytes()]), pa.array([change])], names=["total", "change"])

        parts = sources.mapInArrow(run, "total binary, change double").collect()
        now = np.sum([np.frombuffer(r["total"]) for r in parts], axis=0)
        step = np.where(now > 0, rake(pairs.assign(tokens=now), targets) / np.where(now > 0, now, 1), 0.0)
        before, factors = factors, factors * step / (factors * step).max()
        if max(r["change"] for r in parts) < TOLERANCE:
            break

    def finish(batches):
        for batch in batches:
            if batch.num_rows:
                pair, weights = _to_sources(batch, before)
                source = batch["source"].take(pc.list_parent_indices(batch["cells"]))
                named = [pa.array(names[n].to_numpy()[pair], pa.string()) for n in ("lang", "topic")]
                yield pa.record_batch([source, *named, batch["cells"].flatten().field("tokens"), pa.array(weights * step[pair])], names=["source", "lang", "topic", "tokens", "share"])

    return stored(sources.mapInArrow(finish, "source string, lang string, topic string, tokens long, share double"), "mixing-weights")


def _height(raked: DataFrame, share: float) -> float:
    """The factor from a cell's ratio of raked share to tokens to its sampling probability.

    Cells whose ratios agree to a ten-thousandth are added up before ``calibrate``, which
    moves the expected part of the tokens by less than that.
    """
    level = F.round(F.log(F.col("share") / F.col("tokens")), 4).alias("level")
    levels = raked.groupBy(level).agg(F.sum("tokens").alias("tokens"), F.sum("share").alias("share")).toPandas().sort_values("level")
    tokens, shares = levels["tokens"].to_numpy(np.float64), levels["share"].to_numpy(np.float64)
    live = shares > 0
    return float((calibrate(tokens, shares, share)[live] * tokens[live] / shares[live]).max(initial=0))


def mix(docs: DataFrame, share: float = 0.7, tempering: dict[str, float] = TEMPERING) -> DataFrame:
    """(doc_id, n_tokens, topic, weight, probability, sampled) of every document.

    ``weight`` is the factor between a cell's target and observed share, and ``share``
    the part of all tokens expected to remain. A document is sampled if a hash of its
    id falls below its probability, so repeated ids share their draw. A null source
    or language counts as a value of its own; documents without words have weight 1.
    """
    measured = stored(with_traits(docs), "mixing-documents")
    named = with_topics(measured, fit_topics(measured)).select("doc_id", "n_tokens", *(F.coalesce(n, F.lit("(none)")).alias(n) for n in DIMENSIONS))
    cells = stored(named.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "mixing-cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    raked = rake_sources(cells, tempering)
    ratio = F.col("share") / F.col("tokens")
    table = raked.select(*DIMENSIONS, (ratio * float(total)).alias("weight"), F.least(F.lit(1.0), ratio * _height(raked, share)).alias("probability"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mixing")), 11)) / float(1 << 53)
    found = named.join(table, list(DIMENSIONS), "left").fillna(1.0, ["weight", "probability"])
    return found.select("doc_id", "n_tokens", "topic", "weight", "probability", (draw < F.col("probability")).alias("sampled"))
