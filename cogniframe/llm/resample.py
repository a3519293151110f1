"""Importance resampling: draws the documents that most resemble a target collection.

Features are runs of one or two words, hashed to buckets by CRC-32. A bucket that is
fuller in the target than in the documents gives a gain, a document's weight is the
mean gain of its features, and Gumbel noise turns the highest sums of weight and
noise into a draw without replacement.

Word frequencies are steep, so the words of the head are sent to every task with
their CRC states, frequent pairs with their buckets. A feature outside the head has
its CRC computed where it occurs, for pairs from the state of the first word. Both
ways give the same bucket; what is in the head decides speed alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogniframe.llm.store import stored

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes of a text that are cut into words at once.
CHUNK = 1 << 20
#: Features in the head, and how many words a task counts before it reports the frequent ones.
HEAD = 1 << 14
ROUND = 1 << 20


class States(dict):
    """CRC-32 of words; of those it doesn't hold, computed and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in lists of bounded length; only A-Z change case."""
    at = 0
    while at < len(text):
        cut = BREAK.search(text, at + CHUNK)
        end = cut.start() if cut else len(text)
        yield WORD.findall(text[at:end].lower())
        at = end


def feature_buckets(text: bytes, longest: int, buckets: int, states: States, pairs: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its features."""
    found, n, last = [], 0, []
    for words in word_runs(text):
        n += len(words)
        found.append(np.array(list(map(states.__getitem__, words)), np.uint32) % buckets)
        if longest > 1:
            words = last + words
            both = [b if (b := pairs.get(x + b" " + y)) is not None else crc32(b" " + y, states[x]) % buckets for x, y in zip(words, words[1:])]
            found.append(np.array(both, np.uint32))
            last = words[-1:]
    return n, np.concatenate(found) if found else np.empty(0, np.uint32)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (x.as_py() or b"" for x in column.cast(pa.large_binary()))


def _head(docs: DataFrame, longest: int) -> list[bytes]:
    """The most frequent features.

    Who is frequent among all words is so among the words of some round, so only the
    frequent features of each round leave a task.
    """

    def run(batches):
        count = Counter()
        report = lambda: pa.record_batch([pa.array(x, t) for x, t in zip(list(zip(*((f, n) for f, n in count.items() if n * HEAD >= ROUND // 4))) or [[]] * 2, (pa.binary(), pa.int64()))], names=["feature", "n"])
        seen = 0
        for batch in batches:
            for text in _texts(batch["text"]):
                for words in word_runs(text):
                    count.update(words)
                    if longest > 1:
                        count.update(x + b" " + y for x, y in zip(words, words[1:]))
                    seen += len(words)
                    if seen >= ROUND:
                        yield report()
                        count.clear()
                        seen = 0
        yield report()

    counts = docs.select("text").mapInArrow(run, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return [bytes(r["feature"]) for r in counts.orderBy(F.desc("n"), "feature").limit(HEAD).collect()]


def _profiles(docs: DataFrame, key: list[str], longest: int, buckets: int, head: list[bytes]) -> DataFrame:
    """``key``, number of words and features, and the bucket of every feature as packed integers."""
    shared = docs.sparkSession.sparkContext.broadcast(head)
    kind = np.min_scalar_type(buckets - 1)

    def run(batches):
        states = States((f, crc32(f)) for f in shared.value if b" " not in f)
        pairs = {f: crc32(f) % buckets for f in shared.value if b" " in f}
        for batch in batches:
            found = [(n, len(b), b.astype(kind).tobytes()) for n, b in (feature_buckets(t, longest, buckets, states, pairs) for t in _texts(batch["text"]))]
            n, size, data = zip(*found) if found else ([], [], [])
            columns = [pa.array(n, pa.int64()), pa.array(size, pa.int64()), pa.array(data, pa.binary())]
            yield pa.record_batch([batch[c] for c in key] + columns, names=[*key, "n_words", "n_features", "buckets"])

    columns = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in key)
    return docs.select(*key, "text").mapInArrow(run, ", ".join(filter(None, [columns, "n_words long, n_features long, buckets binary"])))


def bucket_totals(profiles: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; every task sends one sum per bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch["buckets"]:
                total += np.bincount(np.frombuffer(data.as_py(), kind), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.record_batch([pa.array(full), pa.array(total[full])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in profiles.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, one feature added to every bucket."""
    n = len(documents)
    s, t = int(documents.sum()) + n, int(target.sum()) + n
    ratios = (float(b + 1) * s / (float(a + 1) * t) for a, b in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weights(profiles: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = np.min_scalar_type(len(gains) - 1)

    def run(batches):
        for batch in batches:
            sums = [int(gains[np.frombuffer(data.as_py(), kind)].sum()) for data in batch["buckets"]]
            weights = [total // n if n else 0 for total, n in zip(sums, batch["n_features"].to_pylist())]
            yield pa.record_batch([batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(weights, pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    kind_of_id = profiles.schema["doc_id"].dataType.simpleString()
    return profiles.mapInArrow(run, f"doc_id {kind_of_id}, n_words long, n_features long, weight long")


def _ranked(scored: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Adds ``rank`` to the drawn documents.

    Scores are thousandths of logarithms, so however many documents there are they take
    some ten thousand values. Running totals over these values give the place where each
    value starts; documents are only sorted within their value.
    """
    eligible = F.col("n_words") >= least_words
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    values = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    values = values.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    within = Window.partitionBy("score", "eligible").orderBy("doc_id")
    placed = scored.withColumn("eligible", eligible).withColumn("place", F.row_number().over(within)).join(values, "score", "left")
    rank = F.col("above") + F.col("place")
    drawn = F.col("eligible") & (100 * rank <= percent * F.col("all"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(drawn, rank).cast("long").alias("rank"))


def resample(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every document of ``docs``, drawn to resemble the texts of ``target``.

    Words are runs of digits, letters and all characters beyond ASCII; only A-Z change
    case. Features are the single words and, if ``longest`` is 2, the pairs of
    neighbouring ones. Of the documents with ``least_words`` words, ``percent`` in a
    hundred are drawn, highest score first and ties by the smaller id; ``rank`` is null
    for all others. Null and empty texts have no features and weight 0. Rows that share
    an id draw the same noise and count one by one; other columns are left out. An empty
    target or document table is treated as one with equally full buckets.
    """
    if longest not in (1, 2):
        raise ValueError("features are single words or pairs")
    docs, target = docs.select("doc_id", "text"), target.select("text")
    head = _head(docs, longest)
    profiles = stored(_profiles(docs, ["doc_id"], longest, buckets, head), "resample-profiles")
    gains = bucket_gains(bucket_totals(profiles, buckets), bucket_totals(_profiles(target, [], longest, buckets, head), buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    return _ranked(stored(_weights(profiles, gains).withColumn("score", score), "resample-scores"), least_words, percent)
