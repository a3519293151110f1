"""Exact top-k inner-product search with norm-bucketed retrieval.

Vectors are turned into integers and grouped by length; long groups are cut into
blocks. Each block of queries first meets the longest vectors, which gives every
query a lower bound for its k-th score. A further block matters to a query only if
the product of lengths reaches that bound. Within a block the bound becomes a
cosine threshold: a low one is served by length alone, a high one by the range that
the query's largest coordinate leaves to the same coordinate of a match. What is
left is verified by exact integer products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogniframe.llm.store import stored

BLOCK, QUERY_BLOCK = 4096, 1024
#: Blocks of vectors that one group of rows holds while all queries pass by.
SLICE = 8
UNIT = 1024.0
CLASSES_PER_OCTAVE = 8
COSINE_SWITCH = 0.6
SLACK = 1e-9


def _integers(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Usable vectors as 64-bit integers, with their length and length class."""

    def run(batches):
        for batch in batches:
            out = []
            for vec_id, asked, vector in zip(batch["vec_id"].to_pylist(), batch["asked"].to_pylist(), batch["vector"].to_pylist()):
                if vec_id is None or vector is None or None in vector:
                    continue
                x = np.asarray(vector, np.float64)
                if not np.isfinite(x).all():
                    continue
                q = np.floor(x * UNIT)
                norm = float(np.linalg.norm(q))
                out.append((vec_id, bool(asked), len(x), int(np.floor(CLASSES_PER_OCTAVE * np.log2(norm + 1))), norm, q.astype(np.int64).tobytes()))
            columns = list(zip(*out)) or [[]] * 6
            kinds = (pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.float64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["vec_id", "asked", "width", "class", "norm", "data"])

    return vectors.select("vec_id", is_query.alias("asked"), F.col("embedding").alias("vector")).mapInArrow(
        run, "vec_id long, asked boolean, width int, class int, norm double, data binary"
    )


def _packed(rows: DataFrame, size: int, keys: list[str]) -> DataFrame:
    """Packs rows into blocks of about ``size``, longest vector first, one row per block."""
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    # One row per width and length class. Sent to every task, it leaves the rows of a common class to be dealt by block.
    dealt = rows.join(F.broadcast(parts), keys).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    by = [*keys, "part"]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        first = table.slice(0, 1)
        values = {c: first[c] for c in by} | {
            "n": [len(table)],
            "longest": first["norm"],
            "ids": [table["vec_id"].to_numpy().tobytes()],
            "norms": [table["norm"].to_numpy().tobytes()],
            "data": [b"".join(table["data"].to_pylist())],
        }
        return pa.table(values)

    schema = ", ".join([*(f"{c} int" for c in by), "n long, longest double, ids binary, norms binary, data binary"])
    return dealt.select(*by, "vec_id", "norm", "data").groupBy(*by).applyInArrow(pack, schema)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; through doubles where these hold every sum exactly."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[-1], 1)
    if bound < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_in_block(query_ids, query_norms, queries, bounds, ids, norms, data, k: int):
    """(query row, vector row, score) of the ``k`` best vectors of a block for each query, none below its bound.

    Vectors come longest first. Ties go to the smaller id.
    """
    units = data / np.maximum(norms, 1e-300)[:, None]
    found = []
    for i, (own, norm, query, bound) in enumerate(zip(query_ids, query_norms, queries, bounds)):
        reach = norm * norms[0]
        if reach * (1 + SLACK) < bound:
            continue
        rows = slice(0, len(ids))
        if bound > 0 and norm > 0:
            rows = slice(0, int(np.searchsorted(-norms, -bound / norm * (1 - SLACK), "right")))
            cosine = bound / reach * (1 - SLACK)
            if cosine >= COSINE_SWITCH:
                # A match lies within arccos(cosine) of the query, which bounds how far any coordinate can move.
                focus = int(np.abs(query).argmax())
                edge = min(abs(query[focus]) / norm, 1.0)
                spread = np.sqrt((1 - min(cosine, 1.0) ** 2) * (1 - edge**2)) + SLACK
                side = units[rows, focus] * np.sign(query[focus])
                rows = np.flatnonzero((side >= edge * cosine - spread) & ((edge >= cosine) | (side <= edge * cosine + spread)))
        scores = _products(query[None], data[rows])[0]
        rows = np.arange(len(ids))[rows]
        ok = (scores >= bound) & (ids[rows] != own)
        rows, scores = rows[ok], scores[ok]
        order = np.lexsort((ids[rows], -scores))[:k]
        found += [(i, int(r), int(s)) for r, s in zip(rows[order], scores[order])]
    return found


def _meet(row: dict, k: int) -> list[tuple[int, int, int]]:
    """Matches (query row, vec_id, score) between a block of queries and a block of vectors."""
    ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
    data, queries = (np.frombuffer(row[c], np.int64).reshape(len(x), -1) for c, x in (("data", ids), ("queries", query_ids)))
    bounds = np.frombuffer(row["bounds"], np.float64) if row.get("bounds") else np.full(len(query_ids), -np.inf)
    norms, query_norms = np.frombuffer(row["norms"], np.float64), np.frombuffer(row["query_norms"], np.float64)
    return [(i, int(ids[r]), s) for i, r, s in best_in_block(query_ids, query_norms, queries, bounds, ids, norms, data, k)]


def _first_bounds(pairs: DataFrame, k: int) -> DataFrame:
    """Per block of queries: each query's k-th score among the longest vectors, and the least of these."""

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                n = len(row["query_ids"]) // 8
                scores: list[list[int]] = [[] for _ in range(n)]
                for i, _, score in _meet(row, k):
                    scores[i].append(score)
                bounds = np.array([float(min(s)) if len(s) == k else -np.inf for s in scores])
                out.append((row["width"], row["query_part"], bounds.tobytes(), float(bounds.min())))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["width", "query_part", "bounds", "least"])

    return pairs.mapInArrow(run, "width int, query_part int, bounds binary, least double")


def _matches(pairs: DataFrame, k: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                out += [(int(query_ids[i]), v, s) for i, v, s in _meet(row, k)]
            columns = list(zip(*out)) or [[]] * 3
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors with the highest integer products for each query.

    Components x count as floor(1024 x). Vectors that are null or hold a null or a
    component that is not finite take no part; vectors are compared with those of
    the same width. A query is not matched with its own id, and fewer than ``k``
    others give fewer rows. Ties go to the smaller id; repeated rows count once.
    """
    rows = stored(_integers(vectors, is_query).dropDuplicates(["vec_id", "data"]), "search-vectors")
    blocks = stored(_packed(rows, BLOCK, ["width", "class"]), "search-blocks")
    queries = stored(
        _packed(rows.where("asked"), QUERY_BLOCK, ["width"]).select(
            "width", F.col("part").alias("query_part"), F.col("longest").alias("query_longest"),
            F.col("ids").alias("query_ids"), F.col("norms").alias("query_norms"), F.col("data").alias("queries"),
        ),
        "search-queries",
    )
    place = F.struct("class", "part")
    longest = blocks.groupBy("width").agg(F.max_by(place, F.struct("longest", "n", place)).alias("top")).select("width", "top.*")
    first = F.broadcast(blocks.join(longest, ["width", "class", "part"]))  # one block per width
    bounds = stored(_first_bounds(queries.join(first, "width"), k), "search-bounds")
    # All vectors may have one width, so blocks are dealt over slices and each slice gets its own copy of the queries.
    slices = F.broadcast(blocks.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")))
    asked = queries.join(bounds, ["width", "query_part"]).join(slices, "width").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    dealt = blocks.join(slices, "width").withColumn("slice", F.pmod(F.xxhash64("class", "part"), "slices").cast("int")).drop("slices")
    pairs = asked.drop("slices").join(dealt, ["width", "slice"]).where(F.col("query_longest") * F.col("longest") * (1 + SLACK) >= F.col("least"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = _matches(pairs, k).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
