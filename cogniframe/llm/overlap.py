"""Similarity join of documents on their sets of five-word shingles.

Two sets with a Jaccard similarity of 0.8 share at least one of their first
shingles in any common order, so only documents that do are compared. To bound how
much two sets can share without reading them, shingles are hashed to groups: a set
becomes a point of group counts, and the sum of the smaller coordinates of two
points is never less than the overlap of their sets. A packed R-tree over the points
bounds whole boxes at once. Pairs that pass are verified on the sets themselves.

Groups of near copies may be large, so not all their pairs are looked at: documents
are first joined to a few leaders, and a pair whose documents already hang together
needs no further proof.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm.components import components
from cogniframe.llm.store import stored
from cogniframe.llm.words import Piece, distinct_within, mix, pieces, window_hashes, window_starts
from cogniframe.session import discard

SHINGLE = 5
PERCENT = 80
GROUPS = 128
LEAF = 16
SLICE = 2048
LEADERS = 4
#: A shingle is common if it is among the first ones of more than so many documents; common shingles are ordered last.
RARE = 16
#: Common shingles that are sent to every task, 8 bytes each. Where there are more, only the commonest are ordered last.
COMMON = 1 << 20


def shingle_sets(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of the distinct shingles of every text, in that order; a shorter text is one shingle."""
    words, owner, n = piece.word_hashes(fold_case=True), piece.owner(), piece.n_words
    at = np.flatnonzero(window_starts(piece.first, SHINGLE)) if len(words) else np.empty(0, np.int64)
    values = window_hashes(words, SHINGLE)[at] if len(at) else np.empty(0, np.uint64)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        more = n[short] > k
        whole[more] = mix(whole[more] + words[piece.first[:-1][short[more]] + k] + np.uint64(k + 1))
    owner, values = np.concatenate([owner[at], short]), np.concatenate([values, whole])
    order = np.argsort(owner, kind="stable")
    return distinct_within(owner[order], values[order])


def _named(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle sets with their bounds by text, and a name for each set that does not depend on the text."""
    owner, values = shingle_sets(piece)
    bounds = np.searchsorted(owner, np.arange(len(piece) + 1))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    names = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)
    return owner, values, bounds, names


def _first_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(key, set_id): as many shingles of each set as two similar sets need to share one; ``common`` ones, given in order, come last."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                owner, values, bounds, names = _named(piece)
                place = np.minimum(np.searchsorted(shared.value, values), max(len(shared.value) - 1, 0))
                late = shared.value[place] == values if len(shared.value) else np.zeros(len(values), bool)
                if late.any():
                    order = np.argsort(2 * owner + late, kind="stable")
                    values = values[order]
                n = np.diff(bounds)
                enough = n - (PERCENT * n + 99) // 100 + 1
                keep = np.arange(len(values)) - bounds[owner] < enough[owner]
                yield pa.record_batch([pa.array(values[keep].view(np.int64)), pa.array(names[owner[keep]])], names=["key", "set_id"])

    return docs.select("text").mapInArrow(run, "key long, set_id long")


def _common(docs: DataFrame) -> np.ndarray:
    """Shingles that bring together many documents when sets are ordered by hash alone."""
    counts = _first_shingles(docs, np.empty(0, np.uint64)).groupBy("key").count().where(F.col("count") > RARE)
    uses = stored(counts.select("key", F.floor(F.log2("count")).alias("level")), "common-shingles")
    held, least = 0, 64
    for level, n in sorted(uses.groupBy("level").count().collect(), reverse=True):
        if (held := held + n) > COMMON:
            break
        least = level
    return np.sort(uses.where(F.col("level") >= least).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))


def _packed(point: np.ndarray) -> bytes:
    """A point's coordinates, in one byte each where they fit and else in four."""
    return point.astype(np.uint8 if point.max(initial=0) < 256 else np.int32).tobytes()


def _points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    if all(len(r) == GROUPS for r in rows):
        return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, GROUPS)
    return np.stack([np.frombuffer(r, np.uint8 if len(r) == GROUPS else np.int32).astype(np.int32) for r in rows])


def _profiles(docs: DataFrame) -> DataFrame:
    """Every document's set: its name, size and point."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                owner, values, bounds, names = _named(piece)
                cell = owner * GROUPS + (values % np.uint64(GROUPS)).astype(np.int64)
                counts = np.bincount(cell, minlength=len(piece) * GROUPS).reshape(-1, GROUPS)
                arrays = [batch["doc_id"].slice(piece.rows.start, len(piece)), pa.array(names), pa.array(np.diff(bounds), pa.int64()), pa.array([_packed(c) for c in counts], pa.binary())]
                yield pa.record_batch(arrays, names=["doc_id", "set_id", "n_shingles", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, n_shingles long, counts binary")


def _sets(docs: DataFrame) -> DataFrame:
    """(set_id, n, fine, shingles): the sorted members of every set, and a point with about two of them per coordinate."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                _, values, bounds, names = _named(piece)
                data = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                fine = [_fine_point(values[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                arrays = [pa.array(names), pa.array(np.diff(bounds), pa.int64()), pa.array(fine, pa.binary()), pa.array(data, pa.binary())]
                yield pa.record_batch(arrays, names=["set_id", "n", "fine", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, n long, fine binary, shingles binary")


def _fine_point(values: np.ndarray) -> np.ndarray:
    width = 1 << max(0, len(values) // 2 - 1).bit_length()
    return np.bincount((values % np.uint64(width)).astype(np.int64), minlength=width).astype(np.uint16)


def fine_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Summed coordinate minima of two points, the longer of which is folded to the width of the other."""
    width = min(len(a), len(b))
    return int(np.minimum(*(x.reshape(-1, width).sum(0, dtype=np.int64) for x in (a, b))).sum())

def similar(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether an overlap of sets of sizes ``a`` and ``b`` makes them similar."""
    return 100 * overlap >= PERCENT * (a + b - overlap)


def box_pairs(points: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose summed coordinate minima allow similar sets.

    Rows of a group stand together. They are packed into boxes in order of size, boxes
    are joined where their largest corners allow it, then the points within.
    """
    order = np.lexsort((points[:, 0], sizes, group))
    points, sizes, group = points[order], sizes[order], group[order]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    length = np.diff(np.append(first, len(group)))
    boxes = -(-length // LEAF)
    start = np.repeat(first, boxes) + LEAF * (np.arange(boxes.sum()) - np.repeat(np.cumsum(boxes) - boxes, boxes))
    end = np.minimum(start + LEAF, np.repeat(first + length, boxes))
    left, right = [np.arange(len(start))], [np.arange(len(start))]
    corner = np.maximum.reduceat(points, start) if len(start) else points
    base = np.cumsum(boxes) - boxes
    for g in np.flatnonzero(boxes > 1):
        for i in range(base[g], base[g] + boxes[g] - 1):
            others = np.arange(i + 1, base[g] + boxes[g])
            others = others[PERCENT * sizes[start[others]] <= 100 * sizes[end[i] - 1]]
            bound = np.minimum(corner[i], corner[others]).sum(1, dtype=np.int64)
            others = others[similar(bound, sizes[start[i]], sizes[start[others]])]
            left.append(np.full(len(others), i))
            right.append(others)
    left, right = np.concatenate(left), np.concatenate(right)
    a_out, b_out = [], []
    for k in range(0, len(left), 4096):
        a, b = left[k : k + 4096], right[k : k + 4096]
        width = (end - start)[b]
        many = (end - start)[a] * width
        pair = np.repeat(np.arange(len(a)), many)
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        x, y = start[a][pair] + place // width[pair], start[b][pair] + place % width[pair]
        keep = x < y
        x, y = x[keep], y[keep]
        keep = PERCENT * np.maximum(sizes[x], sizes[y]) <= 100 * np.minimum(sizes[x], sizes[y])
        x, y = x[keep], y[keep]
        for j in range(0, len(x), 1 << 15):
            p, q = x[j : j + (1 << 15)], y[j : j + (1 << 15)]
            ok = similar(np.minimum(points[p], points[q]).sum(1, dtype=np.int64), sizes[p], sizes[q])
            a_out.append(order[p[ok]])
            b_out.append(order[q[ok]])
    return (np.concatenate(a_out), np.concatenate(b_out)) if a_out else (np.empty(0, np.int64),) * 2


def _tree_pairs(blocks: DataFrame) -> DataFrame:
    """(a, b) of sets in one block, of different components, that the points allow to be similar."""

    def solve(table: pa.Table):
        get = lambda c: table[c].to_numpy()
        block = np.column_stack([get("key"), get("i"), get("j")])
        group = np.cumsum(np.append(0, (block[1:] != block[:-1]).any(1)))
        points = _points(table["counts"])
        x, y = box_pairs(points, get("n"), group)
        part, component, ids = get("part"), get("component"), get("set_id")
        keep = (component[x] != component[y]) & ((get("i") == get("j"))[x] | (part[x] != part[y]))
        a, b = ids[x[keep]], ids[y[keep]]
        return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            key, i, j = (rest[c].to_numpy() for c in ("key", "i", "j"))
            change = np.flatnonzero((key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]))
            if len(change):  # the last block may go on in the next batch
                cut = int(change[-1]) + 1
                yield solve(rest.slice(0, cut))
                rest = rest.slice(cut)
        if rest is not None and len(rest):
            yield solve(rest)

    return blocks.mapInArrow(run, "a long, b long")


def _with(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Adds the sizes of both sets of the pairs (a, b), and ``column`` of both."""
    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("n").alias(f"{s}_n"), F.col(column).alias(f"{s}_data"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _allowed(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs whose points allow them to be similar."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                overlap = np.minimum(_points(batch["a_data"]), _points(batch["b_data"])).sum(1, dtype=np.int64)
                keep = pa.array(similar(overlap, batch["a_n"].to_numpy(), batch["b_n"].to_numpy()))
                yield pa.record_batch([batch["a"].filter(keep), batch["b"].filter(keep)], names=["a", "b"])

    return _with(pairs, points, "counts").mapInArrow(run, "a long, b long")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """(a, b) of every set and the leader of each shingle it shares."""
    leader = F.min_by("set_id", F.xxhash64("set_id", F.pmod("key", F.lit(LEADERS))))
    pairs = members.join(members.groupBy("key").agg(leader.alias("leader")), "key").where("set_id <> leader")
    return pairs.select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, name: str) -> DataFrame:
    """The pairs whose sets are similar; only the texts of these sets are read again."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = classes.join(needed, "set_id").select(F.col("doc_id").alias("first_id"))
    sets = stored(_sets(docs.join(needed, F.col("doc_id") == F.col("first_id")).select("text")), "shingle-sets")

    def bound(batches):  # long sets need more groups to be told apart, which is still far less than their members
        for batch in batches:
            point = lambda x: np.frombuffer(x.as_py(), np.uint16)
            overlap = np.array([fine_bound(point(a), point(b)) for a, b in zip(batch["a_data"], batch["b_data"])], np.int64)
            keep = pa.array(similar(overlap, batch["a_n"].to_numpy(), batch["b_n"].to_numpy()), pa.bool_())
            yield pa.record_batch([batch["a"].filter(keep), batch["b"].filter(keep)], names=["a", "b"])

    pairs = stored(_with(pairs, sets, "fine").mapInArrow(bound, "a long, b long"), "bounded-pairs")

    def run(batches):
        for batch in batches:
            n, m = batch["a_n"].to_numpy(), batch["b_n"].to_numpy()
            overlap = np.zeros(len(n), np.int64)
            for i, (a, b) in enumerate(zip(batch["a_data"], batch["b_data"])):
                both = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in (a, b)])
                both.sort(kind="stable")
                overlap[i] = (both[1:] == both[:-1]).sum()
            keep = pa.array(similar(overlap, n, m), pa.bool_())
            yield pa.record_batch([batch["a"].filter(keep), batch["b"].filter(keep)], names=["a", "b"])

    found = stored(_with(pairs, sets, "shingles").mapInArrow(run, "a long, b long"), name)
    discard(sets)
    return found


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, set_id) of every document.

    Texts are compared without regard to the case of A-Z. ``component_id`` is the
    smallest id that a chain of similar documents leads to. Null texts and texts
    without words have no shingles and stay alone. Rows that share an id count as
    one document each. Sets and shingles are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(_profiles(docs), "shingle-profiles")
    full = profiles.where("n_shingles > 0")
    classes = stored(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "shingle-classes")
    points = full.select("set_id", F.col("n_shingles").alias("n"), "counts").dropDuplicates(["set_id"])
    points = stored(points, "shingle-points")

    first = _first_shingles(docs, _common(docs))
    keys = first.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    members = stored(first.join(keys.select("key"), "key").distinct(), "shared-shingles")

    led = stored(_allowed(_leader_pairs(members), points), "leader-pairs")
    links = _verified(led, docs, classes, "leader-links")
    joined = components(links).withColumnRenamed("node", "set_id")
    placed = members.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = stored(placed, "placed-shingles")
    open_keys = placed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    parts = F.ceil(F.col("size") / SLICE).cast("int")
    rows = placed.join(open_keys.select("key", parts.alias("parts")), "key").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).join(points, "set_id")
    blocks = rows.select("key", "i", "j", "part", "set_id", "component", "n", "counts").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    close = stored(_tree_pairs(blocks).distinct(), "further-pairs")
    more = _verified(close, docs, classes, "further-links")

    whole = components(links.union(more)).withColumnRenamed("node", "set_id")
    named = classes.join(whole, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = stored(named, "set-components")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select(F.col("set_id").alias("known"), "component_id")
    out = profiles.drop("counts").join(named, (F.col("set_id") == F.col("known")) & (F.col("n_shingles") > 0), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id")
