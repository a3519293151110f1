"""Hard-negative mining: for every anchor and positive, the closest vectors of other labels within a score window.

An anchor has several positives, and the windows below them overlap. The upper limits
of the windows split the scores into disjoint slots. Each block of vectors reports only
its best few per slot, Spark keeps the best of these, and since a window is a run of
slots from its limit down, merging the slots in descending order answers every window
of the anchor from one short list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogniframe.llm.store import stored

BLOCK, ANCHOR_BLOCK = 4096, 1024
#: Blocks of vectors that one group of rows holds while all anchors pass by.
SLICE = 8
#: Anchors whose scores with a block are held at once.
STRIP = 128
LOWEST = np.iinfo(np.int64).min


def _integers(vectors: DataFrame, unit: float) -> DataFrame:
    """Usable vectors with their components as 64-bit integers."""

    def run(batches):
        for batch in batches:
            rows = batch.filter(pc.and_(batch["embedding"].is_valid(), batch["label"].is_valid()))
            lists = rows["embedding"]
            width = lists.value_lengths().to_numpy()
            x = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null components become NaN
            end = np.cumsum(width)
            bad = np.append(0, np.cumsum(~np.isfinite(x)))
            usable = np.flatnonzero(bad[end] == bad[end - width])
            with np.errstate(invalid="ignore"):
                whole = np.floor(x * unit).astype(np.int64)
            data = [whole[end[i] - width[i] : end[i]].tobytes() for i in usable]
            arrays = [rows[c].take(pa.array(usable)) for c in ("vec_id", "label")]
            yield pa.record_batch([*arrays, pa.array(width[usable], pa.int32()), pa.array(data, pa.binary())], names=["vec_id", "label", "width", "data"])

    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")]
    return vectors.select(*columns).mapInArrow(run, "vec_id long, label long, width int, data binary")


def _packed(rows: DataFrame, size: int, extra: str | None = None) -> DataFrame:
    """Packs vectors of one width into blocks of about ``size``, one row per block; ``extra`` names a further binary column."""
    data = ["data", extra] if extra else ["data"]
    parts = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    # One row per width; the rows of a common width are dealt by block.
    dealt = rows.join(F.broadcast(parts), "width").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        packed = {c: [table[c].to_numpy().tobytes()] for c in ("vec_id", "label")} | {c: [b"".join(table[c].to_pylist())] for c in data}
        return pa.table({"width": table["width"][:1], "part": table["part"][:1], **packed})

    schema = "width int, part int, vec_id binary, label binary, " + ", ".join(f"{c} binary" for c in data)
    return dealt.select("width", "part", "vec_id", "label", *data).groupBy("width", "part").applyInArrow(pack, schema)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; through doubles where these hold every sum exactly."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1) < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of every group, ties by the smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.empty(0, np.int64)
    place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
    return order[place < k]


def best_positives(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` best allowed scores of every row."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, LOWEST)
        allowed = allowed & (scores >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    keep = _first(row, scores[row, column], ids[column], k)
    return row[keep], column[keep]


def best_by_slot(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, limits: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, slot) of the ``k`` best allowed scores in every slot of every row.

    ``limits`` holds each row's upper limits in descending order; slot i reaches from the
    i-th limit down to the next. Scores above all limits or below ``floors`` are in no window.
    """
    row, column = np.nonzero(allowed & (scores <= limits[:, :1]) & (scores >= floors[:, None]))
    score = scores[row, column]
    slot = (limits[row] >= score[:, None]).sum(1)
    keep = _first(row * (limits.shape[1] + 1) + slot, score, ids[column], k)
    return row[keep], column[keep], slot[keep]


def _meetings(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of vectors of its width.

    All vectors may have one width, so blocks are dealt over slices and each slice gets its own copy of the anchors.
    """
    slices = F.broadcast(blocks.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")))
    asked = anchors.join(slices, "width").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices", "part")
    dealt = blocks.join(slices, "width").withColumn("slice", F.pmod("part", "slices").cast("int")).drop("slices", "part")
    names = {c: f"anchor_{c}" for c in asked.columns if c not in ("width", "slice")}
    return asked.withColumnsRenamed(names).join(dealt, ["width", "slice"])


def _scored(meetings: DataFrame, k: int, windows: tuple[int, int] | None = None) -> DataFrame:
    """(anchor_id, vec_id, score, slot) of the best matches in each pair of blocks.

    Without ``windows`` these are the best of the anchor's label; with the least and most
    per cent of a positive's score, the best of other labels in every slot.
    """

    def solve(row: dict):
        get = lambda c: np.frombuffer(row[c], np.int64)
        ids, labels, anchor_ids, anchor_labels = get("vec_id"), get("label"), get("anchor_vec_id"), get("anchor_label")
        data, anchors = get("data").reshape(len(ids), -1), get("anchor_data").reshape(len(anchor_ids), -1)
        for a in range(0, len(anchor_ids), STRIP):
            part = slice(a, a + STRIP)
            scores = _products(anchors[part], data)
            same = anchor_labels[part, None] == labels
            if windows is None:
                i, j = best_positives(scores, same & (anchor_ids[part, None] != ids), ids, k)
                slot = np.zeros(len(i), np.int64)
            else:
                positives = get("anchor_positives").reshape(len(anchor_ids), -1)[part]
                limits = np.sort(windows[1] * positives // 100, axis=1)[:, ::-1]
                floors = (-(-windows[0] * positives // 100)).min(1)
                i, j, slot = best_by_slot(scores, ~same, ids, limits, floors, k)
            yield anchor_ids[part][i], ids[j], scores[i, j], slot

    def run(batches):
        for batch in batches:
            for k_row in range(batch.num_rows):
                for found in solve(batch.slice(k_row, 1).to_pylist()[0]):
                    yield pa.record_batch([pa.array(x) for x in found], names=["anchor_id", "vec_id", "score", "slot"])

    return meetings.mapInArrow(run, "anchor_id long, vec_id long, score long, slot long")


def _leaders(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each group; Spark limits the groups of every task before it shuffles them."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _with_scores(rows: DataFrame, n: int) -> DataFrame:
    """Packs the scores of each anchor's positives; where there are fewer than ``n``, the lowest is repeated and adds no slot."""

    def run(batches):
        for batch in batches:
            packed = [np.array(s + s[-1:] * (n - len(s)), np.int64).tobytes() for s in batch["scores"].to_pylist()]
            yield pa.record_batch([*(batch[c] for c in ("vec_id", "label", "width", "data")), pa.array(packed, pa.binary())], names=["vec_id", "label", "width", "data", "positives"])

    return rows.mapInArrow(run, "vec_id long, label long, width int, data binary, positives binary")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, unit: float = 256.0
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``vec_id``, ``embedding`` and ``label``.

    A score is the inner product of components x taken as floor(``unit`` * x). The
    positives of an anchor are its best ``positives`` other rows of the same label. For
    each of them come the best ``negatives`` rows of other labels whose score is
    ``least`` to ``most`` per cent of the positive's. Ties go to the smaller id; where
    there are fewer rows, all count. Rows with a null label or vector, or a component
    that is null or not finite, take no part, and only vectors of one width are compared.
    Repeated rows count once; other columns are left out.
    """
    anchor = vectors.withColumn("asked", is_anchor).where("asked").select("vec_id").distinct()
    rows = stored(_integers(vectors, unit).dropDuplicates(), "negative-vectors")
    blocks = stored(_packed(rows, BLOCK), "negative-blocks")
    anchors = stored(rows.join(anchor, "vec_id", "left_semi"), "negative-anchors")

    found = _scored(_meetings(_packed(anchors, ANCHOR_BLOCK), blocks), positives)
    near = stored(_leaders(found, ["anchor_id"], positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place"), "positives")

    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores"))
    limited = _with_scores(anchors.join(known, "vec_id"), positives)
    found = _scored(_meetings(_packed(limited, ANCHOR_BLOCK, "positives"), blocks), negatives, (least, most))
    best = _leaders(found, ["anchor_id", "slot"], negatives)

    # At most positives x negatives rows per anchor: the slots in descending order.
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id"))))
    slots = best.groupBy("anchor_id").agg(ordered.alias("slots"))
    inside = lambda x: (100 * -x["below"] <= most * F.col("positive_score")) & (100 * -x["below"] >= least * F.col("positive_score"))
    chosen = near.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(F.filter("slots", inside), 1, negatives)).alias("at", "found"))
    return chosen.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "found.negative_id", "positive_score", (-F.col("found.below")).alias("negative_score"))
