"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.llm.store import stored
from cogniframe.session import discard


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``); a component is named by its least node.

    Each round links a node's larger neighbours, then its smaller ones, to the least
    node around it, until every node hangs on its component's least. Links to the
    node itself and repeated links change nothing.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b"), F.col("a")))
        # Read from a table, the least neighbours leave Spark free to split the many links of one node over tasks.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a <> b").distinct()
        large = stored(large, "links")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        discard(least)
        least = stored(down.groupBy("a").agg(F.min("b").alias("top")), "least")
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).union(least.select("a", F.col("top").alias("b")))
        old, links = links, stored(small.where("a <> b").distinct(), "links")
        discard(old, large, least)
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(links.select(F.col("b"), F.col("b")).distinct())
