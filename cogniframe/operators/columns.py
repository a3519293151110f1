"""Column names of wide tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.functions.text import slugify


def slug_column_names(table: DataFrame) -> DataFrame:
    """``table`` with every column named by the slug of its name, as labels are matched elsewhere.

    Raises ``ValueError``, naming the columns, if two would share a name (case aside) or one would have none.
    """
    names = table.sparkSession.createDataFrame(list(enumerate(table.columns)), "position int, name string")
    slugs = [r.slug for r in sorted(names.select("position", slugify(F.col("name")).alias("slug")).collect())]
    sources = defaultdict(list)
    for name, slug in zip(table.columns, slugs):
        sources[slug.lower()].append(name)
    clashes = {slug: found for slug, found in sources.items() if len(found) > 1 or not slug}
    if clashes:
        raise ValueError("columns without a name of their own: " + "; ".join(f"{found} -> {slug!r}" for slug, found in clashes.items()))
    return table.toDF(*slugs)
