"""Group differences that remain once covariates are accounted for.

Both least-squares fits of a variable need only the variances and covariances
of its columns, which Spark sums up in one aggregate over all rows.  What is
left to solve is one small matrix per variable.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.operators.tails import f_upper
from cogniframe.preset import CLASSES

# Shares of a column's spread, or of a variable's, below which what is left counts as rounding error.
NOTHING_LEFT = 1e-9


def explained(moments: np.ndarray, target: int, columns: list[int]) -> tuple[float, int]:
    """Residual variance of ``target`` after a fit on ``columns``, and how many of them are independent.

    ``moments`` is the covariance matrix.  Columns enter one after another; each is swept out of all others, and
    one whose spread the earlier ones explain is passed over.
    """
    left = moments.copy()
    rank = 0
    for c in columns:
        if left[c, c] <= NOTHING_LEFT * moments[c, c] or moments[c, c] <= 0:
            continue
        left = left - np.outer(left[:, c], left[c, :]) / left[c, c]
        rank += 1
    return max(float(left[target, target]), 0.0), rank


def adjusted_differences(table: DataFrame, variables: list[str], covariates: list[str], group: str = "dc", groups: tuple[int, ...] = CLASSES) -> DataFrame:
    """F test per variable of whether ``group`` explains more of it than the covariates do alone.

    Rows without a value are left out, as are groups with a single value.  The result is null where the covariates
    already tell the groups apart, no degree of freedom is left, or the fit is exact.
    """
    pairs = [F.struct(F.lit(v).alias("domain"), F.col(v).cast("double").alias("y")) for v in variables]
    long = table.select(group, *covariates, F.explode(F.array(*pairs)).alias("_p")).select("_p.domain", "_p.y", group, *covariates)
    long = long.where(F.col("y").isNotNull() & F.col(group).isin(*groups))
    kept = long.groupBy("domain", group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    long = long.join(kept.select("domain", group), ["domain", group])
    columns = [F.col("y"), *[F.col(c).cast("double") for c in covariates], *[(F.col(group) == g).cast("double") for g in groups]]
    entries = list(combinations_with_replacement(range(len(columns)), 2))
    sums = long.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.covar_pop(columns[a], columns[b]) for a, b in entries]).alias("moments"))
    size, first = len(columns), 1 + len(covariates)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for domain, n, values in zip(batch["domain"], batch["n"], batch["moments"]):
                m = np.zeros((size, size))
                for (a, b), v in zip(entries, values):
                    m[a, b] = m[b, a] = v
                rss0, r0 = explained(m, 0, list(range(1, first)))
                rss1, r1 = explained(m, 0, list(range(1, size)))
                exact = rss1 <= NOTHING_LEFT * m[0, 0]
                rows.append((domain, n, rss0, rss1, r1 - r0, n - r1 - 1, exact))
            yield pd.DataFrame(rows, columns=["domain", "n", "rss0", "rss1", "df1", "df2", "exact"])

    solved = sums.mapInPandas(solve, "domain string, n long, rss0 double, rss1 double, df1 long, df2 long, exact boolean")
    tested = (F.col("df1") > 0) & (F.col("df2") > 0) & ~F.col("exact")
    solved = solved.withColumn("f", F.when(tested, (F.col("rss0") - F.col("rss1")) / F.col("df1") / (F.col("rss1") / F.col("df2"))))
    grid = table.sparkSession.createDataFrame([(v,) for v in variables], "domain string")
    return grid.join(solved, "domain", "left").select(
        "domain",
        F.coalesce("n", F.lit(0)).alias("n"),
        "f",
        F.round(f_upper(F.col("f"), F.col("df1"), F.col("df2")), 6).alias("p_value"),
        F.when(F.col("f").isNotNull(), (F.col("rss0") - F.col("rss1")) / F.col("rss0")).alias("effect_size"),
    )
