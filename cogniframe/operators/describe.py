"""Descriptive statistics of wide tables: counts, moments, quantiles, histograms,
densities, box-plot statistics and pairwise least-squares lines.

Wide columns are turned into long ``(column, value)`` rows with ``unpivot`` so
that one grouped aggregate describes every column at once.  Exact quantiles
use Spark's ``percentile``, whose buffer holds one count per distinct value,
which stays small for score columns whatever the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.preset import CLASS_NAMES, CLASS_SLUGS, CLASSES, EDUCATION_NAMES

STAT_COLUMNS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None, name: str = "column") -> DataFrame:
    """``(keep..., column, value)`` rows for every listed column, values as doubles (nulls kept)."""
    keep = keep or []
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(keep, columns, name, "value")


def _describe_aggs(v: str = "value") -> list:
    q = F.percentile(F.col(v), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]


def _describe_select(keys: list[str]) -> list:
    return [
        *keys,
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
    ]


def describe(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column (per group)."""
    by = by or []
    long = long_values(df, columns, by)
    return long.groupBy(*by, "column").agg(*_describe_aggs()).select(*_describe_select([*by, "column"]))


def class_distribution(table: DataFrame, attributes: dict[str, dict[int, str]] | None = None) -> DataFrame:
    """Count and percent of rows per value of each attribute, listing every known value.

    ``attributes`` maps a column to its known values and their names; by
    default the diagnosis classes and the two education levels.
    """
    attributes = attributes or {"dc": CLASS_NAMES, "nivel_estudio": EDUCATION_NAMES}
    spark = table.sparkSession
    known = spark.createDataFrame(
        [(a, int(v), name) for a, names in attributes.items() for v, name in names.items()],
        "attribute string, value int, class_name string",
    )
    pairs = table.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("int").alias("value")) for a in attributes])).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("attribute").agg(F.sum("n").alias("_total"))
    out = known.join(counts, ["attribute", "value"], "left").join(totals, "attribute", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select(
        "attribute",
        "value",
        "class_name",
        n.alias("n"),
        F.when(F.col("_total") > 0, 100.0 * n / F.col("_total")).otherwise(F.lit(0.0)).cast("double").alias("pct"),
    )


def class_name(c) -> F.Column:
    """Readable name of a diagnosis label."""
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(names, c)


def age_group_stats(table: DataFrame, group: str = "dc", value: str = "age_num", places: int = 3) -> DataFrame:
    """n, mean, sample std, min and max of ``value`` per group, rounded half-up."""
    return table.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(value), places).alias("mean_age"),
        F.round(F.stddev_samp(value), places).alias("std_age"),
        F.min(value).cast("int").alias("min_age"),
        F.max(value).cast("int").alias("max_age"),
    ).select(group, class_name(F.col(group)).alias("group_name"), "n", "mean_age", "std_age", "min_age", "max_age")


def group_summary_wide(table: DataFrame, columns: list[str], group: str = "dc", places: int = 2) -> DataFrame:
    """One row per column with n, mean, median and sample std of each group, rounded half-up."""
    long = long_values(table, columns, [group], "domain")
    aggs = []
    for g in CLASSES:
        v = F.when(F.col(group) == g, F.col("value"))
        s = CLASS_SLUGS[g]
        aggs += [
            F.count(v).alias(f"n_{s}"),
            F.round(F.avg(v), places).alias(f"mean_{s}"),
            F.round(F.percentile(v, F.lit(0.5)), places).alias(f"median_{s}"),
            F.round(F.stddev_samp(v), places).alias(f"std_{s}"),
        ]
    return long.groupBy("domain").agg(*aggs)


def group_profile(table: DataFrame, columns: list[str], group: str = "dc") -> DataFrame:
    """Mean and count of the non-null values of each column per group."""
    long = long_values(table, columns, [group], "domain")
    return long.groupBy(group, "domain").agg(F.count("value").alias("n"), F.avg("value").alias("mean_score"))


def crosstab(table: DataFrame, row: str = "nivel_estudio", col: str = "dc") -> DataFrame:
    """Counts of rows per ``row`` value and class of ``col``, with a total."""
    aggs = [F.count_if(F.col(col) == g).alias(f"n_{CLASS_SLUGS[g]}") for g in CLASSES]
    out = table.groupBy(row).agg(*aggs)
    return out.withColumn("total", sum((F.col(f"n_{CLASS_SLUGS[g]}") for g in CLASSES), F.lit(0)).cast("long"))


def scoped_values(table: DataFrame, columns: list[str], group: str = "dc") -> DataFrame:
    """Non-null ``(domain, scope, value)`` rows: every value in scope ``all`` and in ``{group}={g}``."""
    long = long_values(table, columns, [group], "domain").where(F.col("value").isNotNull())
    scopes = F.array(F.lit("all"), F.concat(F.lit(f"{group}="), F.col(group).cast("string")))
    return long.select("domain", F.explode(scopes).alias("scope"), "value").where(F.col("scope").isNotNull())


def histogram(table: DataFrame, columns: list[str], group: str = "dc", bins_all: int = 20, bins_group: int = 8) -> DataFrame:
    """Equal-width histograms of each column: ``bins_all`` over all values, ``bins_group`` per group.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` with the maximum in the last
    bin; with ``lo == hi`` every value is in bin 0 and ``w`` is 0.  Empty bins
    are listed with count 0.
    """
    vals = scoped_values(table, columns, group)
    ranges = vals.groupBy("domain", "scope").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.withColumn("bins", F.when(F.col("scope") == "all", F.lit(bins_all)).otherwise(F.lit(bins_group)))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    joined = vals.join(ranges, ["domain", "scope"])
    def edge(i):
        return F.col("lo") + i * F.col("w")

    raw = F.when(F.col("w") > 0, F.floor((F.col("value") - F.col("lo")) / F.col("w"))).otherwise(F.lit(0))
    b = F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1)
    # Move values that rounding put on the wrong side of a computed edge.
    b = F.when((F.col("w") > 0) & (F.col("value") < edge(b)) & (b > 0), b - 1).otherwise(b)
    b = F.when(
        (F.col("w") > 0) & (F.col("value") >= edge(b + 1)) & (b < F.col("bins") - 1), b + 1
    ).otherwise(b)
    counts = joined.select("domain", "scope", b.cast("int").alias("bin")).groupBy("domain", "scope", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = ranges.select("domain", "scope", "lo", "w", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, ["domain", "scope", "bin"], "left").select(
        "domain",
        "scope",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def kernel_density(table: DataFrame, columns: list[str], group: str = "dc", points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column on a grid of ``points``, overall and per group.

    Bandwidth is ``s * n^(-1/5)`` with the sample std ``s``; the grid runs from
    ``min - 3h`` to ``max + 3h``.  Scopes with fewer than two values or zero
    spread are left out.  Values are reduced to distinct values with counts
    before they meet the grid, so the work is distinct values times points.
    """
    vals = scoped_values(table, columns, group)
    stats = vals.groupBy("domain", "scope").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start, stop = F.col("lo") - 3 * F.col("h"), F.col("hi") + 3 * F.col("h")
    grid = stats.select(
        "domain", "scope", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), start.alias("_a"), stop.alias("_b")
    ).withColumn(
        "x",
        F.when(F.col("point") == points - 1, F.col("_b")).otherwise(
            F.col("_a") + F.col("point") * ((F.col("_b") - F.col("_a")) / F.lit(points - 1))
        ),
    )
    distinct = vals.groupBy("domain", "scope", "value").agg(F.count(F.lit(1)).alias("t"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("t") * F.exp(-(z * z) / 2)
    return (
        grid.join(distinct, ["domain", "scope"])
        .groupBy("domain", "scope", "point", "x", "n", "h")
        .agg(F.sum(kernel).alias("_k"))
        .select(
            "domain",
            "scope",
            "point",
            "x",
            (F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        )
    )


def box_stats(table: DataFrame, columns: list[str], group: str = "dc") -> DataFrame:
    """Quartiles, mean, whiskers (furthest values within 1.5 IQR) and outlier count per group and column."""
    long = long_values(table, columns, [group], "domain").where(F.col("value").isNotNull())
    q = long.groupBy(group, "domain").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.avg("value").alias("mean"),
    ).select(group, "domain", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "mean")
    joined = long.join(q, [group, "domain"])
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = joined.groupBy(group, "domain", "n", "q1", "median", "q3", "mean").agg(
        F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("whisker_high"),
    )
    outliers = joined.join(whiskers.select(group, "domain", "whisker_low", "whisker_high"), [group, "domain"]).groupBy(
        group, "domain"
    ).agg(F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias("n_outliers"))
    return whiskers.join(outliers, [group, "domain"]).select(
        group, "domain", "n", "q1", "median", "q3", "mean", "whisker_low", "whisker_high", "n_outliers"
    )


def pairwise_regression(table: DataFrame, columns: list[str], group: str = "dc") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` for every ordered pair of columns, per group.

    One aggregate computes every pair in a single pass over the table; rows
    count for a pair when both values are present.
    """
    pairs = [(x, y) for x in columns for y in columns if x != y]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_count(ys, xs).alias(f"n{i}"),
            F.regr_slope(ys, xs).alias(f"s{i}"),
            F.regr_intercept(ys, xs).alias(f"c{i}"),
            F.regr_r2(ys, xs).alias(f"r{i}"),
        ]
    wide = table.groupBy(group).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("x_domain"),
                    F.lit(y).alias("y_domain"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"s{i}").alias("slope"),
                    F.col(f"c{i}").alias("intercept"),
                    F.col(f"r{i}").alias("r2"),
                )
                for i, (x, y) in enumerate(pairs)
            ]
        )
    )
    out = wide.select(group, rows.alias("p")).select(group, "p.*")
    defined = (F.col("n") >= 2) & F.col("slope").isNotNull()
    return out.select(
        group,
        "x_domain",
        "y_domain",
        "n",
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("intercept")).alias("intercept"),
        F.when(defined, F.col("r2")).alias("r2"),
    )
