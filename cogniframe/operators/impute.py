"""Missing-value imputation.

Fill values come from one aggregate over the (long) observations or the score
table; the aggregate is tiny (one row per group and column), so Spark's
adaptive execution broadcasts it back for the fill without a second shuffle of
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.preset import HIGH_MISSING


def impute_by_group(
    ratings: DataFrame,
    group_col: str = "dc",
    keys: tuple[str, ...] = ("layout", "test_name"),
    value_col: str = "rating",
    high_missing: float = HIGH_MISSING,
) -> DataFrame:
    """Fills missing ratings with the most frequent rating of the sheet's group.

    Per ``keys`` (layout and test), ``rate`` is the share of null values.  A
    column with no nulls, or with ``rate >= high_missing``, is left as is.
    Otherwise a null takes the mode of its ``(keys, group)``, or the mode of
    ``keys`` when the group has no value; ties go to the smallest text.
    ``was_missing`` flags every null and ``imputed`` every filled value.
    """
    k = list(keys)
    # Counting each text first keeps every later group as small as its number of distinct texts.
    counts = ratings.groupBy(*k, group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    value, n = F.col(value_col), F.col("_n")
    most_frequent = F.min_by(value, F.when(value.isNotNull(), F.struct(-n, value)))
    by_group = counts.groupBy(*k, group_col).agg(most_frequent.alias("_group_mode"))
    totals = counts.groupBy(*k, value_col).agg(F.sum("_n").alias("_n"))
    missing_share = F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)) / F.sum(n)
    overall = totals.groupBy(*k).agg(most_frequent.alias("_overall_mode"), missing_share.alias("_rate"))
    # One row per column and group: sent to every task, so that the ratings themselves are not shuffled.
    joined = ratings.join(F.broadcast(overall), k, "left").join(F.broadcast(by_group), [*k, group_col], "left")
    missing = F.col(value_col).isNull()
    fillable = missing & (F.col("_rate") > 0) & (F.col("_rate") < high_missing)
    filled = F.when(fillable, F.coalesce("_group_mode", "_overall_mode")).otherwise(F.col(value_col))
    others = [c for c in ratings.columns if c != value_col]
    return joined.select(
        *others,
        filled.alias(value_col),
        missing.alias("was_missing"),
        (missing & filled.isNotNull()).alias("imputed"),
    )


def fill_group_median(
    df: DataFrame,
    columns: list[str],
    group_col: str = "dc",
    high_missing: float = HIGH_MISSING,
) -> DataFrame:
    """Fills nulls of each column under ``high_missing`` null share with its group median.

    The share is over all rows.  No flags are added and there is no fallback:
    a group without values keeps its nulls.  Columns at or above the limit are
    unchanged.
    """
    per_group = df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns],
        *[F.median(c).alias(f"_median_{c}") for c in columns],
    )
    # One row per group: the totals over groups run on this small table.
    everything = Window.partitionBy()
    fills = per_group.select(
        F.col(group_col).alias("_group"),
        *[
            F.when(
                F.sum(f"_null_{c}").over(everything) / F.sum("_n").over(everything) < high_missing,
                F.col(f"_median_{c}"),
            ).alias(f"_fill_{c}")
            for c in columns
        ],
    )
    joined = df.join(fills, F.col(group_col).eqNullSafe(F.col("_group")), "left")
    return joined.select(
        *[
            (F.coalesce(F.col(c), F.col(f"_fill_{c}")).cast(df.schema[c].dataType).alias(c) if c in columns else F.col(c))
            for c in df.columns
        ]
    )


def fill_group_or_overall_median(
    df: DataFrame,
    columns: list[str],
    group_col: str = "dc",
    high_missing: float = HIGH_MISSING,
) -> DataFrame:
    """Fills nulls with the group median, or the column median where the group has no value.

    Columns with a null share of ``high_missing`` or more keep their nulls.
    ``<column>_missing`` is 1 where a value was null, filled or not.  Both
    medians are those of the values before filling.
    """
    # One row: the null counts and medians of the few columns.
    totals = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns],
        *[F.median(c).alias(f"_median_{c}") for c in columns],
    ).first()
    fillable = {c: totals[f"_median_{c}"] for c in columns if totals["_n"] and totals[f"_null_{c}"] / totals["_n"] < high_missing}
    per_group = df.groupBy(F.col(group_col).alias("_group")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.median(c).alias(f"_fill_{c}") for c in fillable]
    )
    joined = df.join(per_group, F.col(group_col).eqNullSafe(F.col("_group")), "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(overall)).cast(df.schema[c].dataType) for c, overall in fillable.items()}
    return joined.select(
        *[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns],
        *[F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in columns],
    )


def fill_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fills nulls of each column with the median of its non-null values over all rows.

    The medians form a single row, one value per column, so they are fetched
    once and applied as constants.  An all-null column stays null.
    """
    row = df.agg(*[F.median(c).alias(c) for c in columns]).first()
    fills = {c: row[c] for c in columns}
    return df.select(
        *[
            (F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c) if c in columns else F.col(c))
            for c in df.columns
        ]
    )
