"""Model inputs: predictors, median imputation, standard scaling and class weights.

Preprocessing is fitted per cross-validation split on that split's training
rows only.  All splits are fitted by one grouped aggregate: each row is listed
once for every split whose training set holds it, and medians, means and
population standard deviations are aggregated per split.  The fitted table
has one row per split and is joined back to rows by split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.operators.scores import score_columns
from cogniframe.operators.sheets import SHEET

PREDICTORS = ["nivel_estudio", "age_num", *score_columns()]


def labelled(table: DataFrame, label: str = "dc") -> DataFrame:
    """Rows with a usable label (not null, not -1)."""
    return table.where(F.col(label).isNotNull() & (F.col(label) != -1))


def _stat_aggs(cols: list[str]) -> list:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.median(x).alias(f"med_{c}"),
            F.count(x).alias(f"cnt_{c}"),
            F.avg(x).alias(f"avg_{c}"),
            F.var_pop(x).alias(f"var_{c}"),
            (F.min(x) == F.max(x)).alias(f"same_{c}"),
        ]
    return aggs


def _finish_stats(stats: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Median, and mean and population std of each column after nulls take the median."""
    out = [*keys]
    n = F.col("_rows").cast("double")
    for c in cols:
        med = F.coalesce(F.col(f"med_{c}"), F.lit(0.0))
        valid = F.col(f"cnt_{c}").cast("double")
        own = F.coalesce(F.col(f"avg_{c}"), F.lit(0.0))
        mean = (valid * own + (n - valid) * med) / n
        # Variance of the valid values joined with that of the filled ones, which all equal the median.
        spread = valid * (F.coalesce(F.col(f"var_{c}"), F.lit(0.0)) + (own - mean) * (own - mean)) + (n - valid) * (med - mean) * (med - mean)
        constant = F.coalesce(F.col(f"same_{c}"), F.lit(True))
        out += [
            med.alias(f"med_{c}"),
            F.when(constant, med).otherwise(mean).alias(f"mean_{c}"),
            F.when(constant, F.lit(0.0)).otherwise(F.sqrt(spread / n)).alias(f"std_{c}"),
        ]
    return stats.select(*out)


def fit_preprocessing(train: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per group of ``keys`` (or overall): median, and mean and population std of the filled column."""
    keys = keys or []
    stats = train.groupBy(*keys).agg(*_stat_aggs(cols)) if keys else train.agg(*_stat_aggs(cols))
    return _finish_stats(stats, cols, keys)


def apply_preprocessing(rows: DataFrame, fitted: DataFrame, cols: list[str], keys: list[str] | None = None, scale: bool = True) -> DataFrame:
    """Fills nulls with the fitted medians and, with ``scale``, standardises; std 0 only centres.

    Columns a fit saw no value of are filled with 0.
    """
    keys = keys or []
    if keys:
        joined = rows.join(fitted, keys)
    else:
        row = fitted.first()
        joined = rows
        for c in cols:
            joined = joined.withColumn(f"med_{c}", F.lit(row[f"med_{c}"])).withColumn(f"mean_{c}", F.lit(row[f"mean_{c}"])).withColumn(
                f"std_{c}", F.lit(row[f"std_{c}"])
            )
    outs = {}
    for c in cols:
        filled = F.coalesce(F.col(c).cast("double"), F.col(f"med_{c}"))
        if scale:
            centred = filled - F.col(f"mean_{c}")
            filled = F.when(F.col(f"std_{c}") > 0, centred / F.col(f"std_{c}")).otherwise(centred)
        outs[c] = filled
    helper = {f"{p}_{c}" for c in cols for p in ("med", "mean", "std")}
    return joined.select(*[outs[c].alias(c) if c in outs else F.col(c) for c in joined.columns if c not in helper])


def design_matrix(table: DataFrame, label: str = "dc", cols: list[str] | None = None) -> DataFrame:
    """The model input: predictors median-imputed and standardised over all labelled rows, label as double."""
    cols = cols or PREDICTORS
    rows = labelled(table, label)
    fitted = fit_preprocessing(rows, cols)
    out = apply_preprocessing(rows, fitted, cols)
    return out.select(*SHEET, F.col(label).cast("double").alias("label"), *cols)


def balanced_weights(rows: DataFrame, label: str = "label", keys: list[str] | None = None) -> DataFrame:
    """Adds ``weight = n / (k * n_c)`` per group of ``keys``, so classes weigh equally."""
    keys = keys or []
    per_class = rows.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = per_class.groupBy(*keys).agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    if keys:
        weights = per_class.join(totals, keys)
    else:
        t = totals.first()
        weights = per_class.withColumn("_n", F.lit(t["_n"])).withColumn("_k", F.lit(t["_k"]))
    weights = weights.select(*keys, label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return rows.join(weights, [*keys, label])


def split_rows(folds: DataFrame, rows: DataFrame, keys: list[str] = SHEET) -> tuple[DataFrame, DataFrame]:
    """Training and test memberships of every split ``(repeat, fold)``.

    Returns ``train`` (each row once per split whose training set holds it)
    and ``test`` (each row once per repeat, in its own fold), both joined to
    ``rows`` by ``keys``.
    """
    k = folds.agg(F.max("fold")).first()[0] + 1
    test = folds.join(rows, keys)
    train = (
        folds.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        .where(F.col("_split") != F.col("fold"))
        .select(*keys, "repeat", F.col("_split").alias("fold"))
        .join(rows, keys)
    )
    return train, test
