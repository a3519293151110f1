"""Domain scores and the wide mean and median score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.operators.extract import rating_level
from cogniframe.operators.sheets import SHEET
from cogniframe.preset import DOMAINS

ID_COLUMNS = ["nivel_estudio", "dc", "age_num"]


def score_columns(domains: tuple[str, ...] = DOMAINS) -> list[str]:
    """Count and score columns of the wide table, interleaved: ``n_{d}, {d}``."""
    return [c for d in domains for c in (f"n_{d}", d)]


def numeric_columns(domains: tuple[str, ...] = DOMAINS) -> list[str]:
    """Every numeric column of a score table, in table order."""
    return ID_COLUMNS + score_columns(domains)


def domain_scores(
    imputed: DataFrame,
    accepted: DataFrame,
    domain_tests: DataFrame,
    domains: tuple[str, ...] = DOMAINS,
) -> DataFrame:
    """Count, mean and median of the valid ordinal levels of each sheet's tests per domain.

    A test in two domains counts in both.  Every accepted sheet gets one row
    per domain; with no valid level, ``n_valid`` is 0 and the scores are null.
    """
    members = domain_tests.select("domain", "test_name").distinct()
    levels = imputed.select(*SHEET, "test_name", rating_level(F.col("rating")).alias("level"))
    per_domain = (
        levels.join(members, "test_name")
        .groupBy(*SHEET, "domain")
        .agg(
            F.count("level").alias("n_valid"),
            F.avg("level").alias("mean_score"),
            F.median("level").alias("median_score"),
        )
    )
    grid = accepted.select(*SHEET, F.explode(F.array(*[F.lit(d) for d in domains])).alias("domain"))
    return grid.join(per_domain, [*SHEET, "domain"], "left").select(
        *SHEET,
        "domain",
        F.coalesce("n_valid", F.lit(0)).cast("int").alias("n_valid"),
        F.col("mean_score").cast("double").alias("mean_score"),
        F.col("median_score").cast("double").alias("median_score"),
    )


def score_tables(
    scores: DataFrame,
    accepted: DataFrame,
    layouts: DataFrame,
    domains: tuple[str, ...] = DOMAINS,
) -> DataFrame:
    """Mean and median score tables as one DataFrame with a ``variant`` column.

    One wide row per accepted sheet and variant: education level (from the
    layout), label, age, then ``n_{domain}`` and ``{domain}`` for each domain.
    Both variants come from one aggregate and one pass.
    """
    aggs = []
    for d in domains:
        hit = F.col("domain") == d
        aggs += [
            F.max(F.when(hit, F.col("n_valid"))).alias(f"n_{d}"),
            F.max(F.when(hit, F.col("mean_score"))).alias(f"_mean_{d}"),
            F.max(F.when(hit, F.col("median_score"))).alias(f"_median_{d}"),
        ]
    wide = scores.groupBy(*SHEET).agg(*aggs)
    ids = accepted.join(layouts.select("layout", "education_level"), "layout").select(
        *SHEET,
        F.col("education_level").cast("int").alias("nivel_estudio"),
        F.col("dc").cast("int").alias("dc"),
        F.col("age").cast("int").alias("age_num"),
    )
    joined = ids.join(wide, SHEET)
    variants = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(v).alias("variant"),
                    *[F.col(f"_{v}_{d}").alias(d) for d in domains],
                )
                for v in ("mean", "median")
            ]
        )
    ).alias("_v")
    counts = [F.coalesce(F.col(f"n_{d}"), F.lit(0)).cast("int").alias(f"n_{d}") for d in domains]
    exploded = joined.select(*SHEET, *ID_COLUMNS, *counts, variants)
    cols = []
    for d in domains:
        cols += [F.col(f"n_{d}"), F.col(f"_v.{d}").alias(d)]
    return exploded.select(F.col("_v.variant").alias("variant"), *SHEET, *ID_COLUMNS, *cols)


def score_variant(tables: DataFrame, variant: str = "mean") -> DataFrame:
    """One variant of the score tables, without the ``variant`` column."""
    return tables.where(F.col("variant") == variant).drop("variant")
