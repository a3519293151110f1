"""Comparison of a corrected sheet version with the version it replaced.

Each of a sheet's two newest versions is treated as a sheet of its own: its
layout is detected and its ratings extracted and normalised exactly as for
current sheets.  Versions are keyed by tagging the workbook with the
version's rank, so the per-sheet operators apply unchanged and everything
stays grouped by sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.operators import extract, sheets
from cogniframe.operators.sheets import CELL, SHEET

_TAG = "\u0001"


def recent_versions(cells: DataFrame, keep: int = 2) -> DataFrame:
    """The ``keep`` newest versions of every sheet with at least two: sheet key, ``file_modified``, ``vrank`` (1 newest)."""
    versions = cells.groupBy(*SHEET, "file_modified").agg(F.lit(1).alias("_one"))
    # One row per sheet version: the ranking window runs over a sheet's few versions.
    w = Window.partitionBy(*SHEET).orderBy(F.col("file_modified").desc())
    ranked = versions.withColumn("vrank", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*SHEET)))
    return ranked.where((F.col("_n") >= 2) & (F.col("vrank") <= keep)).select(*SHEET, "file_modified", "vrank")


def version_cells(cells: DataFrame, versions: DataFrame) -> DataFrame:
    """Non-empty cells of the given versions, one per cell, with the workbook tagged by version rank."""
    filled = cells.where(F.col("row_idx").isNotNull() & F.col("value").isNotNull())
    joined = filled.join(versions, [*SHEET, "file_modified"])
    dedup = joined.groupBy(*SHEET, "vrank", *CELL).agg(F.max_by("value", "loaded_at").alias("value"))
    return dedup.select(F.concat_ws(_TAG, "workbook", F.col("vrank").cast("string")).alias("workbook"), "sheet_name", *CELL, "value")


def rating_level_drift(cells: DataFrame, layouts: DataFrame, layout_tests: DataFrame, rating_terms: DataFrame) -> DataFrame:
    """Per sheet whose newest version has a layout: tests of that layout and how many changed level."""
    versions = recent_versions(cells)
    vcells = version_cells(cells, versions)
    lay = sheets.layout_hits(vcells, layouts)
    accepted = lay.select(*SHEET, "layout", F.lit(None).cast("int").alias("dc"), F.lit(None).cast("int").alias("age"))
    obs = extract.extract_observations(vcells, accepted, layouts, layout_tests)
    levels = extract.normalize_ratings(obs, rating_terms).select(
        F.split(F.col("workbook"), _TAG).getItem(0).alias("workbook"),
        F.split(F.col("workbook"), _TAG).getItem(1).cast("int").alias("vrank"),
        "sheet_name",
        "test_name",
        "level",
    )
    newest = levels.where(F.col("vrank") == 1).select(*SHEET, "test_name", F.col("level").alias("_new"))
    older = levels.where(F.col("vrank") == 2).select(*SHEET, "test_name", F.col("level").alias("_old"))
    cmp = newest.join(older, [*SHEET, "test_name"], "left")
    per = cmp.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(~F.col("_new").eqNullSafe(F.col("_old"))).alias("n_changed"),
    )
    times = versions.groupBy(*SHEET).agg(
        F.max(F.when(F.col("vrank") == 1, F.col("file_modified"))).alias("current_modified"),
        F.max(F.when(F.col("vrank") == 2, F.col("file_modified"))).alias("previous_modified"),
    )
    return per.join(times, SHEET).select(*SHEET, "n_tests", "n_changed", "current_modified", "previous_modified")
