"""The report job: sheet cells to rejects, imputed observations and score tables.

``ReportFrames`` wires the operators into one lazy plan whose parts can be
queried on their own; ``assessment_etl`` runs the whole job and writes its
tables.  The per-query functions at the end take ``(spark, folder)``, read the
folder's tables and return one result DataFrame each.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogniframe.operators import extract, impute, scores, sheets, versions
from cogniframe.operators.sheets import SHEET
from cogniframe.session import job_dir, materialize
from cogniframe.sources.tables import Tables


_STAGES = ("sheets", "current", "status")


def mean_scores(ratings: DataFrame, accepted: DataFrame, layouts: DataFrame, domain_tests: DataFrame) -> DataFrame:
    """The mean score table of any ratings, filled or not."""
    per_domain = scores.domain_scores(ratings, accepted, domain_tests)
    return scores.score_variant(scores.score_tables(per_domain, accepted, layouts))


class ReportFrames:
    """Lazy DataFrames of every stage of the report job over one set of inputs."""

    def __init__(
        self,
        cells: DataFrame,
        layouts: DataFrame,
        layout_tests: DataFrame,
        rating_terms: DataFrame,
        domain_tests: DataFrame,
        stored: bool = False,
    ):
        self.stored = stored
        self.cells = cells
        self.layouts = layouts
        self.layout_tests = layout_tests
        self.rating_terms = rating_terms
        self.domain_tests = domain_tests

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, stored: bool = False) -> "ReportFrames":
        """Stages over the tables of ``folder``.

        With ``stored``, the stages that several later stages read (current
        cells, sheet status, ratings, imputed ratings) are written below the checkpoint
        folder on first use and read back, so each is computed once.
        """
        t = Tables(spark, folder)
        return cls(t.sheet_cells, t.layouts, t.layout_tests, t.rating_terms, t.domain_tests, stored)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.stored else df

    @functools.cached_property
    def sheets(self) -> DataFrame:
        """One row per sheet with its current version (``sheets.sheet_index``)."""
        return sheets.sheet_index(self.cells)

    @functools.cached_property
    def current(self) -> DataFrame:
        """Cells of the current versions."""
        return self._keep(sheets.current_cells(self.cells), "current_cells")

    @functools.cached_property
    def status(self) -> DataFrame:
        """Every sheet with layout, label, age and reject reason."""
        return self._keep(sheets.sheet_status(self.sheets, self.current, self.layouts), "sheet_status")

    @functools.cached_property
    def accepted(self) -> DataFrame:
        return sheets.accepted_sheets(self.status)

    @functools.cached_property
    def rejects(self) -> DataFrame:
        return sheets.sheet_rejects(self.status)

    @functools.cached_property
    def observations(self) -> DataFrame:
        return extract.extract_observations(self.current, self.accepted, self.layouts, self.layout_tests)

    @functools.cached_property
    def ratings(self) -> DataFrame:
        return self._keep(extract.normalize_ratings(self.observations, self.rating_terms), "ratings")

    @functools.cached_property
    def imputed(self) -> DataFrame:
        return self._keep(impute.impute_by_group(self.ratings.drop("level")), "imputed_ratings")

    @functools.cached_property
    def domain_scores(self) -> DataFrame:
        return scores.domain_scores(self.imputed, self.accepted, self.domain_tests)

    @functools.cached_property
    def score_tables(self) -> DataFrame:
        return scores.score_tables(self.domain_scores, self.accepted, self.layouts)

    @functools.cached_property
    def unfilled_scores(self) -> DataFrame:
        """The mean score table without filled ratings, so that no score depends on its sheet's diagnosis."""
        return mean_scores(self.ratings, self.accepted, self.layouts, self.domain_tests)

    def score_table(self, variant: str = "mean") -> DataFrame:
        return scores.score_variant(self.score_tables, variant)

    def replace(self, **stages: DataFrame) -> "ReportFrames":
        """A copy whose named stages are the given DataFrames (for example tables read back)."""
        copy = ReportFrames(self.cells, self.layouts, self.layout_tests, self.rating_terms, self.domain_tests, self.stored)
        copy.__dict__.update({k: v for k, v in self.__dict__.items() if k in _STAGES})
        copy.__dict__.update(stages)
        return copy


def write_score_tables(score_tables: DataFrame, path: str) -> DataFrame:
    """Writes the mean and the median score table as partitions of ``path`` and returns them as written."""
    score_tables.write.mode("overwrite").partitionBy("variant").parquet(path)
    return score_tables.sparkSession.read.parquet(path).select("variant", *SHEET, *scores.numeric_columns())


def assessment_etl(frames: ReportFrames, output_dir: str) -> DataFrame:
    """Runs the whole report job and writes its tables below ``output_dir``.

    Writes ``rejects`` (sheet and reason), ``observations`` (imputed ratings
    with missing flags), ``scores_mean`` and ``scores_median``.  The sheet
    status and the imputed observations are written first and read back, so
    later stages start from stored tables rather than recomputing the cells.
    Then checks that every current sheet is either scored or rejected, and
    returns both score tables (with ``variant``) as written.
    """
    spark = frames.cells.sparkSession
    status_path = f"{output_dir}/sheet_status"
    frames.status.write.mode("overwrite").parquet(status_path)
    stable = frames.replace(status=spark.read.parquet(status_path))

    stable.rejects.write.mode("overwrite").parquet(f"{output_dir}/rejects")
    imputed_path = f"{output_dir}/observations"
    stable.imputed.write.mode("overwrite").parquet(imputed_path)
    stable = stable.replace(imputed=spark.read.parquet(imputed_path))

    written = write_score_tables(stable.score_tables, f"{output_dir}/score_tables")
    for variant in ("mean", "median"):
        scores.score_variant(written, variant).write.mode("overwrite").parquet(f"{output_dir}/scores_{variant}")

    check = (
        stable.status.join(
            scores.score_variant(written, "mean").select(*SHEET, F.lit(True).alias("_scored")), SHEET, "left"
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("reason").isNotNull() & F.col("_scored").isNull()).alias("rejected"),
            F.count_if(F.col("reason").isNull() & F.col("_scored")).alias("scored"),
        )
        .first()
    )
    if check["n"] != check["rejected"] + check["scored"]:
        raise AssertionError(
            f"{check['n']} current sheets, but {check['rejected']} rejected and {check['scored']} scored"
        )
    return written


# Queries over a folder of tables.


def current_sheet_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cells of the current version of every sheet below the checkpoint folder and returns them as written."""
    return materialize(ReportFrames.from_folder(spark, folder).current, "current_sheet_versions")


def late_version_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets with several versions and whether an older one was loaded last."""
    return sheets.late_version_report(Tables(spark, folder).sheet_cells)


def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet with its position, current version, version count and content size."""
    f = ReportFrames.from_folder(spark, folder)
    return sheets.sheet_catalog(f.sheets, f.current)


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells with blank rows removed and rows renumbered from 0."""
    return sheets.drop_blank_rows(ReportFrames.from_folder(spark, folder).current)


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells named by each sheet's first non-blank row."""
    return sheets.promote_header(ReportFrames.from_folder(spark, folder).current)


def detect_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Report layout of every current sheet."""
    f = ReportFrames.from_folder(spark, folder)
    return sheets.detect_layout(f.sheets, f.current, f.layouts)


def layout_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current sheets per detected layout."""
    return sheets.layout_counts(detect_layout(spark, folder))


def parse_subject_key(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis label and age of every sheet, from its name."""
    return sheets.parse_subject_key(ReportFrames.from_folder(spark, folder).sheets)


def sheet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the sheets that cannot be scored, with the first reason, below the checkpoint folder and returns them as written."""
    return materialize(ReportFrames.from_folder(spark, folder).rejects, "sheet_rejects")


def sheet_name_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Current sheets whose names break the naming rule."""
    return sheets.sheet_name_anomalies(ReportFrames.from_folder(spark, folder).sheets)


def extract_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating text of every test of every accepted sheet."""
    return ReportFrames.from_folder(spark, folder, stored=True).observations


def key_value_record(spark: SparkSession, folder: str) -> DataFrame:
    """Label and neighbouring value of every accepted sheet as field-value rows."""
    f = ReportFrames.from_folder(spark, folder, stored=True)
    return extract.key_value_record(f.current, f.accepted, f.layouts)


def normalize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical ratings and ordinal levels of every observation."""
    return ReportFrames.from_folder(spark, folder, stored=True).ratings


def impute_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with group-mode imputation and missing flags."""
    return ReportFrames.from_folder(spark, folder, stored=True).imputed


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and median of valid levels per accepted sheet and domain."""
    return ReportFrames.from_folder(spark, folder, stored=True).domain_scores


def score_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the mean and median score tables, one row per accepted sheet each, below the checkpoint folder and returns them."""
    return write_score_tables(ReportFrames.from_folder(spark, folder, stored=True).score_tables, job_dir(spark, "score_tables"))


def run_assessment_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report job, writing its tables below the session's checkpoint folder."""
    return assessment_etl(ReportFrames.from_folder(spark, folder, stored=True), job_dir(spark, "assessment_etl"))


def rating_level_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Changed rating levels between each sheet's newest version and the one before."""
    f = ReportFrames.from_folder(spark, folder)
    return versions.rating_level_drift(f.cells, f.layouts, f.layout_tests, f.rating_terms)
