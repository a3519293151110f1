"""Profiles and group-difference statistics of the report job's outputs.

Each query reads a folder of tables, builds the report job's stages lazily
(``ReportFrames``) and describes one of them: the imputed observations, the
domain scores or the mean score table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.operators import adjusted, consistency, describe, impute, profile, ranks
from cogniframe.operators.scores import numeric_columns
from cogniframe.operators.sheets import SHEET
from cogniframe.plans.etl import ReportFrames
from cogniframe.preset import DOMAINS
from cogniframe.session import job_dir, materialize
from cogniframe.sources.tables import Tables

DOMAIN_COLUMNS = list(DOMAINS)


def _mean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The mean score table, stored once so that every statistic reads it instead of the cells."""
    return materialize(ReportFrames.from_folder(spark, folder, stored=True).score_table("mean"), "mean_scores")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sheets per diagnosis class and per education level."""
    return describe.class_distribution(_mean_table(spark, folder))


def age_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Age statistics per diagnosis group."""
    return describe.age_group_stats(_mean_table(spark, folder))


def describe_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count, moments and quartiles of every numeric column of the mean score table."""
    return describe.describe(_mean_table(spark, folder), numeric_columns())


def describe_scores_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count, moments and quartiles of every domain score per diagnosis group."""
    return describe.describe(_mean_table(spark, folder), DOMAIN_COLUMNS, by=["dc"])


def group_summary_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per domain with each group's n, mean, median and std."""
    return describe.group_summary_wide(_mean_table(spark, folder), DOMAIN_COLUMNS)


def group_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every domain score per diagnosis group."""
    return describe.group_profile(_mean_table(spark, folder), DOMAIN_COLUMNS)


def education_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sheets by education level and diagnosis group."""
    return describe.crosstab(_mean_table(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of every domain score, overall and per group."""
    return describe.histogram(_mean_table(spark, folder), DOMAIN_COLUMNS)


def score_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel densities of every domain score, overall and per group."""
    return describe.kernel_density(_mean_table(spark, folder), DOMAIN_COLUMNS)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics per group and domain."""
    return describe.box_stats(_mean_table(spark, folder), DOMAIN_COLUMNS)


def pairwise_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares lines of every ordered domain pair per group."""
    return describe.pairwise_regression(_mean_table(spark, folder), DOMAIN_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing normalized ratings per layout and test, most-missing first."""
    f = ReportFrames.from_folder(spark, folder, stored=True)
    return profile.null_profile(f.ratings, f.layout_tests)


def missing_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-rating rate per layout, test and diagnosis group."""
    return profile.missing_by_group(ReportFrames.from_folder(spark, folder, stored=True).ratings)


def missing_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """How many ratings each accepted sheet misses, summarised per layout."""
    return profile.missing_per_row(ReportFrames.from_folder(spark, folder, stored=True).ratings)


def missing_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Test pairs whose missingness correlates most, per layout."""
    f = ReportFrames.from_folder(spark, folder, stored=True)
    return profile.missing_cooccurrence(f.ratings, f.layout_tests)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized ratings per layout and test."""
    return profile.distinct_values(ReportFrames.from_folder(spark, folder, stored=True).ratings)


def merged_layout_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both layouts' imputed records in one wide table, equivalent tests folded."""
    f = ReportFrames.from_folder(spark, folder, stored=True)
    return profile.merged_layout_records(f.imputed, f.layout_tests)


def impute_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score table with group medians filled into domains under 30% missing."""
    return impute.fill_group_median(_mean_table(spark, folder), DOMAIN_COLUMNS)


def impute_global_median(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score table with every null filled by its column's median."""
    return impute.fill_median(_mean_table(spark, folder), numeric_columns())


def domain_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of valid tests per layout and domain."""
    f = ReportFrames.from_folder(spark, folder, stored=True)
    return profile.domain_coverage(f.domain_scores, f.accepted)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of every pair of domain scores."""
    return ranks.spearman_matrix(_mean_table(spark, folder), DOMAIN_COLUMNS)


def spearman_with_target(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of each domain score with the diagnosis label."""
    return ranks.spearman_with_target(_mean_table(spark, folder), DOMAIN_COLUMNS)


def _domain_long(table: DataFrame) -> DataFrame:
    return describe.long_values(table, DOMAIN_COLUMNS, ["dc"], "variable").withColumnRenamed("dc", "group")


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis test of every domain score across diagnosis groups."""
    return ranks.kruskal_wallis(_domain_long(_mean_table(spark, folder)))


def dunn_posthoc(spark: SparkSession, folder: str) -> DataFrame:
    """Dunn post-hoc tests for the domains whose Kruskal-Wallis p is below 0.05."""
    long = _domain_long(_mean_table(spark, folder))
    significant = ranks.kruskal_wallis(long).where(F.col("p_value") < 0.05)
    return ranks.dunn(long, significant)


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The scores that enter the rank tests, per domain and diagnosis group."""
    long = describe.long_values(_mean_table(spark, folder), DOMAIN_COLUMNS, [*SHEET, "dc"], "domain")
    return ranks.tested_rows(long, "domain", "dc").select("domain", *SHEET, "dc", F.col("value").alias("score"))


def significance_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Domains ranked by how strongly they separate the diagnosis groups, after median filling.

    A p-value can be too small to represent, so H gives the order; all domains
    share the same groups.  Domains without an H come last.
    """
    tests = ranks.kruskal_wallis(_domain_long(impute.fill_median(_mean_table(spark, folder), numeric_columns())))
    # One row per domain: the ranking window runs over that short list.
    w = Window.partitionBy().orderBy(F.col("h").desc_nulls_last(), "variable")
    return tests.select(F.col("variable").alias("domain"), "h", "neglog_p", "significant", F.row_number().over(w).cast("int").alias("rank"))


def impute_group_median(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score table with group medians, else column medians, in domains under 30% missing, and missing flags."""
    return impute.fill_group_or_overall_median(_mean_table(spark, folder), DOMAIN_COLUMNS)


def preset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tests that a layout carries but no domain scores, and the reverse."""
    tables = Tables(spark, folder)
    return profile.preset_coverage(tables.layout_tests, tables.domain_tests)


def group_difference(table: DataFrame, columns: list[str], output_dir: str | None = None) -> DataFrame:
    """Group-difference report of a score table: tests, effect sizes and post-hoc pairs.

    Nulls are first filled with column medians; then Kruskal-Wallis runs per
    column and Dunn for the significant ones.  When ``output_dir`` is given
    the test and pairwise reports are written there.
    """
    filled = impute.fill_median(table, numeric_columns())
    long = describe.long_values(filled, columns, ["dc"], "variable").withColumnRenamed("dc", "group")
    tests = ranks.kruskal_wallis(long)
    pairs = ranks.dunn(long, tests.where(F.col("p_value") < 0.05))
    if output_dir is not None:
        tests.write.mode("overwrite").parquet(f"{output_dir}/tests")
        pairs.write.mode("overwrite").parquet(f"{output_dir}/pairs")
        tests = table.sparkSession.read.parquet(f"{output_dir}/tests")
        pairs = table.sparkSession.read.parquet(f"{output_dir}/pairs")
    n_sig = pairs.groupBy("variable").agg(F.count_if(F.col("p_holm") < 0.05).cast("int").alias("_sig"))
    out = tests.join(n_sig, "variable", "left").select(
        "variable",
        F.round("h", 4).alias("h"),
        F.round("p_value", 4).alias("p_value"),
        F.round("effect_size", 4).alias("effect_size"),
        "effect",
        "neglog_p",
        "significant",
        F.when(F.col("significant"), F.coalesce("_sig", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_pairs_significant"),
        F.col("effect_size").alias("_e"),
    )
    # One row per tested column: the ranking window runs over that short list.
    w = Window.partitionBy().orderBy(F.col("_e").desc_nulls_last(), "variable")
    return out.withColumn("rank", F.row_number().over(w).cast("int")).drop("_e")


def group_difference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Median-filled score table to ranked Kruskal-Wallis and Dunn reports, written below the checkpoint folder."""
    return group_difference(_mean_table(spark, folder), DOMAIN_COLUMNS, job_dir(spark, "group_difference_report"))



def domain_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Internal consistency of the tests behind each cognitive domain, per report layout."""
    f = ReportFrames.from_folder(spark, folder, stored=True)
    return consistency.domain_consistency(f.ratings, f.layouts, f.layout_tests, f.domain_tests)


def adjusted_group_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Whether diagnosis groups still differ in each domain once age and education are accounted for."""
    return adjusted.adjusted_differences(_mean_table(spark, folder), DOMAIN_COLUMNS, ["age_num", "nivel_estudio"])
