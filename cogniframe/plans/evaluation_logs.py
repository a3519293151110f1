"""Reports over logged evaluation runs: fold scores and out-of-fold predictions.

Each query reads a folder of tables and returns one report.  The two ingest
queries also write their clean table and their quarantine below the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cogniframe.operators import evaluation, selection
from cogniframe.session import job_dir
from cogniframe.sources.tables import Tables


def ingest_scores(scores: DataFrame, output_dir: str) -> DataFrame:
    """Writes ``quarantine`` (bad rows and reasons) and ``fold_scores`` (distinct good rows); returns the latter."""
    spark = scores.sparkSession
    evaluation.score_quarantine(scores).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    evaluation.clean_scores(scores).write.mode("overwrite").parquet(f"{output_dir}/fold_scores")
    return spark.read.parquet(f"{output_dir}/fold_scores")


def ingest_predictions(preds: DataFrame, output_dir: str) -> DataFrame:
    """Writes ``quarantine`` and ``predictions`` (distinct good rows); returns the latter."""
    spark = preds.sparkSession
    evaluation.prediction_quarantine(preds).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    evaluation.clean_predictions(preds).write.mode("overwrite").parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")


def cv_score_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, deduplicated fold scores with a completeness flag."""
    return ingest_scores(Tables(spark, folder).cv_scores, job_dir(spark, "cv_score_ingest"))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by mean test macro F1, with every test metric's mean and std."""
    return evaluation.leaderboard(Tables(spark, folder).cv_scores)


def overfit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean train minus mean test macro F1 per run, dataset and model."""
    return evaluation.overfit_gap(Tables(spark, folder).cv_scores)


def compare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Paired comparison of the mean and median score tables per run, model and metric."""
    return evaluation.compare_datasets(Tables(spark, folder).cv_scores)


def unpivot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test scores by metric with readable names, as the charts comparing score tables read them."""
    return evaluation.chart_scores(Tables(spark, folder).cv_scores)


def prediction_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, deduplicated out-of-fold predictions."""
    return ingest_predictions(Tables(spark, folder).oof_predictions, job_dir(spark, "prediction_ingest"))


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.distinct_predictions(Tables(spark, folder).oof_predictions)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual by predicted counts per run, model and repeat."""
    return evaluation.confusion_matrix(_predictions(spark, folder))


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of every held-out fold of every run."""
    return evaluation.fold_metrics(_predictions(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest ROC points per run, model, repeat and class."""
    return evaluation.roc_curve(_predictions(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest AUC per class and their mean, per run, model and repeat."""
    return evaluation.roc_auc(_predictions(spark, folder))


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each experiment's best model, and the models that are not reliably worse; bad scores are quarantined first."""
    return selection.select_model(ingest_scores(Tables(spark, folder).cv_scores, job_dir(spark, "select_model")))


def probability_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often a class occurs among people who were given about the same probability of it."""
    return selection.probability_reliability(evaluation.good_predictions(Tables(spark, folder).oof_predictions))


def review_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """People whose recorded diagnosis the models keep contradicting, for clinicians to re-examine."""
    return selection.doubtful_diagnoses(evaluation.good_predictions(Tables(spark, folder).oof_predictions))
