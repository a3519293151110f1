"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cogniframe.session import materialize

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _free_shuffles(spark: SparkSession):
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below ``spark.checkpoint.dir`` and reads it back.

    The lineage ends at the written table, so a lost executor costs a re-read,
    and the shuffle files of the job that wrote it are freed at once.
    """
    with _free_shuffles(df.sparkSession):
        return materialize(df, name)
