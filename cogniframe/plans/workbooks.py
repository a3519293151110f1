"""Workbook file jobs: decode delivered xlsx files into cells and find copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cogniframe.session import job_dir
from cogniframe.sources import workbooks
from cogniframe.sources.tables import Tables


def scan_to_tables(files: DataFrame, output_dir: str) -> DataFrame:
    """Decodes every file once, writes ``cells`` and ``quarantine`` below ``output_dir`` and returns the cells."""
    spark = files.sparkSession
    scan_path = f"{output_dir}/scan"
    workbooks.scan_workbooks(files).write.mode("overwrite").parquet(scan_path)
    scan = spark.read.parquet(scan_path)
    workbooks.scanned_quarantine(scan).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    workbooks.scanned_cells(scan).write.mode("overwrite").parquet(f"{output_dir}/cells")
    return spark.read.parquet(f"{output_dir}/cells")


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty cell of every readable workbook file; unreadable files are quarantined."""
    return scan_to_tables(Tables(spark, folder).workbook_files, job_dir(spark, "workbook_scan"))


def duplicate_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook files delivered more than once with identical bytes."""
    return workbooks.duplicate_files(Tables(spark, folder).workbook_files)
