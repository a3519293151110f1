"""Incremental ingestion of workbook files landing in a folder.

A Structured Streaming ``binaryFile`` source lists new files; each
micro-batch decodes them (``sources.workbooks``) and writes its cells, its
quarantine and the list of paths it read below ``output/<table>/batch=<id>``.
A batch that is retried after a failure rewrites its own folders, and paths
already read by another batch are skipped, so a restart from the checkpoint
neither loses nor repeats a cell.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cogniframe.sources import workbooks

#: Size of the workbook files of one micro-batch.
BATCH_BYTES = 256 << 20


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def relative_path(path_col: str, root: str) -> F.Column:
    """The part of a listed file's URI after the landing folder."""
    return F.regexp_extract(F.col(path_col), re.escape(root.rstrip("/")) + "/(.*)$", 1)


def start_workbook_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    bytes_per_batch: int = BATCH_BYTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the ingestion stream from ``landing`` into ``output``; returns the running query.

    A micro-batch takes files up to ``bytes_per_batch`` in all, so many small workbooks share its fixed cost.
    """
    root = os.path.abspath(landing) if "://" not in landing else landing

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = batch.select(relative_path("path", root).alias("path"), "content").dropDuplicates(["path"])
        seen_path = f"{output}/files"
        if _exists(session, seen_path):
            seen = session.read.parquet(seen_path).where(F.col("batch") != batch_id).select("path")
            files = files.join(seen, "path", "left_anti")
        scan_path = f"{output}/scan/batch={batch_id}"
        workbooks.scan_workbooks(files).write.mode("overwrite").parquet(scan_path)
        scan = session.read.parquet(scan_path)
        workbooks.scanned_cells(scan).write.mode("overwrite").parquet(f"{output}/cells/batch={batch_id}")
        workbooks.scanned_quarantine(scan).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        files.select("path").write.mode("overwrite").parquet(f"{output}/files/batch={batch_id}")

    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(landing)
    )
    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_cells(spark: SparkSession, output: str) -> DataFrame:
    """Every cell written by the ingestion so far."""
    return spark.read.parquet(f"{output}/cells").drop("batch")


def ingested_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Every unreadable file found by the ingestion so far."""
    return spark.read.parquet(f"{output}/quarantine").drop("batch")
