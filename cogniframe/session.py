"""Session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder.

    Jobs write intermediate and output tables below it so that lineage can be
    cut and lost executors do not force a recomputation from the sources.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        value = tempfile.mkdtemp(prefix="run-")  # one machine: any folder is shared
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{job}/{uuid.uuid4().hex}"


#: Folders of tables written by ``materialize`` in this process, by folder name.
_WRITTEN: dict[str, str] = {}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet below the checkpoint folder and reads it back.

    Later stages then start from the stored table: its lineage is cut, a lost
    executor costs only a re-read, and the planner sees the table's real size.
    """
    path = job_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    _WRITTEN[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.parquet(path)


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``materialize`` wrote in this process and that nothing will read again."""
    for table in tables:
        for folder in {file.rsplit("/", 2)[1] for file in table.inputFiles()}:
            if path := _WRITTEN.pop(folder, None):
                spark = table.sparkSession
                place = spark._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
