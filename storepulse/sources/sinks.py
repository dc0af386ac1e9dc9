"""Writing results: Parquet tables in a shared work folder.

Jobs that publish tables write them under a *work root*.  On a cluster this is
the shared folder the session names in ``spark.checkpoint.dir``; when that is
unset on a local master a fresh temporary folder is taken (tests and laptops).
Each run writes into a new subfolder, so a job never overwrites a path that it
is reading, and nothing outside folders made by the same run is removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="storepulse-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/storepulse/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what a previous
    attempt of the same run left there (idempotent on retry)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created if missing).

    Only the new rows are written; the existing files are never rewritten.
    """
    df.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, without rows while nothing was written there."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the written copy.

    Used to cut lineage where several sinks derive from one result: the work
    is done once, survives lost executors, and every sink reads the same rows.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the disk of each query's shuffled rows as soon as the query ends.

    Otherwise they stay until the driver next collects garbage, and a job of many
    steps may hold those of all its steps at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
