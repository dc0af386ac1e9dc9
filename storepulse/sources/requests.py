"""Captured webhook requests as a batch or streaming source.

A Spark job does not serve HTTP; the two webhooks are re-aimed as a table (or
a stream of files) of captured requests with a fixed envelope:
``request_id, received_at, endpoint, headers, body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas

FEEDBACK_ENDPOINT = "customer-feedback"
INVENTORY_ENDPOINT = "inventory-update"
COMPETITOR_PRICE_ENDPOINT = "competitor-price"


def read_requests(
    spark: SparkSession,
    path: str,
    endpoint: str | None = None,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read captured requests, keeping only those of ``endpoint`` (exact match).

    ``streaming=True`` gives a streaming DataFrame over the files under
    ``path``; ``max_files_per_trigger`` bounds each micro-batch.  Rows are not
    changed; identical copies are kept (later steps treat one request_id as
    one request).
    """
    if streaming:
        df = stream_files(spark, path, schemas.REQUESTS, fmt, max_files_per_trigger)
    else:
        df = spark.read.schema(schemas.REQUESTS).format(fmt).load(path)
    if endpoint is not None:
        df = df.filter(F.col("endpoint") == F.lit(endpoint))
    return df


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of a table.

    A file source watches a folder; a table stored as one file is read by
    watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or "/")
    return reader.load(path)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: rows sharing a request_id are identical copies."""
    return requests.dropDuplicates(["request_id"])
