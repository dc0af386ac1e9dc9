"""Live pipeline-health jobs over the audit log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse import schemas
from storepulse.functions.decimals import count_if, percent
from storepulse.sources import sinks
from storepulse.sources.requests import stream_files
from storepulse.sources.sinks import path_exists


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, path, schemas.WORKFLOW_LOGS, "parquet", max_files_per_trigger)


def start_health_counters(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Running counts per event source, kept in the checkpointed state store.

    Every micro-batch writes the complete (small: one row per source) result
    into ``out/health/batch_id=N``; readers take the newest batch.
    """
    status = F.col("execution_status")
    counts = (read_log_stream(spark, log_path, max_files_per_trigger)
              .groupBy("event_source")
              .agg(F.count(F.lit(1)).alias("total_executions"),
                   count_if(status == "success").alias("successful_executions"),
                   count_if(status == "unauthorized").alias("unauthorized_executions"),
                   count_if(status == "validation_error").alias("validation_error_executions"),
                   count_if(status == "error").alias("error_executions"),
                   F.max("created_at").alias("latest_execution_at")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch, f"{out}/health/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_health(spark: SparkSession, out: str) -> DataFrame:
    """The newest published counters with the r2 success rate."""
    path = f"{out}/health"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "event_source string, total_executions bigint, successful_executions bigint, "
                "unauthorized_executions bigint, validation_error_executions bigint, "
                "error_executions bigint, success_rate_percent decimal(38,2), "
                "latest_execution_at timestamp")
    published = spark.read.parquet(path)
    newest = published.agg(F.max("batch_id")).first()[0]
    latest = published.filter(F.col("batch_id") == F.lit(newest))
    return (latest.select(
        "event_source", "total_executions", "successful_executions", "unauthorized_executions",
        "validation_error_executions", "error_executions",
        percent(F.col("successful_executions"), F.col("total_executions"))
        .alias("success_rate_percent"),
        "latest_execution_at").orderBy("event_source"))


ALERT_STATUSES = ["unauthorized", "validation_error"]


def start_auth_failure_alerts(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                              threshold: int = 3, window: str = "15 minutes",
                              lateness: str = "3 hours",
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Alert on windows in which one flow logs ``threshold`` or more
    unauthorized or invalid requests of one kind.

    Windows are tumbling and aligned to the hour; rows up to ``lateness``
    behind the newest time seen still count, after which a window's state is
    dropped.  Each micro-batch writes the windows that reached the threshold
    or grew, with their current counts, to ``out/alerts/batch_id=N``.
    """
    failures = (read_log_stream(spark, log_path, max_files_per_trigger)
                .filter(F.col("execution_status").isin(*ALERT_STATUSES))
                .withWatermark("created_at", lateness)
                .groupBy("event_source", "execution_status",
                         F.window("created_at", window).alias("w"))
                .agg(F.count(F.lit(1)).alias("failure_count"))
                .filter(F.col("failure_count") >= threshold)
                .select("event_source", "execution_status",
                        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "failure_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch, f"{out}/alerts/batch_id={batch_id}")

    writer = (failures.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Each alerting window with its newest count."""
    path = f"{out}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "event_source string, execution_status string, window_start timestamp, "
                "window_end timestamp, failure_count bigint")
    published = spark.read.parquet(path)
    newest = F.max(F.struct("batch_id", "window_end", "failure_count")).alias("_newest")
    return (published.groupBy("event_source", "execution_status", "window_start").agg(newest)
            .select("event_source", "execution_status", "window_start",
                    F.col("_newest.window_end").alias("window_end"),
                    F.col("_newest.failure_count").alias("failure_count")))
