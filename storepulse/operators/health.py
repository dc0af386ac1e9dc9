"""Pipeline-health reports over the webhook audit log.

Status matching is exact: ``Success`` is not a success, and it counts only in
totals.  One event source may carry several workflow names (a current and a
legacy one); reports say whether they merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.decimals import count_if, percent
from storepulse.functions.orders import local_date

FAILED_STATUSES = ["unauthorized", "validation_error", "error"]

ACTIVITY_COLUMNS = [
    "log_id", "created_at", "workflow_name", "event_source", "execution_status",
    "auth_status", "payload_status", "response_status_code", "customer_id", "product_id",
    "feedback_type", "rating", "error_message",
]

SUMMARY_COLUMNS = [
    "total_executions", "successful_executions", "unauthorized_executions",
    "validation_error_executions", "error_executions", "success_rate_percent",
    "latest_execution_at",
]


def _status_counts() -> list[Column]:
    status = F.col("execution_status")
    return [
        F.count(F.lit(1)).alias("total_executions"),
        count_if(status == "success").alias("successful_executions"),
        count_if(status == "unauthorized").alias("unauthorized_executions"),
        count_if(status == "validation_error").alias("validation_error_executions"),
        count_if(status == "error").alias("error_executions"),
        F.max("created_at").alias("latest_execution_at"),
    ]


def _with_rate(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, *SUMMARY_COLUMNS[:5],
                     percent(F.col("successful_executions"),
                             F.col("total_executions")).alias("success_rate_percent"),
                     "latest_execution_at").select(*keys, *SUMMARY_COLUMNS)


def workflow_execution_summary(logs: DataFrame) -> DataFrame:
    """One row over the whole log; an empty log gives zeros and NULLs."""
    return _with_rate(logs.agg(*_status_counts()), [])


def filter_by_source(logs: DataFrame, event_source: str | None = None) -> DataFrame:
    """Restrict the log to one event source before aggregating; None keeps all."""
    if event_source is None:
        return logs
    return logs.filter(F.col("event_source") == F.lit(event_source))


def workflow_comparison(logs: DataFrame) -> DataFrame:
    """The summary per event source, with the smallest workflow name of the source."""
    agg = logs.groupBy("event_source").agg(F.min("workflow_name").alias("workflow_name"),
                                           *_status_counts())
    return _with_rate(agg, ["event_source", "workflow_name"]).orderBy("event_source")


def workflow_execution_daily(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Executions per day, source, workflow name and status (names not merged)."""
    return (logs.groupBy(local_date("created_at", tz).alias("execution_date"),
                         "event_source", "workflow_name", "execution_status")
            .agg(F.count(F.lit(1)).alias("execution_count"))
            .orderBy("execution_date", "event_source", "execution_status", "workflow_name"))


def workflow_status_breakdown(logs: DataFrame) -> DataFrame:
    """Executions per (source, name, status) with the share of the source's rows.

    The log is aggregated first; the per-source denominator is a window over
    those few aggregated groups, so no window ever holds raw log rows.
    """
    from pyspark.sql.window import Window

    groups = (logs.groupBy("event_source", "workflow_name", "execution_status")
              .agg(F.count(F.lit(1)).alias("execution_count")))
    source_total = F.sum("execution_count").over(Window.partitionBy("event_source"))
    return (groups
            .select("event_source", "workflow_name", "execution_status", "execution_count",
                    percent(F.col("execution_count"), source_total)
                    .alias("execution_percent_within_workflow"))
            .orderBy(F.col("event_source"), F.col("execution_count").desc(),
                     F.col("workflow_name"), F.col("execution_status")))


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("created_at").desc(), F.col("log_id").desc())


def workflow_recent_errors(logs: DataFrame) -> DataFrame:
    """All failed executions, newest first; no limit."""
    return _newest_first(logs.filter(F.col("execution_status").isin(*FAILED_STATUSES))
                         .select(*ACTIVITY_COLUMNS))


def workflow_recent_activity(logs: DataFrame) -> DataFrame:
    """Every execution, newest first (late rows sit by created_at, not id)."""
    return _newest_first(logs.select(*ACTIVITY_COLUMNS))


def weekly_workflow_health(logs: DataFrame) -> DataFrame:
    """The summary per (Monday-based UTC week, event source)."""
    week = F.date_trunc("week", F.to_timestamp(local_date("created_at", "UTC"))).cast("date")
    agg = logs.groupBy(week.alias("week_start"), "event_source").agg(*_status_counts())
    return _with_rate(agg, ["week_start", "event_source"]).orderBy("week_start", "event_source")


# ---- dashboard cards -------------------------------------------------------

def workflow_kpis(logs: DataFrame) -> DataFrame:
    """Five number cards from the whole-log summary."""
    return workflow_execution_summary(logs).select(
        "total_executions", "successful_executions", "success_rate_percent",
        "unauthorized_executions", "validation_error_executions")


def workflow_comparison_table(logs: DataFrame) -> DataFrame:
    return workflow_comparison(logs).drop("workflow_name").orderBy("event_source")


def success_rate_by_workflow(logs: DataFrame) -> DataFrame:
    return workflow_comparison(logs).select("event_source", "success_rate_percent")


def daily_executions(logs: DataFrame) -> DataFrame:
    """Executions per UTC day, source and status with workflow names merged."""
    return (logs.groupBy(local_date("created_at", "UTC").alias("execution_date"),
                         "event_source", "execution_status")
            .agg(F.count(F.lit(1)).alias("execution_count"))
            .orderBy("execution_date", "event_source", "execution_status"))


def executions_by_status(logs: DataFrame) -> DataFrame:
    """Executions per source and status with workflow names merged."""
    return (logs.groupBy("event_source", "execution_status")
            .agg(F.count(F.lit(1)).alias("execution_count"))
            .orderBy("event_source", F.col("execution_count").desc(), "execution_status"))


def latest_errors_table(logs: DataFrame) -> DataFrame:
    return _newest_first(
        logs.filter(F.col("execution_status").isin(*FAILED_STATUSES))
        .select("log_id", "created_at", "event_source", "execution_status",
                "response_status_code", "customer_id", "product_id", "feedback_type",
                "rating", "error_message"))


def recent_activity_table(logs: DataFrame) -> DataFrame:
    return _newest_first(
        logs.select("log_id", "created_at", "event_source", "execution_status", "auth_status",
                    "payload_status", "response_status_code", "customer_id", "product_id",
                    "error_message"))


def latest_logs(logs: DataFrame, n: int = 10, by: str = "created_at") -> DataFrame:
    """The ``n`` newest log rows by ``created_at`` or ``log_id``, position 1 newest."""
    if by not in ("created_at", "log_id"):
        raise ValueError("by must be created_at or log_id")
    order = [F.col(by).desc()] + ([F.col("log_id").desc()] if by != "log_id" else [])
    top = logs.orderBy(*order).limit(n)
    return _positioned(top, order, ["log_id", "created_at", "workflow_name", "event_source",
                                    "execution_status", "response_status_code",
                                    "error_message"])


def _positioned(top: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    """Number the (at most n) rows of a top-n result; the window spans only those rows."""
    from pyspark.sql.window import Window

    w = Window.orderBy(*order)
    return (top.select(F.row_number().over(w).cast("int").alias("position"), *cols)
            .orderBy("position"))
