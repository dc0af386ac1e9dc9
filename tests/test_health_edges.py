"""Health reports on an empty log and with two workflow names under one source."""

import datetime as dt
from decimal import Decimal

from storepulse import schemas
from storepulse.operators import health

T0 = dt.datetime(2026, 5, 1, 10, 0, tzinfo=dt.timezone.utc)


def log(spark, rows):
    full = [(i, name, src, status, None, None, None, None, None, None, None, None,
             T0 + dt.timedelta(minutes=i)) for i, (name, src, status) in enumerate(rows, 1)]
    return spark.createDataFrame(full, schemas.WORKFLOW_LOGS)


def test_empty_log_gives_zeros_and_nulls(spark):
    empty = spark.createDataFrame([], schemas.WORKFLOW_LOGS)
    row = health.workflow_execution_summary(empty).collect()
    assert len(row) == 1
    assert tuple(row[0])[:5] == (0, 0, 0, 0, 0)
    assert row[0].success_rate_percent is None and row[0].latest_execution_at is None
    assert health.workflow_comparison(empty).count() == 0


def test_two_names_under_one_source(spark):
    logs = log(spark, [("feedback_v2", "fb", "success"), ("feedback_v1", "fb", "success"),
                       ("feedback_v2", "fb", "Success"), ("stock", "inv", "error")])
    comparison = {r.event_source: r for r in health.workflow_comparison(logs).collect()}
    assert comparison["fb"].workflow_name == "feedback_v1"
    assert comparison["fb"].total_executions == 3
    assert comparison["fb"].successful_executions == 2
    assert comparison["fb"].success_rate_percent == Decimal("66.67")
    breakdown = {(r.workflow_name, r.execution_status): r.execution_percent_within_workflow
                 for r in health.workflow_status_breakdown(logs).collect()}
    assert breakdown[("feedback_v2", "success")] == Decimal("33.33")
    assert breakdown[("feedback_v2", "Success")] == Decimal("33.33")
    assert breakdown[("stock", "error")] == Decimal("100.00")
