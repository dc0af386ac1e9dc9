"""Batch flows append their rows to live tables without rewriting them."""

import os

from storepulse.plans import ingestion
from storepulse.plans.appending import LiveTables
from tests.conftest import sf_dir


def test_feedback_batch_appends_to_live_tables(spark, tmp_path):
    root = sf_dir("0.01")
    live = str(tmp_path / "live")
    for table in ("customer_feedback", "workflow_execution_logs"):
        spark.read.parquet(f"{root}/{table}.parquet").write.parquet(f"{live}/{table}.parquet")
    before = {t: set(os.listdir(f"{live}/{t}.parquet"))
              for t in ("customer_feedback", "workflow_execution_logs")}
    n_feedback = spark.read.parquet(f"{live}/customer_feedback.parquet").count()
    n_logs = spark.read.parquet(f"{live}/workflow_execution_logs.parquet").count()

    result = ingestion.ingest_feedback_batch(spark, root, out=str(tmp_path / "run"),
                                             target_root=live)
    successes = result.filter("execution_status = 'success'").count()
    outcomes, n_requests = sorted(result.collect(), key=str), result.count()

    feedback = spark.read.parquet(f"{live}/customer_feedback.parquet")
    logs = spark.read.parquet(f"{live}/workflow_execution_logs.parquet")
    assert feedback.count() == n_feedback + successes
    assert logs.count() == n_logs + result.count()
    assert feedback.select("feedback_id").distinct().count() == feedback.count()
    assert logs.select("log_id").distinct().count() == logs.count()

    again = ingestion.ingest_feedback_batch(spark, root, out=str(tmp_path / "run"), target_root=live)
    assert sorted(again.collect(), key=str) == outcomes
    assert spark.read.parquet(f"{live}/customer_feedback.parquet").count() == n_feedback + successes
    assert spark.read.parquet(f"{live}/workflow_execution_logs.parquet").count() == n_logs + n_requests
    for table, files in before.items():
        assert files <= set(os.listdir(f"{live}/{table}.parquet"))


def test_a_run_stopped_between_its_writes_is_completed(spark, tmp_path):
    live = LiveTables(str(tmp_path))
    stored = spark.createDataFrame([(40, "old")], "id long, name string")

    def number(rows):
        return live.numbered(spark.createDataFrame(rows, "request long, name string"), "names", "id",
                             ["request"], ["name"], stored).select("id", "name")

    number([(1, "b"), (2, "a")])  # stopped before the rows were appended
    rows = number([(3, "A"), (2, "a"), (1, "b")])
    for _ in range(2):
        live.append(rows, "names", "id")
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/names.parquet").collect())) == [
        (41, "a"), (42, "b"), (43, "A")]
