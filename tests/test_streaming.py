"""Streaming jobs equal their batch forms for any split, and survive restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from storepulse.plans import ingestion, reports
from storepulse.streaming import health as health_streams
from tests.compare import duck, rows_of_spark
from tests.conftest import sf_dir

SECRET = "whk-7Qm2-local-Zt4v"


@pytest.fixture(scope="module")
def root():
    return sf_dir("0.01")


def split_table(src: str, folder: str, parts: int, sort_by: str, extra_copies: int = 0) -> list:
    """Write ``src`` as ``parts`` files in arrival order; optionally append a
    last file repeating some rows (copies arriving in a later micro-batch)."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src).sort_by([(sort_by, "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    if extra_copies:
        path = os.path.join(folder, f"part-{parts:03d}.parquet")
        pq.write_table(table.slice(0, extra_copies), path)
        paths.append(path)
    return paths


def _rows_per_batch(spark, out):
    stored = spark.read.parquet(f"{out}/feedback")
    groups = {}
    for r in stored.collect():
        groups.setdefault(r.batch_id, []).append(r)
    return groups.values()


def test_health_stream_equals_batch_table(spark, root, tmp_path):
    source = str(tmp_path / "logs")
    split_table(f"{root}/workflow_execution_logs.parquet", source, 3, "log_id")
    out = str(tmp_path / "out")
    for _ in range(2):
        q = health_streams.start_health_counters(spark, source, out, f"{out}/_checkpoint",
                                                 max_files_per_trigger=1)
        q.awaitTermination()
    live = rows_of_spark(health_streams.current_health(spark, out))
    assert live == rows_of_spark(reports.workflow_comparison_table(spark, root))


def test_reading_requests_as_a_stream_gives_the_batch_rows(spark, root):
    batch = ingestion.read_requests(spark, root, "inventory-update")
    streamed = ingestion.read_requests(spark, root, "inventory-update", streaming=True)
    assert sorted(rows_of_spark(streamed)) == sorted(rows_of_spark(batch))
