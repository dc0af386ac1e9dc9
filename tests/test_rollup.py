"""Stored daily sales: any split into refreshes gives the full report."""

import datetime as dt

import duckdb
import pytest

from storepulse.operators import rollup
from storepulse.plans import sales
from storepulse.sources.tables import read_table
from tests.conftest import data_dir

EXACT = """
WITH o AS (SELECT DISTINCT * FROM read_parquet('{root}/shop_orders.parquet')
           WHERE order_status NOT IN ('cancelled', 'refunded'))
SELECT CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE), sales_channel, count(*), sum(total_amount),
       count(DISTINCT CAST(order_date AT TIME ZONE 'UTC' AS DATE)) FILTER (created_at >= TIMESTAMPTZ '2026-06-01 00:00Z'),
       count(DISTINCT customer_id)
FROM o GROUP BY 1, 2
"""


def check(report, root):
    exact = {(r[0], r[1]): r[2:] for r in duckdb.sql(EXACT.format(root=root)).fetchall()}
    found = {(r[0], r[1]): tuple(r)[2:] for r in report.collect()}
    assert {k: v[:3] for k, v in found.items()} == {k: v[:3] for k, v in exact.items()}
    for key, row in found.items():
        assert abs(row[3] - exact[key][3]) <= max(1, 0.05 * exact[key][3])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rollup_equals_full_report(spark, folder):
    check(sales.daily_sales_rollup(spark, f"{data_dir()}/{folder}"), f"{data_dir()}/{folder}")


def test_repeated_and_empty_refreshes_change_nothing(spark, tmp_path):
    root, path = f"{data_dir()}/sf0.001", tmp_path / "days"
    orders = read_table(spark, root, "shop_orders")
    rollup.daily_sales(orders.where("created_at < '2026-02-01'")).write.partitionBy("order_day").parquet(str(path))
    middle = orders.where("created_at >= '2026-02-01' AND created_at < '2026-06-20'")
    sales.refresh_rollup(spark, str(path), middle)
    files = {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}
    sales.refresh_rollup(spark, str(path), middle)
    sales.refresh_rollup(spark, str(path), orders.where("false"))
    assert {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")} == files
    last = orders.where("created_at >= '2026-06-20'")
    sales.refresh_rollup(spark, str(path), last)
    new_days = {str(r.order_day) for r in rollup.daily_sales(last).collect()}
    assert {p for p in files if p.exists()} == {p for p in files if p.parent.name.split("=")[1] not in new_days}
    check(rollup.monthly_sales(sales.read_rollup(spark, str(path)), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)), root)
