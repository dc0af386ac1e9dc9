"""Edge cases of id assignment, defaults and day boundaries in other zones."""

import datetime as dt
from decimal import Decimal

import pytest

from storepulse import schemas
from storepulse.functions.ordering import in_ordered_buckets
from storepulse.operators import business, changes
from storepulse.sources.tables import load_table

UTC = dt.timezone.utc


def test_assign_ids_is_gap_free_in_order_with_ties(spark):
    t0 = dt.datetime(2026, 5, 1, tzinfo=UTC)
    # Many rows share one time; the second key breaks the ties.
    rows = [(i, t0 + dt.timedelta(seconds=(i % 7) * (i % 3))) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp")
    got = changes.assign_ids(df, ["received_at", "request_id"], 1000, buckets=9).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    by_id = {r.request_id: r.new_id for r in got}
    assert [by_id[r[0]] for r in expected] == list(range(1001, 1001 + len(rows)))


def test_assign_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "request_id bigint, received_at timestamp")
    assert changes.assign_ids(df, ["received_at", "request_id"], 0).count() == 0


def test_defaults_never_replace_explicit_nulls(spark):
    now = dt.datetime(2026, 7, 1, tzinfo=UTC)
    incoming = spark.createDataFrame(
        [(1, "A", "B", "a@x.test", None, "PL", None, None)],
        "customer_id bigint, first_name string, last_name string, email string, phone string, "
        "country string, city string, customer_segment string")
    row = changes.apply_defaults(incoming, "customers", now).first()
    assert row.customer_segment is None
    assert row.marketing_consent is False
    assert row.created_at == now.replace(tzinfo=None)
    assert [f.name for f in schemas.CUSTOMERS.fields] == list(row.asDict())


def test_daily_revenue_in_another_zone(spark):
    # 23:30 UTC on May 1 is already May 2 in Warsaw (UTC+2 in summer).
    late = dt.datetime(2026, 5, 1, 23, 30, tzinfo=UTC)
    orders = spark.createDataFrame(
        [(1, 1, late, "paid", "online_store", "PL", None, Decimal("10.00"), late),
         (2, 1, late - dt.timedelta(hours=3), "paid", "online_store", "PL", None,
          Decimal("5.00"), late)], schemas.ORDERS)
    utc = {r.order_day: r.order_count for r in business.daily_revenue(orders).collect()}
    warsaw = {r.order_day: r.order_count
              for r in business.daily_revenue(orders, "Europe/Warsaw").collect()}
    assert utc == {dt.date(2026, 5, 1): 2}
    assert warsaw == {dt.date(2026, 5, 1): 1, dt.date(2026, 5, 2): 1}


def test_rows_of_one_time_spread_over_buckets(spark):
    rows = spark.range(20_000).selectExpr("id AS request_id", "timestamp '2026-01-01' AS received_at")
    sizes = [r["count"] for r in in_ordered_buckets(rows, ["received_at", "request_id"], 8).groupBy("_bucket").count().collect()]
    assert max(sizes) < 3 * 20_000 / 8
    ids = changes.assign_ids(rows, ["received_at", "request_id"], 5)
    assert ids.where("new_id != request_id + 6").isEmpty() and ids.count() == 20_000


@pytest.mark.parametrize("row", ["1,7,3,two,9.50,0", '1,7,3,2,"9,50",0', "1,7,3,2,9.505,0"])
def test_values_of_another_type_fail_the_load(spark, tmp_path, row):
    # corrupted on purpose: a word, a decimal comma and a third decimal place
    header = ",".join(schemas.ORDER_ITEMS.fieldNames()[:6])
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text(f"{header}\n1,7,3,2,9.50,\n")
    bad.write_text(f"{header}\n{row}\n")
    assert load_table(spark, str(good), "order_items", "csv").first().unit_price == Decimal("9.50")
    with pytest.raises(Exception, match="is not"):
        load_table(spark, str(bad), "order_items", "csv").collect()
