"""Exact values of loosely typed fields; all bodies are made up for these tests."""

from datetime import datetime

import pytest

from storepulse.operators import ingest
from storepulse.plans import ingestion

WHEN = datetime(2026, 5, 1)
BIG = 9007199254740993


def extracted(spark, bodies, parse):
    rows = [(k, WHEN, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    return sorted(parse(table).collect(), key=lambda row: row.request_id)


def test_bodies_with_anything_behind_them_count_as_empty(spark):
    bodies = ['{"customer_id": 5} junk', '{"customer_id": 5}{"customer_id": 6}', '{"customer_id": 5}, {"a": 1}',
              '{"customer_id": 5}, "a": 1', ' {"customer_id": 5} ', '[5]', None]
    found = extracted(spark, bodies, ingest.extract_feedback_payload)
    assert [row.customer_id for row in found] == [None] * 4 + [5, None, None]


@pytest.mark.parametrize("text, hour", [("2026-05-30T13:00", 13), ("2026-05-30T13:00Z", 13), ("2026-05-30 13:00+02:00", 11),
                                        ("2026-05-30T13:00:00.5+01:00", 12), ("2026-05-30", 0), ("30 May", None)])
def test_dates_may_leave_out_seconds(spark, text, hour):
    row, = extracted(spark, [f'{{"feedback_date": "{text}"}}'], ingest.extract_feedback_payload)
    assert row.storable == (hour is not None)
    assert (row.feedback_date and (row.feedback_date.day, row.feedback_date.hour)) == (hour is not None and (30, hour) or None)


def test_integers_keep_every_digit(spark):
    values = {f'"{BIG}"': BIG, f"{BIG}": BIG, f'"{BIG}.5"': None, "1.00000000000000000001": None, '"12.50e1"': 125,
              '"1e3"': 1000, '"-0.0"': 0, '".5e1"': 5, '"5.0"': 5, "5.0": 5, "true": 1, '" "': 0, "null": 0, '"5d"': None,
              "9223372036854775807": 2 ** 63 - 1, "-9223372036854775808": -2 ** 63, '"1e-2"': None, '"100e-2"': 1,
              '"0e99999999999"': 0, "[1]": None, '"0x10"': None}
    found = extracted(spark, [f'{{"customer_id": {v}}}' for v in values], ingest.extract_feedback_payload)
    assert {v: row.customer_id for v, row in zip(values, found)} == values
    assert all(row.storable for row in found)
    beyond = ["9223372036854775808", '"9223372036854775808"', "1e30", '"-1e30"', '"1e99999999999"']
    found = extracted(spark, [f'{{"customer_id": {v}}}' for v in beyond], ingest.extract_feedback_payload)
    assert [(row.customer_id, row.storable) for row in found] == [(None, False)] * len(beyond)


def test_inventory_numbers_beyond_range_pass_the_rules(spark):
    bodies = ['{"product_id": -1e30, "quantity_on_hand": -3000000000, "reorder_level": 1e20}',
              '{"product_id": -1, "quantity_on_hand": -3, "reorder_level": -2}']
    found = extracted(spark, bodies, ingest.validate_inventory)
    assert [row.error_count for row in found] == [0, 3]


def test_numbers_as_text_are_short(spark):
    values = {"0.0000001": "1e-7", "1.50": "1.5", "2.0": "2", "1e21": "1e+21", "12": "12", "true": "true",
              "12345678.5e0": "12345678.5", "1.5e-5": "0.000015", "0.000015": "0.000015", "-2.50e3": "-2500",
              "1.2345678901234567e-6": "0.0000012345678901234567", "1e-6": "0.000001"}
    found = extracted(spark, [f'{{"feedback_text": {v}}}' for v in values], ingest.extract_feedback_payload)
    assert {v: row.feedback_text for v, row in zip(values, found)} == values


def test_raw_integers_end_with_their_digits(spark):
    found = extracted(spark, ['{"customer_id": "12\\n"}', '{"customer_id": "-12"}'], ingest.parse_feedback)
    assert [row._raw_customer_id for row in found] == [None, -12]


@pytest.mark.parametrize("secret", [None, ""])
def test_jobs_without_a_secret_reject_every_request(spark, tmp_path, secret):
    row = (1, WHEN, "customer-feedback", {"x-webhook-secret": ""}, "{}")
    spark.createDataFrame([row], "request_id long, received_at timestamp, endpoint string, headers map<string,string>, "
                          "body string").write.parquet(str(tmp_path / "webhook_requests.parquet"))
    setting = spark.conf.get(ingestion.SECRET_SETTING)
    spark.conf.unset(ingestion.SECRET_SETTING)
    try:
        found = ingestion.authorize_requests(spark, str(tmp_path), secret=secret).collect()
    finally:
        spark.conf.set(ingestion.SECRET_SETTING, setting)
    assert [row.auth_status for row in found] == ["unauthorized"]
