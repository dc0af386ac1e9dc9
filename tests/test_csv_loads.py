"""CSV exports: every record arrives once, and values that do not parse are told apart."""

import pytest

from storepulse import schemas
from storepulse.sources.tables import BROKEN, load_csv_records, load_table

HEADER = ",".join(schemas.ORDERS.fieldNames())
WHEN = "2026-05-01T10:00:00.123456Z"
GOOD = [f'1,7,{WHEN},paid,,"PL, ""north""\nside",  Łódź ,9.50,{WHEN}', f'2,7,{WHEN},"",online_store,PL,"",-3,{WHEN}']
# corrupted on purpose: decimal comma, word, year alone, third decimal place, missing fields
BAD = [f'3,7,{WHEN},paid,,PL,,"9,50",{WHEN}', f"4,7,two,paid,,PL,,9.50,{WHEN}", f"5,7,2026,paid,,PL,,9.50,{WHEN}",
       f"6,7,{WHEN},paid,,PL,,9.505,{WHEN}", "7,7,cut"]


def write(path, records):
    path.mkdir()
    for k, record in enumerate(records):  # several files, each with a header
        (path / f"{k}.csv").write_text(f"{HEADER}\n{record}\n")
    return str(path)


def test_every_record_is_kept(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = {r.order_id: r for r in load_csv_records(
        spark, write(tmp_path / "in", ["\n".join(GOOD), *BAD]), "shop_orders", out).collect()}
    assert {k: (r.accepted, r.rejected_column) for k, r in rows.items()} == {
        1: (True, None), 2: (True, None), 3: (False, "total_amount"), 4: (False, "order_date"),
        5: (False, "order_date"), 6: (False, "total_amount"), 7: (False, None)}
    assert (rows[1].shipping_country, rows[1].shipping_city, rows[1].sales_channel) == ('PL, "north"\nside', "  Łódź ", None)
    assert rows[1].order_date.microsecond == 123456
    assert (rows[2].order_status, rows[2].shipping_city, rows[2].total_amount) == ("", "", -3)
    assert rows[3].customer_id is None and rows[3].total_amount is None
    assert spark.read.parquet(f"{out}/accepted").schema == schemas.ORDERS
    rejected = {r.order_id: r for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected["3"].total_amount == "9,50" and rejected["4"].order_date == "two"
    assert rejected["7"][BROKEN] == "7,7,cut"


@pytest.mark.parametrize("record", BAD)
def test_load_fails_whichever_columns_are_read(spark, tmp_path, record):
    good = load_table(spark, write(tmp_path / "good", GOOD), "shop_orders", "csv")
    assert good.count() == 2 and {r.shipping_city for r in good.collect()} == {"  Łódź ", ""}
    bad = load_table(spark, write(tmp_path / "bad", [*GOOD, record]), "shop_orders", "csv")
    for use in (bad.count, bad.select("order_id").collect):
        with pytest.raises(Exception, match="is not"):
            use()
