"""Checks, deletes and table changes against their SQL statements."""

import pytest

from storepulse.operators import sql_statement
from storepulse.plans import ingestion, maintenance, quality, reports
from tests.compare import assert_same, duck, rows_of_sql
from tests.conftest import data_dir

JOBS = {
    "check_not_null": quality.check_not_null,
    "check_unique": quality.check_unique,
    "check_domains": quality.check_domains,
    "check_ranges": quality.check_ranges,
    "check_type_limits": quality.check_type_limits,
    "check_foreign_keys": quality.check_foreign_keys,
    "table_quality_audit": quality.table_quality_audit,
    "delete_restrict": quality.delete_restrict,
    "delete_cascade": quality.delete_cascade,
    "delete_set_null": quality.delete_set_null,
    "delete_where": quality.delete_where,
    "label_sentiment": ingestion.label_sentiment,
    "assign_ids": ingestion.assign_ids,
    "line_totals": maintenance.line_totals,
    "duplicate_feedback": maintenance.duplicate_feedback,
    "apply_defaults": maintenance.apply_defaults,
    "refresh_order_totals": maintenance.refresh_order_totals,
    "reload_table": maintenance.reload_table,
    "load_table": maintenance.load_table,
    "quarantine_invalid_rows": quality.quarantine_invalid_rows,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_order_counts_within_bounds(spark, folder):
    root = f"{data_dir()}/{folder}"
    _, exact = rows_of_sql(duck(root), sql_statement("product_order_count_exact"))
    exact = dict(exact)
    approx = dict(r for r in (tuple(x) for x in
                              reports.product_order_count_approx(spark, root).collect()))
    assert set(approx) == set(exact)
    close = 0
    for pid, n in exact.items():
        est = approx[pid]
        assert est >= 0
        if n == 1:
            assert est in (1, 2)
            close += 1
            continue
        assert abs(est - n) <= 0.15 * n
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_clean_tables_have_no_violations(spark, tmp_path):
    """Quarantined rows removed, the clean tables break no row-level rule."""
    from storepulse.operators import quality as ops

    root = f"{data_dir()}/sf0.01"
    out = str(tmp_path / "q")
    quality.quarantine_invalid_rows(spark, root, out=out)
    clean = {t: quality.clean_rows(spark, out, t) for t in ops.schemas.BUSINESS_TABLES}
    for t in ops.schemas.BUSINESS_TABLES:
        bad = quality.quarantined_rows(spark, out, t)
        assert bad.filter("size(violated_rules) = 0").count() == 0
    for check in (ops.check_not_null, ops.check_domains, ops.check_ranges,
                  ops.check_type_limits, ops.check_unique):
        assert check(clean).count() == 0


def test_quarantine_on_hand_built_tables(spark):
    """Duplicated keys and duplicated unique values quarantine every holder."""
    import datetime as dt
    from decimal import Decimal

    from storepulse import schemas
    from storepulse.operators import quality as ops

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    customers = spark.createDataFrame([
        (1, "A", "B", "a@x.test", None, "PL", None, "retail", False, t0),
        (2, "C", "D", "a@x.test", None, "PL", None, "retail", False, t0),
        (3, "E", "F", "A@x.test", None, "PL", None, "vip", False, t0),
        (4, "G", "H", "g@x.test", None, "PL", None, "retail", False, t0),
    ], schemas.CUSTOMERS)
    products = spark.createDataFrame([
        (7, "S7", "Lamp", "Light", None, Decimal("1.00"), Decimal("1.00"), True, t0),
        (7, "S7b", "Lamp", "Light", None, Decimal("1.00"), Decimal("1.00"), True, t0),
        (8, "S8", "Desk", "Home", None, Decimal("2.00"), Decimal("2.00"), True, t0),
    ], schemas.PRODUCTS)
    inventory = spark.createDataFrame([
        (1, 8, 5, 1, "w", t0), (2, 8, 6, 1, "w", t0), (3, 9, 1, 1, "w", t0),
    ], schemas.INVENTORY)
    tables = {"customers": customers, "products": products, "inventory": inventory}
    violations = ops.table_quality_audit(tables)
    split = ops.quarantine_split(tables, violations)
    bad = {t: sorted(r[0] for r in q.select(schemas.PRIMARY_KEYS[t]).collect())
           for t, (_, q) in split.items()}
    assert bad == {"customers": [1, 2, 3], "products": [7, 7], "inventory": [1, 2, 3]}
    clean = {t: c.count() for t, (c, _) in split.items()}
    assert clean == {"customers": 1, "products": 1, "inventory": 0}
