"""Views and dashboard cards equal the reports they publish."""

import pytest

from storepulse.plans import dashboards, reports
from tests.compare import rows_of_spark
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def root():
    return sf_dir("0.01")


def same_rows(a, b):
    return sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_views_equal_reports(spark, root):
    names = [r.view_name for r in dashboards.register_views(spark, root).collect()]
    assert len(names) == 13 and len(set(names)) == 13
    dashboards.register_views(spark, root)
    for name in names:
        assert same_rows(spark.sql(f"SELECT * FROM {name}"),
                         getattr(reports, name.removeprefix("vw_"))(spark, root)), name


def test_executive_cards_equal_reports(spark, root):
    head = dashboards.executive_dashboard_refresh(spark, root).first()
    for card in ("total_revenue", "total_orders", "average_feedback_rating", "revenue_over_time",
                 "revenue_by_channel", "top_products", "reorder_list"):
        assert same_rows(spark.table(f"executive_dashboard.{card}"),
                         getattr(reports, card)(spark, root)), card
    assert head.total_revenue == reports.total_revenue(spark, root).first()[0]
    assert head.total_orders == reports.total_orders(spark, root).first()[0]
    assert head.reorder_alerts == reports.reorder_list(spark, root).count()
    again = dashboards.executive_dashboard_refresh(spark, root).first()
    assert again == head


@pytest.mark.parametrize("source", [None, "inventory-update-webhook"])
def test_observability_cards_equal_reports(spark, root, source):
    from storepulse.operators import health
    from storepulse.sources.tables import ShopTables

    kpis = dashboards.observability_dashboard_refresh(spark, root, source)
    logs = health.filter_by_source(ShopTables(spark, root).workflow_execution_logs, source)
    assert same_rows(kpis, health.workflow_kpis(logs))
    for card in ("workflow_comparison_table", "success_rate_by_workflow", "daily_executions",
                 "executions_by_status", "latest_errors_table", "recent_activity_table"):
        assert same_rows(spark.table(f"observability_dashboard.{card}"),
                         getattr(health, card)(logs)), card
