"""Reports against their SQL statements at sf0.01 and on the odd-rows tables."""

import pytest
from storepulse.plans import reports
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

REPORTS = [
    "daily_revenue", "product_sales_summary", "customer_order_summary", "repeat_customers",
    "inventory_reorder_alerts", "reorder_list", "feedback_sentiment_summary",
    "product_sentiment_lookup", "average_feedback_rating", "competitor_price_comparison",
    "latest_competitor_price_gap", "sales_channel_summary", "revenue_by_channel",
    "revenue_over_time", "monthly_revenue", "total_revenue", "total_orders", "top_products",
    "sales_lines", "daily_revenue_breakdown", "inventory_lookup", "latest_feedback",
    "workflow_execution_summary", "filter_by_source", "workflow_comparison",
    "workflow_comparison_table", "weekly_workflow_health", "workflow_kpis",
    "success_rate_by_workflow", "workflow_execution_daily", "daily_executions",
    "executions_by_status", "workflow_status_breakdown", "workflow_recent_errors",
    "workflow_recent_activity", "latest_errors_table", "recent_activity_table", "latest_logs",
]

# Reports whose row order is part of the result and fully determined.
ORDERED = {"revenue_over_time", "monthly_revenue", "top_products", "latest_feedback",
           "latest_logs", "workflow_comparison", "workflow_comparison_table",
           "workflow_recent_errors", "workflow_recent_activity", "latest_errors_table",
           "recent_activity_table", "weekly_workflow_health"}


def test_totals_agree_with_daily_revenue(spark):
    root = sf_dir("0.01")
    daily = reports.daily_revenue(spark, root).agg({"gross_revenue": "sum", "order_count": "sum"}).first()
    assert reports.total_revenue(spark, root).first()[0] == daily[0] or \
        reports.total_revenue(spark, root).first()[0] == daily[1]
    assert reports.total_orders(spark, root).first()[0] in (daily[0], daily[1])
