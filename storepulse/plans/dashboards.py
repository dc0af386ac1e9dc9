"""Dashboard refresh jobs and SQL view registration.

A refresh computes every card's data, publishes the cards under fixed names (a
database per dashboard, a table per card), so that it replaces the previous
refresh at once, registers the views, and returns the headline numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import business, cards, health
from storepulse.sources.published import publish
from storepulse.sources.tables import ShopTables

BUSINESS_VIEWS = ["daily_revenue", "product_sales_summary", "customer_order_summary",
                  "inventory_reorder_alerts", "feedback_sentiment_summary",
                  "competitor_price_comparison", "sales_channel_summary"]
HEALTH_VIEWS = ["workflow_execution_summary", "workflow_comparison", "workflow_execution_daily",
                "workflow_status_breakdown", "workflow_recent_errors",
                "workflow_recent_activity"]


def business_views(t: ShopTables) -> dict[str, DataFrame]:
    return {
        "daily_revenue": business.daily_revenue(t.shop_orders),
        "product_sales_summary": business.product_sales_summary(t.products, t.order_items,
                                                                t.shop_orders),
        "customer_order_summary": business.customer_order_summary(t.customers, t.shop_orders),
        "inventory_reorder_alerts": business.inventory_reorder_alerts(t.inventory, t.products),
        "feedback_sentiment_summary": business.feedback_sentiment_summary(t.products,
                                                                          t.customer_feedback),
        "competitor_price_comparison": business.competitor_price_comparison(
            t.products, t.competitor_prices),
        "sales_channel_summary": business.sales_channel_summary(t.shop_orders),
    }


def health_views(logs: DataFrame) -> dict[str, DataFrame]:
    return {
        "workflow_execution_summary": health.workflow_execution_summary(logs),
        "workflow_comparison": health.workflow_comparison(logs),
        "workflow_execution_daily": health.workflow_execution_daily(logs),
        "workflow_status_breakdown": health.workflow_status_breakdown(logs),
        "workflow_recent_errors": health.workflow_recent_errors(logs),
        "workflow_recent_activity": health.workflow_recent_activity(logs),
    }


def _publish_views(views: dict[str, DataFrame]) -> list[str]:
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(f"vw_{name}")
        names.append(f"vw_{name}")
    return names


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the seven business and six health views as ``vw_<name>``.

    Views are lazy: each query over a view runs its report over the current
    tables.  Registering again replaces them.
    """
    t = ShopTables(spark, root)
    names = (_publish_views(business_views(t))
             + _publish_views(health_views(t.workflow_execution_logs)))
    return spark.createDataFrame([(n,) for n in names], "view_name string")


def executive_dashboard_refresh(spark: SparkSession, root: str,
                                database: str = "executive_dashboard") -> DataFrame:
    """Publish the seven executive cards and return the headline numbers."""
    t = ShopTables(spark, root)
    card_frames = {
        "total_revenue": cards.total_revenue(t.shop_orders),
        "total_orders": cards.total_orders(t.shop_orders),
        "average_feedback_rating": cards.average_feedback_rating(t.products, t.customer_feedback),
        "revenue_over_time": cards.revenue_over_time(t.shop_orders),
        "revenue_by_channel": cards.revenue_by_channel(t.shop_orders),
        "top_products": cards.top_products(t.products, t.order_items, t.shop_orders),
        "reorder_list": cards.reorder_list(t.inventory, t.products),
    }
    written = publish(card_frames, database)
    _publish_views(business_views(t))
    revenue = written["total_revenue"].first()[0]
    orders = written["total_orders"].first()[0]
    rating = written["average_feedback_rating"].first()[0]
    alerts = written["reorder_list"].count()
    return spark.createDataFrame(
        [(revenue, orders, rating, alerts)],
        "total_revenue decimal(38,2), total_orders bigint, average_feedback_rating decimal(38,2), "
        "reorder_alerts bigint")


def observability_dashboard_refresh(spark: SparkSession, root: str,
                                    event_source: str | None = None,
                                    database: str = "observability_dashboard") -> DataFrame:
    """Publish the seven pipeline-health cards (optionally for one event source)
    and return the number cards."""
    logs = health.filter_by_source(ShopTables(spark, root).workflow_execution_logs, event_source)
    card_frames = {
        "workflow_kpis": health.workflow_kpis(logs),
        "workflow_comparison_table": health.workflow_comparison_table(logs),
        "success_rate_by_workflow": health.success_rate_by_workflow(logs),
        "daily_executions": health.daily_executions(logs),
        "executions_by_status": health.executions_by_status(logs),
        "latest_errors_table": health.latest_errors_table(logs),
        "recent_activity_table": health.recent_activity_table(logs),
    }
    written = publish(card_frames, database)
    _publish_views(health_views(logs))
    return written["workflow_kpis"].select(
        "total_executions", "successful_executions", "success_rate_percent",
        "unauthorized_executions", "validation_error_executions")
