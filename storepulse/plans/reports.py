"""Report jobs: each reads the stored shop tables under ``root`` and returns the
report as a lazy DataFrame.  Parameters default to the dashboard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import business, cards, health, search, topics
from storepulse.sources.tables import ShopTables


def daily_revenue(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return business.daily_revenue(ShopTables(spark, root).shop_orders, tz)


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.product_sales_summary(t.products, t.order_items, t.shop_orders)


def product_order_count_approx(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.product_order_count_approx(t.products, t.order_items, t.shop_orders)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.customer_order_summary(t.customers, t.shop_orders)


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.repeat_customers(t.customers, t.shop_orders)


def inventory_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.inventory_reorder_alerts(t.inventory, t.products)


def feedback_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.feedback_sentiment_summary(t.products, t.customer_feedback)


def competitor_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.competitor_price_comparison(t.products, t.competitor_prices)


def latest_competitor_price_gap(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.latest_competitor_price_gap(t.products, t.competitor_prices)


def sales_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    return business.sales_channel_summary(ShopTables(spark, root).shop_orders)


def monthly_revenue(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return business.monthly_revenue(ShopTables(spark, root).shop_orders, tz)


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.sales_lines(t.shop_orders, t.order_items, t.products)


def daily_revenue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return business.daily_revenue_breakdown(t.shop_orders, t.order_items)


# ---- executive dashboard cards and look-ups --------------------------------

def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return cards.total_revenue(ShopTables(spark, root).shop_orders)


def total_orders(spark: SparkSession, root: str) -> DataFrame:
    return cards.total_orders(ShopTables(spark, root).shop_orders)


def average_feedback_rating(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return cards.average_feedback_rating(t.products, t.customer_feedback)


def revenue_over_time(spark: SparkSession, root: str) -> DataFrame:
    return cards.revenue_over_time(ShopTables(spark, root).shop_orders)


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return cards.revenue_by_channel(ShopTables(spark, root).shop_orders)


def top_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = ShopTables(spark, root)
    return cards.top_products(t.products, t.order_items, t.shop_orders, k)


def reorder_list(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return cards.reorder_list(t.inventory, t.products)


def inventory_lookup(spark: SparkSession, root: str, product_id: int = 1) -> DataFrame:
    return cards.inventory_lookup(ShopTables(spark, root).inventory, product_id)


def product_sentiment_lookup(spark: SparkSession, root: str, product_id: int = 1) -> DataFrame:
    t = ShopTables(spark, root)
    return cards.product_sentiment_lookup(t.products, t.customer_feedback, product_id)


def latest_feedback(spark: SparkSession, root: str, n: int = 10,
                    by: str = "created_at") -> DataFrame:
    return cards.latest_feedback(ShopTables(spark, root).customer_feedback, n, by)


# ---- pipeline health -------------------------------------------------------

def _logs(spark: SparkSession, root: str, event_source: str | None = None) -> DataFrame:
    return health.filter_by_source(ShopTables(spark, root).workflow_execution_logs, event_source)


def workflow_execution_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_execution_summary(_logs(spark, root))


def workflow_comparison(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_comparison(_logs(spark, root))


def workflow_execution_daily(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return health.workflow_execution_daily(_logs(spark, root), tz)


def workflow_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_status_breakdown(_logs(spark, root))


def workflow_recent_errors(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_recent_errors(_logs(spark, root))


def workflow_recent_activity(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_recent_activity(_logs(spark, root))


def weekly_workflow_health(spark: SparkSession, root: str) -> DataFrame:
    return health.weekly_workflow_health(_logs(spark, root))


def workflow_kpis(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_kpis(_logs(spark, root))


def workflow_comparison_table(spark: SparkSession, root: str) -> DataFrame:
    return health.workflow_comparison_table(_logs(spark, root))


def success_rate_by_workflow(spark: SparkSession, root: str) -> DataFrame:
    return health.success_rate_by_workflow(_logs(spark, root))


def daily_executions(spark: SparkSession, root: str) -> DataFrame:
    return health.daily_executions(_logs(spark, root))


def executions_by_status(spark: SparkSession, root: str) -> DataFrame:
    return health.executions_by_status(_logs(spark, root))


def latest_errors_table(spark: SparkSession, root: str) -> DataFrame:
    return health.latest_errors_table(_logs(spark, root))


def recent_activity_table(spark: SparkSession, root: str) -> DataFrame:
    return health.recent_activity_table(_logs(spark, root))


def filter_by_source(spark: SparkSession, root: str,
                     event_source: str | None = "inventory-update-webhook") -> DataFrame:
    """Health summary of one event source (``None`` keeps every source)."""
    return health.workflow_execution_summary(_logs(spark, root, event_source))


def latest_logs(spark: SparkSession, root: str, n: int = 10, by: str = "created_at") -> DataFrame:
    return health.latest_logs(_logs(spark, root), n, by)


def feedback_semantic_search(spark: SparkSession, root: str,
                             question: str = "the package arrived broken and I want a refund",
                             k: int = 10) -> DataFrame:
    """The ``k`` stored feedback texts closest to ``question`` (TF-IDF cosine)."""
    return search.feedback_semantic_search(ShopTables(spark, root).customer_feedback, question, k)


def categorize_feedback(spark: SparkSession, root: str, n_topics: int = 8) -> DataFrame:
    """Topic of every stored feedback text, learned from all of them."""
    return topics.categorize_feedback(ShopTables(spark, root).customer_feedback, n_topics)
