-- The thirteen published view names.
SELECT view_name FROM (VALUES ('vw_daily_revenue'), ('vw_product_sales_summary'),
  ('vw_customer_order_summary'), ('vw_inventory_reorder_alerts'),
  ('vw_feedback_sentiment_summary'), ('vw_competitor_price_comparison'),
  ('vw_sales_channel_summary'), ('vw_workflow_execution_summary'), ('vw_workflow_comparison'),
  ('vw_workflow_execution_daily'), ('vw_workflow_status_breakdown'),
  ('vw_workflow_recent_errors'), ('vw_workflow_recent_activity')) AS v(view_name)
