-- Stock rows of known products with reorder flag and status.
SELECT i.inventory_id, i.product_id, p.sku, p.product_name, p.category, i.quantity_on_hand,
       i.reorder_level, i.quantity_on_hand <= i.reorder_level AS reorder_needed,
       CASE WHEN i.quantity_on_hand = 0 THEN 'out_of_stock'
            WHEN i.quantity_on_hand <= i.reorder_level THEN 'reorder_now'
            ELSE 'healthy' END AS stock_status,
       i.updated_at
FROM inventory i JOIN products p USING (product_id)
