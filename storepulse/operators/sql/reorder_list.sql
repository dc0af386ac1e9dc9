-- Stock rows of known products that are out of stock or at or below their level.
SELECT i.inventory_id, p.product_name, p.category, i.quantity_on_hand, i.reorder_level,
       i.quantity_on_hand <= i.reorder_level AS reorder_needed,
       CASE WHEN i.quantity_on_hand = 0 THEN 'out_of_stock' ELSE 'reorder_now' END AS stock_status,
       i.updated_at
FROM inventory i JOIN products p USING (product_id)
WHERE i.quantity_on_hand = 0 OR i.quantity_on_hand <= i.reorder_level
