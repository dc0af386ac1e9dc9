-- Distinct order lines with their exact line total.
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_amount,
       CAST(quantity * unit_price - discount_amount AS DECIMAL(38,2)) AS line_total
FROM order_items
