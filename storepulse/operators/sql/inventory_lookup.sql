-- The stock rows of product 1.
SELECT * FROM inventory WHERE product_id = 1
